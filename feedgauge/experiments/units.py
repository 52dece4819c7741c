"""Experiment units and arm assignment checks.

A unit is one user within one arm: ``(exp_group, user_id, likes, views, ctr)``. A user logged in
two arms is a separate unit in each, with only that arm's actions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import unpivot_metrics, union_by_name
from feedgauge.functions.distributions import chi_square_upper_tail
from feedgauge.functions.hashing import hashed_arm
from feedgauge.functions.measures import (
    count_likes,
    count_rows,
    count_views,
    ctr,
    sum_columns,
)
from feedgauge.functions.periods import Moment, filter_between_dates

# Start and end dates of an analysis, both inclusive.
Period = tuple[Moment, Moment]

# Grouping keys for the output of ``unpivot_unit_metrics``.
ARM_METRIC_KEYS = ("exp_group", "metric")


def filter_arm_rows(
    feed_df: DataFrame, period: Period, arms: Iterable[int] | None = None
) -> DataFrame:
    """Filter feed rows to a period and the given arms, or to any non-null arm by default."""
    arm_col = F.col("exp_group")
    return filter_between_dates(feed_df, *period).filter(
        arm_col.isNotNull() if arms is None else arm_col.isin(*arms)
    )


def experiment_units(
    feed_df: DataFrame, period: Period, arms: Iterable[int] | None = None
) -> DataFrame:
    """Aggregate likes, views and CTR per arm and user. Units without views get a null CTR."""
    grouped = filter_arm_rows(feed_df, period, arms).groupBy("exp_group", "user_id")
    return grouped.agg(count_likes(), count_views()).select("*", ctr())


def units_with_attributes(
    feed_df: DataFrame, period: Period, arms: Iterable[int]
) -> DataFrame:
    """Return ``experiment_units`` with user attributes, taking the minimum if values conflict."""
    attribute_cols = ("gender", "age", "os", "source", "city")
    # min() on strings requires a sort, so pre-aggregate events by unit and attributes first.
    units_df = (
        filter_arm_rows(feed_df, period, arms)
        .groupBy("exp_group", "user_id", *attribute_cols)
        .agg(count_likes(), count_views())
        .groupBy("exp_group", "user_id")
        .agg(
            *(F.min(name).alias(name) for name in attribute_cols),
            *sum_columns("likes", "views"),
        )
    )
    return units_df.select("*", ctr())


def unpivot_unit_metrics(units_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot non-null metrics to the ``(exp_group, metric, value)`` rows most statistics use."""
    return unpivot_metrics(units_df, ["exp_group"], metrics).filter("value IS NOT NULL")


def assign_arms(users_df: DataFrame, salt: str, num_arms: int) -> DataFrame:
    """Return distinct users with a deterministic ``assigned_group`` hashed from ID and salt."""
    distinct_users_df = users_df.select("user_id").distinct()
    return distinct_users_df.withColumn(
        "assigned_group", hashed_arm("user_id", salt, num_arms)
    )


def arm_totals(units_df: DataFrame) -> DataFrame:
    """Compute users and pooled CTR per arm (total likes / total views, not a mean of ratios)."""
    totals_df = units_df.groupBy("exp_group").agg(
        count_rows("users"), *sum_columns("likes", "views")
    )
    return totals_df.select("*", ctr())


def arm_balance(feed_df: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Compute arm sizes per named period and run Pearson's chi-square test for equal sizes.

    A small p-value indicates a sample ratio mismatch (SRM): assignment or logging is broken,
    regardless of the metric results.
    """
    assignments_df = union_by_name(
        filter_arm_rows(feed_df, period).select(
            F.lit(name).alias("period"), "exp_group", "user_id"
        )
        for name, period in periods.items()
    )
    arm_sizes_df = (
        assignments_df.distinct()
        .groupBy("period", "exp_group")
        .agg(count_rows("users"))
    )
    period_window = "OVER (PARTITION BY period)"
    num_arms_sql = f"nullif(count(*) {period_window}, 1)"
    stats_df = arm_sizes_df.selectExpr(
        "*",
        f"users / sum(users) {period_window} AS share",
        "row_number() OVER (PARTITION BY period ORDER BY users DESC, exp_group) AS size_rank",
        f"{num_arms_sql} * var_pop(users) {period_window} / avg(users) {period_window} AS chi_square",
        f"{num_arms_sql} - 1 AS df",
    )
    return stats_df.withColumn(
        "p_value", chi_square_upper_tail("chi_square", "df")
    ).drop("df")


def arm_crossovers(feed_df: DataFrame) -> DataFrame:
    """Return users logged in multiple arms, with the time of their first crossover."""
    user_arms_df = (
        feed_df.filter("exp_group IS NOT NULL")
        .groupBy("user_id", "exp_group")
        .agg(F.min("time").alias("entered_at"), count_rows("actions"))
    )
    user_window = "PARTITION BY user_id ORDER BY entered_at, exp_group"
    crossovers_df = user_arms_df.selectExpr(
        "*",
        f"first(exp_group) OVER ({user_window}) AS first_arm",
        "count(*) OVER (PARTITION BY user_id) AS arm_count",
    ).filter("arm_count > 1")
    return crossovers_df.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(exp_group)) AS arms"),
        F.expr("min(first_arm) AS first_arm"),
        F.expr("min(entered_at) FILTER (WHERE exp_group != first_arm) AS crossed_at"),
        F.expr("sum(actions) FILTER (WHERE exp_group != first_arm) AS rows_elsewhere"),
    )


def low_exposure(
    units_df: DataFrame,
    views_threshold: int = 10,
    ctr_threshold: float = 0.2,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count users under ``views_threshold`` per arm, and those below or above ``ctr_threshold``.

    Low view counts produce extreme CTRs, so this shows whether these users could explain an arm's
    distribution.
    """
    is_low_exposure = F.col("views") < views_threshold
    return units_df.groupBy(*by, "exp_group").agg(
        count_rows("users"),
        F.count_if(is_low_exposure).alias("low_view_users"),
        F.count_if(is_low_exposure & (F.col("ctr") < ctr_threshold)).alias(
            "low_ctr_users"
        ),
        F.count_if(is_low_exposure & (F.col("ctr") > ctr_threshold)).alias(
            "high_ctr_users"
        ),
    )
