"""Tests on linearized likes, defined per user as ``likes - control_ctr * views``.

Linearization around the control's pooled CTR turns a ratio metric into a per-user mean suitable
for a t-test, with users weighted by views (Budylin et al., 2018). Comparisons appear in the
output even if an arm is empty. Differences are treatment minus control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.pairs import (
    PAIR_SCHEMA,
    SIZE_EXPRS,
    TEST_RESULT_EXPRS,
    Pairs,
    arm_sizes,
    get_distinct_arms,
    build_pair_table,
    join_units_to_pairs,
    pooled_ctr,
    explode_pair_arms,
    add_pair_placeholders,
)
from feedgauge.experiments.significance import two_sample_moments, with_welch
from feedgauge.experiments.units import Period, filter_arm_rows
from feedgauge.frames import create_literal_df, unpivot_metrics, union_by_name
from feedgauge.functions.measures import (
    count_likes,
    count_views,
    max_columns,
    sum_columns,
)
from feedgauge.functions.periods import date_range, to_event_date, filter_since
from feedgauge.runtime import broadcast_if_small


def linearize(units: DataFrame, pairs: Pairs) -> DataFrame:
    """Join units to their comparisons and add ``control_ctr`` and ``linearized_likes``."""
    return _add_linearized_likes(
        join_units_to_pairs(units, pairs), list(PAIR_SCHEMA), len(pairs)
    )


def linearized_test(units: DataFrame, pairs: Pairs) -> DataFrame:
    """Return both pooled CTRs and Welch's t-test on linearized likes for each comparison."""
    return _run_linearized_test(
        linearize(units, pairs), build_pair_table(units.sparkSession, pairs)
    ).drop("mean_diff")


def metric_sensitivity(units: DataFrame, pairs: Pairs) -> DataFrame:
    """Run Welch's t-test on both user CTR and linearized likes for each comparison."""
    pair_units = add_pair_placeholders(linearize(units, pairs), pairs)
    id_cols = [*PAIR_SCHEMA, "is_treatment", "control_ctr", "likes"]
    metric_values = unpivot_metrics(pair_units, id_cols, ["ctr", "linearized_likes"])
    sample_stats = metric_values.groupBy(*PAIR_SCHEMA, "metric").agg(
        *max_columns("control_ctr"),
        *two_sample_moments(
            "value", "is_treatment", scale="if(metric = 'ctr', value, likes)"
        ),
    )
    result_cols = ("mean_diff", "t", "df", "p_two_sided", "p_greater", "p_less")
    return with_welch(sample_stats).selectExpr(
        *PAIR_SCHEMA, "metric", "control_ctr", *SIZE_EXPRS, *result_cols
    )


def daily_progress(feed: DataFrame, pairs: Pairs, period: Period) -> DataFrame:
    """Run the linearized test cumulatively through each day, with no correction for peeking."""
    days = date_range(*period)
    interim_analyses = {(*pair, days[0], day) for pair in pairs for day in days}
    schema = {**PAIR_SCHEMA, "start_date": "date", "end_date": "date"}
    plan = create_literal_df(feed.sparkSession, interim_analyses, schema)
    events = filter_arm_rows(feed, period, get_distinct_arms(pairs))
    results = _run_plan_tests(
        events, plan, [*PAIR_SCHEMA, "end_date"], len(interim_analyses)
    )
    return results.drop("treatment_ctr").withColumnRenamed("end_date", "through_date")


def scorecard(feed: DataFrame, plan: DataFrame) -> DataFrame:
    """Run the linearized test for every experiment in ``plan`` with a single scan of the feed.

    Each experiment has its own arms and date range. A null ``end_date`` means it is still running.
    """
    num_comparisons, first_day = plan.agg(F.count("*"), F.min("start_date")).first()
    if first_day is not None:
        feed = filter_since(feed, first_day)
    return _run_plan_tests(feed, plan, ["experiment_id"], num_comparisons).drop(
        "mean_diff"
    )


def _add_linearized_likes(
    pair_units: DataFrame, keys: list[str], num_comparisons: int
) -> DataFrame:
    # Deriving the variance from the moments of likes and views would avoid this second pass, but
    # is numerically unstable when one account has most of the control's views.
    control_ctr = pair_units.groupBy(*keys).agg(
        pooled_ctr("NOT is_treatment", "control_ctr")
    )
    pair_units = pair_units.join(broadcast_if_small(control_ctr, num_comparisons), keys)
    return pair_units.selectExpr("*", "likes - control_ctr * views AS linearized_likes")


def _run_linearized_test(pair_units: DataFrame, comparisons: DataFrame) -> DataFrame:
    sample_stats = (
        union_by_name([pair_units, comparisons])
        .groupBy(*comparisons.columns)
        .agg(
            *arm_sizes(),
            *max_columns("control_ctr"),
            pooled_ctr("is_treatment", "treatment_ctr"),
            *two_sample_moments("linearized_likes", "is_treatment", scale="likes"),
        )
    )
    summary_cols = (
        "n_control",
        "n_treatment",
        "control_ctr",
        "treatment_ctr",
        "mean_diff",
    )
    return with_welch(sample_stats).selectExpr(
        *comparisons.columns, *summary_cols, *TEST_RESULT_EXPRS
    )


def _run_plan_tests(
    feed: DataFrame, plan: DataFrame, keys: list[str], num_comparisons: int
) -> DataFrame:
    """Run the linearized test for each comparison in ``plan`` over its own date range."""
    pair_units = (
        feed.groupBy("exp_group", "user_id", to_event_date())
        .agg(count_likes(), count_views())
        .join(
            broadcast_if_small(explode_pair_arms(plan), 2 * num_comparisons),
            "exp_group",
        )
        .filter(
            "event_date >= start_date AND (end_date IS NULL OR event_date <= end_date)"
        )
        .groupBy(*keys, "is_treatment", "user_id")
        .agg(*sum_columns("likes", "views"))
    )
    return _run_linearized_test(
        _add_linearized_likes(pair_units, keys, num_comparisons), plan.select(*keys)
    )
