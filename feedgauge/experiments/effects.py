"""Treatment effect analyses: smoothed CTR, CUPED, per-segment tests and retention guardrails.

Comparisons appear in the output even if an arm is empty. Differences are treatment minus control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.pairs import (
    MEAN_EXPRS,
    PAIR_SCHEMA,
    SIZE_EXPRS,
    TEST_RESULT_EXPRS,
    Pairs,
    arm_sizes,
    get_distinct_arms,
    join_units_to_pairs,
    pooled_ctr,
    add_pair_placeholders,
)
from feedgauge.experiments.significance import (
    moments,
    two_sample_moments,
    welch_test,
    with_adjusted_p,
    with_proportion_test,
    with_welch,
)
from feedgauge.experiments.units import Period, filter_arm_rows, units_with_attributes
from feedgauge.frames import unpivot_dimensions
from feedgauge.functions.measures import (
    IS_FEED,
    IS_MESSAGE,
    count_likes,
    count_views,
    max_columns,
    safe_divide,
)
from feedgauge.functions.periods import filter_between_dates
from feedgauge.operators.demographics import AGE_EDGES, age_band
from feedgauge.operators.events import union_service_logs
from feedgauge.runtime import broadcast_if_small, materialize

_SEGMENT_DIMENSIONS = ("gender", "os", "source", "city", "age_group")


def smoothed_ctr_test(
    units: DataFrame, pairs: Pairs, prior_views: float = 5
) -> DataFrame:
    """Run Welch's t-test on user CTR smoothed with ``prior_views`` at the pair's pooled CTR."""
    pair_units = join_units_to_pairs(units, pairs)
    priors = pair_units.groupBy(*PAIR_SCHEMA).agg(pooled_ctr("true", "prior_ctr"))
    pair_units = pair_units.join(
        broadcast_if_small(priors, len(pairs)), list(PAIR_SCHEMA)
    )
    smoothed_ctr = (
        f"try_divide(likes + {prior_views}D * prior_ctr, views + {prior_views}D)"
    )
    sample_stats = (
        add_pair_placeholders(pair_units, pairs)
        .groupBy(*PAIR_SCHEMA)
        .agg(
            *max_columns("prior_ctr"),
            *arm_sizes(),
            *two_sample_moments(smoothed_ctr, "is_treatment"),
        )
    )
    summary_cols = ("prior_ctr", "n_control", "n_treatment")
    return with_welch(sample_stats).selectExpr(
        *PAIR_SCHEMA, *summary_cols, *MEAN_EXPRS, *TEST_RESULT_EXPRS
    )


def cuped_test(units: DataFrame, pre_period_feed: DataFrame, pairs: Pairs) -> DataFrame:
    """Run Welch's t-test on CUPED-adjusted CTR (Deng et al., 2013).

    The covariate is each user's CTR in ``pre_period_feed``, with regression slope ``theta``.
    Users without a pre-period CTR are left unadjusted.
    """
    pre_period_ctr = (
        pre_period_feed.groupBy("user_id")
        .agg(count_likes(), count_views())
        .select("user_id", safe_divide("likes", "views", "earlier"))
    )
    units_with_covariate = units.filter("ctr IS NOT NULL").join(
        pre_period_ctr, "user_id", "left"
    )
    pair_units = materialize(join_units_to_pairs(units_with_covariate, pairs))
    slopes = pair_units.groupBy(*PAIR_SCHEMA).agg(
        F.expr("if(min(earlier) < max(earlier), regr_slope(ctr, earlier), 0) AS theta"),
        F.avg("earlier").alias("mean_earlier"),
    )
    pair_units = pair_units.join(
        broadcast_if_small(slopes, len(pairs)), list(PAIR_SCHEMA)
    )
    adjusted_ctr = "ctr - coalesce(theta * (earlier - mean_earlier), 0)"
    sample_stats = (
        add_pair_placeholders(pair_units, pairs)
        .groupBy(*PAIR_SCHEMA)
        .agg(*max_columns("theta"), *two_sample_moments(adjusted_ctr, "is_treatment"))
        .fillna(0, "theta")
    )
    return with_welch(sample_stats).selectExpr(
        *PAIR_SCHEMA, *SIZE_EXPRS, "theta", "mean_diff", *TEST_RESULT_EXPRS
    )


def segment_effects(
    feed: DataFrame, control: int, treatment: int, period: Period
) -> DataFrame:
    """Run Welch's t-test on CTR within each gender, OS, source, city and age band.

    Use ``p_adjusted`` to judge significance, since multiple testing inflates false positives.
    Segments too small to test are omitted.
    """
    age_group = age_band(F.lit(f"to-{AGE_EDGES[0]}"), F.lit(f"over-{AGE_EDGES[-1]}"))
    units = units_with_attributes(feed, period, (control, treatment)).withColumn(
        "age_group", age_group
    )
    segment_units = unpivot_dimensions(
        units, ["exp_group", "ctr"], _SEGMENT_DIMENSIONS, "segment"
    ).dropna()
    segment_keys = ["dimension", "segment"]
    results = (
        welch_test(segment_units, segment_keys, "ctr", f"exp_group = {treatment}")
        .filter("t IS NOT NULL")
        .selectExpr(
            *segment_keys,
            *SIZE_EXPRS,
            "round(mean_diff, 9) AS mean_diff",
            "p_two_sided AS p_value",
        )
    )
    return with_adjusted_p(results)


def retention_guardrail(
    feed: DataFrame,
    messages: DataFrame,
    pairs: Pairs,
    period: Period,
    follow_up: Period,
) -> DataFrame:
    """Run two-proportion z-tests on feed retention and messaging rates during ``follow_up``."""
    follow_up_events = union_service_logs(
        filter_between_dates(feed, *follow_up),
        filter_between_dates(messages, *follow_up),
    )
    outcomes = follow_up_events.groupBy("user_id").agg(
        F.expr(f"bool_or({IS_FEED}) AS feed_return"),
        F.expr(f"bool_or({IS_MESSAGE}) AS message_sent"),
    )
    users = (
        filter_arm_rows(feed, period, get_distinct_arms(pairs))
        .select("exp_group", "user_id")
        .distinct()
    )
    pair_units = join_units_to_pairs(users.join(outcomes, "user_id", "left"), pairs)
    sample_stats = (
        add_pair_placeholders(pair_units, pairs)
        .unpivot(
            [*PAIR_SCHEMA, "is_treatment"],
            ["feed_return", "message_sent"],
            "outcome",
            "happened",
        )
        .groupBy(*PAIR_SCHEMA, "outcome")
        .agg(
            F.expr("count_if(is_treatment) AS n_a"),
            F.expr("count_if(is_treatment AND happened) AS hits_a"),
            F.expr("count_if(NOT is_treatment) AS n_b"),
            F.expr("count_if(NOT is_treatment AND happened) AS hits_b"),
        )
    )
    result_exprs = (
        "rate_b AS rate_control",
        "rate_a AS rate_treatment",
        "z",
        "p_value",
    )
    return with_proportion_test(sample_stats).selectExpr(
        *PAIR_SCHEMA, "outcome", *SIZE_EXPRS, *result_exprs
    )


def study_tests(units: DataFrame) -> DataFrame:
    """Run Welch's t-test on CTR for each arm against the lowest-numbered arm of its ``study``."""
    arm_stats = (
        units.filter("ctr IS NOT NULL")
        .groupBy("study", "exp_group")
        .agg(*moments("ctr", "_a"))
    )
    study_window = "OVER (PARTITION BY study ORDER BY exp_group)"
    sample_stats = arm_stats.selectExpr(
        "*",
        f"first(exp_group) {study_window} AS control_group",
        *(
            f"first({stat}_a) {study_window} AS {stat}_b"
            for stat in ("n", "mean", "var")
        ),
    )
    return with_welch(sample_stats.filter("exp_group != control_group")).selectExpr(
        "study",
        "exp_group AS treatment_group",
        "control_group",
        *SIZE_EXPRS,
        *MEAN_EXPRS,
        *TEST_RESULT_EXPRS,
    )
