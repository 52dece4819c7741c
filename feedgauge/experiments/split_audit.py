"""Validate hash-based randomization by reassigning the same users with many different salts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.pairs import TEST_RESULT_EXPRS
from feedgauge.experiments.resampling import ALPHA
from feedgauge.experiments.significance import moments, with_welch
from feedgauge.experiments.units import Period
from feedgauge.frames import create_literal_df, union_by_name
from feedgauge.functions.distributions import chi_square_upper_tail
from feedgauge.functions.hashing import hashed_arm
from feedgauge.functions.measures import count_likes, count_views, ctr
from feedgauge.functions.periods import filter_between_dates
from feedgauge.runtime import repartition_across_cores


def audit_splits(
    feed_df: DataFrame,
    period: Period,
    salts: Sequence[str],
    num_arms: int,
    compared_arms: tuple[int, int],
) -> DataFrame:
    """Compute ``arm_sizes``, ``balance_p`` and Welch's t-test on two arms' CTR for each salt.

    Only users with views in ``period`` are included, and the period should have no active
    treatments. ``false_positive_rate`` is the fraction of salts with a significant t-test, about
    5% for an unbiased hash. Map-side aggregation means each task emits one row per salt and arm.
    """
    salts_df = create_literal_df(
        feed_df.sparkSession, zip(set(salts)), {"salt": "string"}
    )
    users_df = (
        filter_between_dates(feed_df, *period)
        .groupBy("user_id")
        .agg(count_likes(), count_views())
    )
    moments_df = (
        repartition_across_cores(
            users_df.filter("views > 0").select("user_id", ctr()), "user_id", "ctr"
        )
        .withColumn("salt", F.explode(salts_df.agg(F.collect_list("salt")).scalar()))
        .groupBy("salt", hashed_arm("user_id", F.col("salt"), num_arms).alias("arm"))
        .agg(*moments("ctr"))
    )
    arm_sizes_sql = ", ".join(f"sum(if(arm = {arm}, n, 0))" for arm in range(num_arms))
    moment_exprs = (
        F.expr(f"max(if(arm = {arm}, {moment}, NULL)) AS {moment}_{suffix}")
        for suffix, arm in zip("ab", compared_arms, strict=True)
        for moment in ("n", "mean", "var")
    )
    squared_deviations_sql = (
        "aggregate(arm_sizes, 0D, (total, size) -> total + pow(size - expected, 2))"
    )
    splits_df = (
        union_by_name([moments_df, salts_df])
        .groupBy("salt")
        .agg(
            F.expr(f"array({arm_sizes_sql}) AS arm_sizes"),
            F.expr(f"sum(n) / {num_arms} AS expected"),
            *moment_exprs,
        )
        .withColumn(
            "chi_square", F.expr(f"try_divide({squared_deviations_sql}, expected)")
        )
        .withColumn(
            "balance_p",
            chi_square_upper_tail("chi_square", f"nullif({num_arms - 1}, 0)"),
        )
    )
    rejection_rate_sql = (
        f"avg(if(p_two_sided <= {ALPHA}D, 1D, 0D)) OVER () AS false_positive_rate"
    )
    return with_welch(splits_df).selectExpr(
        "salt", "arm_sizes", "balance_p", *TEST_RESULT_EXPRS, rejection_rate_sql
    )
