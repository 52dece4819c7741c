"""Power analysis for choosing an experiment's duration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.significance import moments
from feedgauge.frames import create_literal_df, union_by_name
from feedgauge.functions.measures import IS_LIKE, IS_VIEW, safe_divide
from feedgauge.functions.periods import (
    DAY,
    Moment,
    to_event_date,
    filter_trailing_days,
    utc_date,
)

# Sum of the normal quantiles at 0.975 and 0.8, for a two-sided alpha of 0.05 and 80% power.
_Z_ALPHA_PLUS_Z_BETA = 2.801585


def minimum_detectable_effect(
    feed: DataFrame,
    last_day: Moment,
    durations: Sequence[int] = (7, 14, 21, 28),
    arms: int = 5,
) -> DataFrame:
    """Estimate the minimum detectable effect on mean CTR for each test duration, in days.

    Assumes traffic matches the days up to ``last_day`` and is split evenly across ``arms``.
    """
    last_day, durations = utc_date(last_day), sorted(set(durations))
    recent_feed = filter_trailing_days(feed, last_day + DAY, max(durations))
    recent_feed = recent_feed.withColumn(
        "days_back", F.datediff(F.lit(last_day), to_event_date())
    )
    ctr_by_duration = ", ".join(
        f"{days}, try_divide(count_if(days_back < {days} AND {IS_LIKE}),"
        f" count_if(days_back < {days} AND {IS_VIEW}))"
        for days in durations
    )
    user_ctrs = (
        recent_feed.groupBy("user_id")
        .agg(F.expr(f"map({ctr_by_duration}) AS ctrs"))
        .selectExpr("explode(ctrs) AS (days, ctr)")
    )
    placeholders = create_literal_df(feed.sparkSession, zip(durations), {"days": "int"})
    summary = (
        union_by_name([user_ctrs, placeholders]).groupBy("days").agg(*moments("ctr"))
    )
    effects = summary.selectExpr(
        "days",
        "n AS users",
        "mean AS mean_ctr",
        "sqrt(var) AS sd_ctr",
        f"{_Z_ALPHA_PLUS_Z_BETA}D * sqrt(var * try_divide({2 * arms}, n)) AS min_effect",
    )
    return effects.select("*", safe_divide("min_effect", "mean_ctr", "relative_effect"))
