"""Approximate metrics from fixed-size sketches, for when exact results would shuffle every user."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import APP, count_rows
from feedgauge.functions.periods import (
    Moment,
    filter_before,
    to_event_date,
    get_week_start,
    to_week_start,
)
from feedgauge.operators.audience import ACTIVE_USER_SPANS
from feedgauge.operators.cohorts import format_audience_flow, get_user_weeks

# 2^15 HyperLogLog registers take 32 KB and have a standard error of 0.6%.
HLL_BITS = 15


def user_sketch() -> Column:
    """Return an aggregate expression that builds a mergeable HLL sketch of distinct users."""
    return F.hll_sketch_agg("user_id", HLL_BITS)


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one ``sketch`` of active users per service and day."""
    return events.groupBy("service", to_event_date()).agg(user_sketch().alias("sketch"))


def estimate_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and lifetime users per service and for the whole app."""
    daily_sketches = (
        sketches.selectExpr(
            f"explode(array(service, '{APP}')) AS service", "event_date", "sketch"
        )
        .groupBy("service", "event_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    lookback_days = {name: span - 1 for name, span in ACTIVE_USER_SPANS.items()}
    return daily_sketches.selectExpr(
        "service",
        "event_date",
        *(
            "hll_sketch_estimate(hll_union_agg(sketch) OVER (PARTITION BY service"
            f" ORDER BY unix_date(event_date) RANGE {lookback} PRECEDING)) AS {name}"
            for name, lookback in {**lookback_days, "total_users": "UNBOUNDED"}.items()
        ),
    )


def estimate_audience_flow(events: DataFrame, as_of: Moment) -> DataFrame:
    """Approximate ``audience_flow`` using one sketch per week and status.

    Statuses are derived per user first. Subtracting two weekly estimates would lose a few churned
    users in the error on millions, whereas a dedicated sketch preserves their relative accuracy.
    """
    over_clause = "OVER (PARTITION BY user_id ORDER BY week_start)"
    user_weeks = get_user_weeks(filter_before(events, as_of)).selectExpr(
        "*",
        f"if(lag(week_start) {over_clause} = week_start - 7, 'retained', 'new') AS now",
        f"if(lead(week_start) {over_clause} = week_start + 7, NULL, 'gone') AS next",
    )
    statuses = user_weeks.selectExpr(
        "user_id",
        "stack(2, week_start, now, week_start + 7, next) AS (week_start, status)",
    )
    return format_audience_flow(
        statuses.filter(
            F.col("status").isNotNull()
            & (F.col("week_start") <= F.lit(get_week_start(as_of)))
        )
        .groupBy("week_start", "status")
        .agg(F.hll_sketch_estimate(user_sketch()).alias("users"))
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users who account for roughly ``min_share`` or more of the rows per service and week.

    The result includes every user at or above ``min_share`` and none below half of it. The error
    of a frequent-items sketch with m counters is at most 3.5/m of the rows, which here is under a
    quarter of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(14 / min_share)
    weekly_top_users = events.groupBy("service", to_week_start()).agg(
        count_rows("total_rows"),
        F.expr(f"approx_top_k(user_id, {top_k}, {num_counters}) AS top"),
    )
    candidates = weekly_top_users.selectExpr(
        "*", "inline(top) AS (user_id, rows_estimate)"
    )
    return candidates.filter(
        f"rows_estimate >= {0.75 * min_share}D * total_rows"
    ).select("service", "week_start", "user_id", "total_rows", "rows_estimate")
