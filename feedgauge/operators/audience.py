"""Active user counts for the feed, the messenger and both. Receiving a message is not activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.functions.measures import (
    APP,
    FEED,
    IS_FEED,
    IS_MESSAGE,
    MESSAGE,
    count_rows,
    safe_divide,
)
from feedgauge.functions.periods import to_event_date
from feedgauge.operators.events import union_service_logs

# Lookback window in days for each rolling active user metric, including the current day.
ACTIVE_USER_SPANS = {"dau": 1, "wau": 7, "mau": 30}

_OVERLAP_SEGMENTS = {
    "both": "in_feed AND sent",
    "feed_only": "in_feed AND NOT sent",
    "message_only": "sent AND NOT in_feed",
    "recipient_only": "NOT in_feed AND NOT sent",
}


def compute_daily_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users of both services, of each service exclusively, and of either."""
    return (
        _flag_services_used(feed, messages)
        .groupBy("event_date")
        .agg(
            F.expr("count_if(in_feed AND sent) AS both_users"),
            F.expr("count_if(NOT sent) AS feed_only_users"),
            F.expr("count_if(NOT in_feed) AS message_only_users"),
            count_rows("app_users"),
        )
    )


def compute_service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users in four segments by all-time service usage, including recipient-only users."""
    roles = union_by_name(
        [
            feed.selectExpr("user_id", "true AS in_feed", "false AS sent"),
            messages.selectExpr(
                "stack(2, user_id, true, receiver_id, false) AS (user_id, sent)",
                "false AS in_feed",
            ),
        ]
    )
    user_flags = (
        roles.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("bool_or(in_feed) AS in_feed"), F.expr("bool_or(sent) AS sent"))
    )
    segment_counts = user_flags.agg(
        count_rows("everyone"),
        *(
            F.expr(f"count_if({condition})").alias(name)
            for name, condition in _OVERLAP_SEGMENTS.items()
        ),
    )
    segments = segment_counts.unpivot(
        "everyone", list(_OVERLAP_SEGMENTS), "segment", "users"
    )
    return segments.select(
        "segment", "users", safe_divide("users", "everyone", "share")
    )


def rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each service and the whole app.

    Each visit emits +1 on its date and -1 when it leaves the lookback window or the user next
    visits, whichever comes first. The rolling count is the cumulative sum of these deltas, which
    avoids exploding each user-day into the 30 windows that contain it.
    """
    stack_args = ", ".join(
        f"'{name}', event_date, users, '{name}', event_date + least(pause, {window_days}), -users"
        for name, window_days in ACTIVE_USER_SPANS.items()
    )
    deltas = _count_users_by_visit_gap(_flag_services_used(feed, messages)).selectExpr(
        "service",
        f"stack({2 * len(ACTIVE_USER_SPANS)}, {stack_args}) AS (span, event_date, change)",
    )
    net_deltas = [
        F.expr(f"sum(if(span = '{name}', change, 0)) AS {name}")
        for name in ACTIVE_USER_SPANS
    ]
    cumulative_window = Window.partitionBy("service").orderBy("event_date")
    counts = (
        deltas.groupBy("service", "event_date")
        .agg(*net_deltas)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ACTIVE_USER_SPANS}
        )
    )
    return counts.filter("dau > 0").select("*", safe_divide("dau", "mau", "stickiness"))


def _count_users_by_visit_gap(user_days: DataFrame) -> DataFrame:
    """Count ``users`` by service, day and number of days until their next visit (``pause``).

    Gaps are capped at the longest lookback window, which also applies if there is no next visit.
    """
    later_days_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("event_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def days_to_next_visit(is_active: Column) -> Column:
        next_visit = F.min(F.when(is_active, F.col("event_date"))).over(
            later_days_window
        )
        max_gap = F.lit(max(ACTIVE_USER_SPANS.values()))
        return F.when(is_active, F.least(F.datediff(next_visit, "event_date"), max_gap))

    gaps = {
        FEED: days_to_next_visit(F.col("in_feed")),
        MESSAGE: days_to_next_visit(F.col("sent")),
        APP: days_to_next_visit(F.lit(True)),
    }
    return (
        user_days.withColumns(gaps)
        .unpivot("event_date", list(gaps), "service", "pause")
        .filter("pause IS NOT NULL")
        .groupBy("service", "event_date", "pause")
        .agg(count_rows("users"))
    )


def _flag_services_used(feed: DataFrame, messages: DataFrame) -> DataFrame:
    user_days = union_service_logs(feed, messages).groupBy(to_event_date(), "user_id")
    return user_days.agg(
        F.expr(f"bool_or({IS_FEED}) AS in_feed"),
        F.expr(f"bool_or({IS_MESSAGE}) AS sent"),
    )
