"""Monitored metrics per OS and 15-minute slot. Empty slots are omitted rather than zero-filled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import unpivot_dimensions
from feedgauge.functions.measures import (
    FEED,
    IS_FEED,
    IS_VIEW,
    MESSAGE,
    count_likes,
    count_messages,
    count_rows,
    count_users,
    count_views,
    ctr,
    max_columns,
    sum_columns,
)
from feedgauge.functions.periods import (
    SLOT,
    WEEK,
    Moment,
    period_number,
    filter_same_slot,
    to_seconds,
    to_slot_start,
    utc,
)

SLOT_KEY = ("service", "os", "slot_start")
SLOT_COUNTS = ("likes", "views", "messages")
METRICS = ("users", "views", "likes", "ctr", "messages")
SERVICE_METRICS = {
    FEED: ("users", "views", "likes", "ctr"),
    MESSAGE: ("users", "messages"),
}

# A slot is compared with the same slot on this many earlier days.
HISTORY_DAYS = 14


def compute_feed_slot_metrics(
    feed: DataFrame, dimensions: Sequence[str] = ("os",), slot: timedelta = SLOT
) -> DataFrame:
    """Compute distinct users, likes, views and CTR per slice and slot."""
    slot_counts = feed.groupBy(*dimensions, to_slot_start(slot=slot)).agg(
        count_users(), count_likes(), count_views()
    )
    return slot_counts.select("*", ctr())


def compute_message_slot_metrics(
    messages: DataFrame, dimensions: Sequence[str] = ("os",), slot: timedelta = SLOT
) -> DataFrame:
    """Count distinct senders and total messages per slice and slot."""
    return messages.groupBy(*dimensions, to_slot_start(slot=slot)).agg(
        count_users(), count_rows("messages")
    )


def aggregate_user_slots(events: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate event counts and the latest load time per service, OS, slot and user.

    The results can be merged across batches.
    """
    grouped = events.groupBy("service", "os", to_slot_start(), "user_id", *extra_keys)
    return grouped.agg(
        count_likes(), count_views(), count_messages(), *max_columns("loaded_at")
    )


def slot_metrics(user_slots: DataFrame) -> DataFrame:
    """Roll up ``aggregate_user_slots`` output into slot metrics for both services.

    Metrics that do not apply to a row's service are null.
    """
    slot_counts = user_slots.groupBy(*SLOT_KEY).agg(
        count_users(), *sum_columns(*SLOT_COUNTS)
    )
    return with_service_metrics(slot_counts)


def compute_event_slot_metrics(events: DataFrame) -> DataFrame:
    """Compute the same metrics as ``slot_metrics`` directly from both services' events."""
    grouped = events.groupBy("service", "os", to_slot_start())
    return with_service_metrics(
        grouped.agg(count_users(), count_likes(), count_views(), count_messages())
    )


def with_service_metrics(counts: DataFrame) -> DataFrame:
    """Add CTR to slot counts and null out the counts that do not apply to a row's service."""
    return counts.selectExpr(
        f"* EXCEPT ({', '.join(SLOT_COUNTS)})",
        f"if({IS_FEED}, likes, NULL) AS likes",
        f"if({IS_FEED}, views, NULL) AS views",
        "try_divide(likes, views) AS ctr",
        f"if({IS_FEED}, NULL, messages) AS messages",
    )


def find_traffic_gaps(events: DataFrame) -> DataFrame:
    """Find runs of empty slots between non-empty ones, with their traffic one week earlier.

    The anomaly check only scores non-empty slots, so a total outage is only detected here. Empty
    slots are never generated: each count is also shifted forward one week, and a running sum of
    the shifted counts gives the baseline traffic for a gap of any length.
    """
    counts = events.groupBy(
        "service", "os", period_number("time", SLOT).alias("slot")
    ).count()
    with_shifted_counts = counts.selectExpr(
        "service",
        "os",
        f"stack(2, slot, true, 0L, slot + {WEEK // SLOT}, false, count) AS (slot, has_rows, echo)",
    )
    slot_window = Window.partitionBy("service", "os").orderBy("slot")
    preceding_window = slot_window.rangeBetween(Window.unboundedPreceding, -1)
    active_slots = with_shifted_counts.select(
        "*",
        F.sum("echo").over(slot_window).alias("echoes_through"),
        F.sum("echo").over(preceding_window).alias("echoes_before"),
    ).filter("has_rows")
    start = F.lag("slot").over(slot_window) + 1
    end = F.col("slot")
    gaps = active_slots.select(
        "service",
        "os",
        F.timestamp_seconds(start * to_seconds(SLOT)).alias("gap_start"),
        F.timestamp_seconds(end * to_seconds(SLOT)).alias("gap_end"),
        (end - start).alias("slots"),
        (F.col("echoes_before") - F.lag("echoes_through").over(slot_window)).alias(
            "rows_week_before"
        ),
    )
    return gaps.filter("slots > 0")


def compute_view_drilldown(
    feed: DataFrame,
    slot_start: Moment,
    dimensions: Sequence[str] = ("gender", "source", "city", "exp_group"),
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Break down a slot's views by OS and dimension value, with their ``excess`` over the baseline.

    The baseline is a mean that counts empty days as 0, which makes the excess additive: within an
    OS, every dimension sums to the same total.
    """
    views = filter_same_slot(feed, slot_start, days).filter(IS_VIEW)
    views = views.withColumn("is_checked", F.col("time") >= F.lit(utc(slot_start)))
    counts = (
        unpivot_dimensions(views, ["os", "is_checked"], dimensions)
        .groupBy("os", "dimension", "dimension_value")
        .agg(
            F.expr("count_if(is_checked) AS views"),
            F.expr(f"count_if(NOT is_checked) / {days} AS usual_views"),
        )
    )
    return counts.selectExpr("*", "views - usual_views AS excess")
