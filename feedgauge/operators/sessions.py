"""Sessionization of feed events based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import (
    count_likes,
    count_rows,
    count_views,
    sum_columns,
)
from feedgauge.functions.periods import period_number


def sessionize_feed(
    feed: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per session. A session ends when the user is inactive for longer than ``gap``.

    A user's events in one time bucket of length ``gap`` always belong to the same session. They are
    pre-aggregated before any shuffle, so even a bot has at most 48 rows per day to sort at the
    default gap.
    """
    buckets = feed.groupBy("user_id", period_number("time", gap).alias("piece")).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        count_rows("actions"),
        count_views(),
        count_likes(),
    )
    window_sql = "PARTITION BY user_id ORDER BY piece"
    idle_time_sql = (
        f"unix_micros(first_time) - unix_micros(lag(last_time) OVER ({window_sql}))"
    )
    new_session_start = F.expr(
        f"if({idle_time_sql} <= {gap // timedelta(microseconds=1)}, NULL, first_time)"
    )
    return (
        buckets.withColumn("opens", new_session_start)
        .withColumn("session_start", F.expr(f"max(opens) OVER ({window_sql})"))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            *sum_columns("actions", "views", "likes"),
        )
    )
