"""Streaming jobs that maintain dashboard tables. A late row updates its slot or day.

These jobs aggregate in Spark's state store, so the cost of a batch is proportional to its size. By
default every late row is counted and state is never evicted. Pass ``forget_after`` to set a
watermark, which bounds the state and drops rows that arrive later than that.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.functions.measures import (
    FEED,
    IS_FEED,
    IS_MESSAGE,
    count_likes,
    count_rows,
    count_views,
    ctr,
    max_columns,
    safe_divide,
    sum_columns,
)
from feedgauge.functions.periods import (
    DAY,
    SLOT,
    to_event_date,
    to_seconds,
    to_slot_start,
)
from feedgauge.operators.sketches import user_sketch
from feedgauge.runtime import cached
from feedgauge.streaming.job import StreamJob, collect_event_dates
from feedgauge.streaming.sinks import UpsertSink


class LiveJob(StreamJob):
    """A job whose state is grouped by calendar ``period``."""

    output_mode = "update"
    period = DAY

    def __init__(
        self, spark: SparkSession, job_dir: str, forget_after: timedelta | None = None
    ):
        super().__init__(spark, job_dir)
        self.forget_after = forget_after

    def with_period(self, events_df: DataFrame) -> DataFrame:
        """Add each row's period start as ``slot_start``, and apply the watermark if configured."""
        events_df = events_df.withColumn("slot_start", to_slot_start(slot=self.period))
        if self.forget_after is None:
            return events_df
        delay_seconds = to_seconds(self.period + self.forget_after)
        return events_df.withWatermark("slot_start", f"{delay_seconds} seconds")


class LiveSummary(LiveJob):
    """A job that upserts each batch's changes into a summary table with few rows per day."""

    summary = True

    def __init__(
        self, spark: SparkSession, job_dir: str, forget_after: timedelta | None = None
    ):
        super().__init__(spark, job_dir, forget_after)
        self._upserts = UpsertSink(self.target, self.merge)

    @abstractmethod
    def changes(self, updates_df: DataFrame) -> DataFrame:
        """Reduce a batch of the query's output to one change per target row."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Combine stored rows with their changes."""

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._upserts.apply(
            self.changes(batch_df.select("*", to_event_date("slot_start"))), batch_id
        )


class ExactCounts(LiveSummary):
    """A summary that counts events and distinct users for each period and value of ``slice_by``.

    Streaming queries do not support distinct counts, and ``dropDuplicates`` would send all of a
    bot's rows to one task. Instead, the state holds a row count per user, which is partially
    aggregated before the shuffle. A user is new if the current batch contains all of their rows.
    """

    slice_by: str

    def transform(self, events_df: DataFrame) -> DataFrame:
        """Union the batch's rows with the running count, ``rows_so_far``, of each of its users."""
        period_events_df = self.with_period(events_df).drop("time")
        running_counts_df = period_events_df.groupBy(
            "slot_start", self.slice_by, "user_id"
        ).agg(count_rows("rows_so_far"))
        return union_by_name([period_events_df, running_counts_df])

    def added_per_user(self, updates_df: DataFrame) -> DataFrame:
        """Return each user's counts in this batch, and whether the user ``is_new`` to the period."""
        is_event = "rows_so_far IS NULL"
        user_counts_df = updates_df.groupBy(
            "event_date", "slot_start", self.slice_by, "user_id"
        ).agg(
            F.expr(f"count_if({is_event}) = max(rows_so_far) AS is_new"),
            count_views(),
            count_likes(),
            F.expr(f"count_if({is_event} AND {IS_MESSAGE}) AS messages"),
        )
        # Exclude rows behind the watermark, which never reached the state store.
        return user_counts_df.filter("is_new IS NOT NULL")


class FeedSlots(ExactCounts):
    """Maintains the feed's users, likes, views and CTR per OS and 15-minute slot."""

    services = (FEED,)
    columns = ("user_id", "time", "action", "os")
    period = SLOT
    slice_by = "os"
    schema = {
        "os": "string",
        "slot_start": "timestamp",
        "users": "bigint",
        "likes": "bigint",
        "views": "bigint",
        "ctr": "double",
        "event_date": "date",
    }

    def changes(self, updates_df: DataFrame) -> DataFrame:
        by_slot = self.added_per_user(updates_df).groupBy(
            "event_date", "os", "slot_start"
        )
        return by_slot.agg(
            F.expr("count_if(is_new) AS users"), *sum_columns("likes", "views")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        by_slot = df.groupBy("event_date", "os", "slot_start")
        return by_slot.agg(*sum_columns("users", "likes", "views")).select("*", ctr())


class DailyKpis(ExactCounts):
    """Maintains the KPIs of both services in one row per day."""

    columns = ("user_id", "time", "action")
    slice_by = "service"
    schema = {
        "event_date": "date",
        "feed_dau": "bigint",
        "views": "bigint",
        "likes": "bigint",
        "ctr": "double",
        "message_dau": "bigint",
        "messages": "bigint",
        "messages_per_user": "double",
    }

    def changes(self, updates_df: DataFrame) -> DataFrame:
        return (
            self.added_per_user(updates_df)
            .groupBy("event_date")
            .agg(
                F.expr(f"count_if(is_new AND {IS_FEED}) AS feed_dau"),
                F.expr(f"count_if(is_new AND {IS_MESSAGE}) AS message_dau"),
                *sum_columns("views", "likes", "messages"),
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        daily_df = df.groupBy("event_date").agg(
            *sum_columns("feed_dau", "message_dau", "views", "likes", "messages")
        )
        return daily_df.select(
            "*", ctr(), safe_divide("messages", "message_dau", "messages_per_user")
        )


class DailyUserEstimates(LiveSummary):
    """Counts feed rows and estimates users per day and OS, with one small HLL sketch per group."""

    services = (FEED,)
    columns = ("user_id", "time", "os")
    schema = {
        "event_date": "date",
        "os": "string",
        "actions": "bigint",
        "users_estimate": "bigint",
    }

    def transform(self, events_df: DataFrame) -> DataFrame:
        users_estimate = F.hll_sketch_estimate(user_sketch()).alias("users_estimate")
        by_day = self.with_period(events_df).groupBy("slot_start", "os")
        return by_day.agg(count_rows("actions"), users_estimate)

    def changes(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.select(*self.schema)

    def merge(self, df: DataFrame) -> DataFrame:
        # Running counts only increase, so the row with the highest count is the latest.
        latest_estimate = F.max_by("users_estimate", "actions").alias("users_estimate")
        return df.groupBy("event_date", "os").agg(
            *max_columns("actions"), latest_estimate
        )


class SharedAudience(LiveJob):
    """Appends a row per user and day as soon as the user has used both services that day."""

    columns = ("user_id", "time")
    schema = {"event_date": "date", "user_id": "bigint"}

    def transform(self, events_df: DataFrame) -> DataFrame:
        by_user_day = self.with_period(events_df).groupBy("slot_start", "user_id")
        return by_user_day.agg(
            F.expr(f"bool_or({IS_FEED}) AND bool_or({IS_MESSAGE}) AS used_both")
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.filter("used_both").select(to_event_date("slot_start"), "user_id")
        ) as user_days_df:
            self.target.insert_new(
                user_days_df, user_days_df.columns, collect_event_dates(user_days_df)
            )
