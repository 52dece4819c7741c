"""Streaming jobs that process each 15-minute slot once, when it closes.

``ClosedSlots`` and ``SlotAlerts`` close slots by load time, so their results do not depend on
batch boundaries, and a device whose clock runs ahead cannot close a slot early.
``WatermarkedSlots`` closes slots by event time, for sources without load timestamps.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions import measures
from feedgauge.functions.periods import (
    DAY,
    EPOCH,
    SLOT,
    Moment,
    to_event_date,
    to_seconds,
    to_slot_start,
    utc,
    filter_time_ranges,
)
from feedgauge.operators import anomalies, histories, slots
from feedgauge.operators.anomalies import FENCE_COEFFICIENT
from feedgauge.runtime import write_with_metrics, run_concurrently
from feedgauge.sources.ledger import CommitLog
from feedgauge.sources.outbox import ALERT_SCHEMA, alert_outbox
from feedgauge.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from feedgauge.sources.tables import Table
from feedgauge.streaming.job import StreamJob
from feedgauge.streaming.sinks import Journal

_SLOT_KEY_SCHEMA = {"service": "string", "os": "string", "slot_start": "timestamp"}
_SLOT_METRICS_SCHEMA = {
    **_SLOT_KEY_SCHEMA,
    "users": "bigint",
    "likes": "bigint",
    "views": "bigint",
    "ctr": "double",
    "messages": "bigint",
    "event_date": "date",
}
_USER_SLOTS_SCHEMA = {
    **_SLOT_KEY_SCHEMA,
    **dict.fromkeys(("user_id", "days_late", *slots.SLOT_COUNTS), "bigint"),
    "loaded_at": "timestamp",
}
_TIMED_SLOTS_SCHEMA = {
    **_SLOT_KEY_SCHEMA,
    **dict.fromkeys(("user_id", *slots.SLOT_COUNTS), "bigint"),
    "time": "timestamp",
}
_LATE_ROWS_SCHEMA = {
    "service": "string",
    **FEED_ACTIONS,
    **MESSAGE_ACTIONS,
    "batch_id": "bigint",
}

_MIN_SLOT_START = "0002-01-01"
_MICROSECOND = timedelta(microseconds=1)


class WatermarkedSlots(StreamJob):
    """Appends metrics per service and OS once event time is ``lateness`` past a slot's end.

    Each service has its own watermark, updated after every batch, so an idle log neither blocks
    the other nor has its slots closed by it. Rows that arrive for a closed slot are dropped.
    """

    columns = ("user_id", "time", "action", "os")
    needs_load_order = True
    schema = _SLOT_METRICS_SCHEMA
    summary = True

    def __init__(self, spark: SparkSession, job_dir: str, lateness: timedelta = SLOT):
        super().__init__(spark, job_dir)
        self.lateness = lateness
        self._journal = Journal(
            spark, f"{job_dir}/journal", _TIMED_SLOTS_SCHEMA, order_by="slot_start"
        )
        self._ledger = CommitLog(spark, f"{job_dir}/ledger")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._ledger.latest.get("batch_id") == batch_id:
            return
        prev_open_from = self._ledger.latest.get("open_from", {})
        counts_df = (
            batch_df.filter(~_is_closed(to_slot_start(), prev_open_from))
            .groupBy("service", "os", to_slot_start(), "user_id", to_event_date())
            .agg(
                measures.count_likes(),
                measures.count_views(),
                measures.count_messages(),
                *measures.max_columns("time"),
            )
        )
        self._journal.record(counts_df, batch_id)
        watermark = F.expr(
            f"timestamp_seconds(unix_seconds(max(time)) - {to_seconds(self.lateness)})"
        )
        watermarks_df = (
            self._journal.batch(batch_id)
            .groupBy("service")
            .agg(watermark.alias("time"))
        )
        new_open_from, days = dict(prev_open_from), set()
        for service, start in watermarks_df.select(
            "service", F.unix_seconds(to_slot_start())
        ).collect():
            new_open_from[service] = max(start, prev_open_from.get(service, start))
            first_day = (
                _epoch_seconds_to_date(prev_open_from[service])
                if service in prev_open_from
                else date.min
            )
            days |= {
                day
                for day in self._journal.days()
                if first_day <= day <= _epoch_seconds_to_date(start)
            }
        slot_start = F.col("slot_start")
        is_newly_closed = _is_closed(slot_start, new_open_from) & ~_is_closed(
            slot_start, prev_open_from
        )
        metrics_df = slots.slot_metrics(
            self._journal.read(days).filter(is_newly_closed)
        )
        self.target.insert_new(
            metrics_df.select("*", to_event_date("slot_start")), slots.SLOT_KEY, days
        )
        self._ledger.record(batch_id=batch_id, open_from=new_open_from)


class SlotClosingJob(StreamJob):
    """Journals counts per slot and user, and closes a slot once both logs are loaded past it.

    An idle log keeps slots open; use ``close_before`` to force them closed.
    """

    needs_load_order = True
    summary = True

    def __init__(self, spark: SparkSession, job_dir: str, wait: timedelta):
        super().__init__(spark, job_dir)
        self.wait = wait
        self._journal = Journal(
            spark, f"{job_dir}/journal", _USER_SLOTS_SCHEMA, order_by="slot_start"
        )
        self._ledger = CommitLog(spark, f"{job_dir}/ledger")

    @property
    def open_from(self) -> datetime:
        """Slots that start before this timestamp are closed."""
        return utc(self._ledger.latest.get("open_from", _MIN_SLOT_START))

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._ledger.latest.get("batch_id") == batch_id:
            return
        load_times = self._load_times(self.take_in(batch_df, batch_id))
        cutoff = self.open_from
        if set(load_times) == set(self.services):
            cutoff = EPOCH + min(load_times.values()) * _MICROSECOND - self.wait - SLOT
        self._advance(cutoff, batch_id=batch_id, loaded_micros=load_times)

    def close_before(self, cutoff: Moment) -> None:
        """Close every slot that starts before ``cutoff``. Call this while the query is stopped."""
        self._advance(utc(cutoff))

    def finish(self) -> None:
        if days := self._journal.days():
            self.close_before(days[-1] + DAY)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        """Write a batch's counts to the journal and return its latest load time per service."""
        counts_df = slots.aggregate_user_slots(
            batch_df, histories.days_late(), to_event_date()
        )
        max_load_time_exprs = (
            F.expr(
                f"unix_micros(max(if(service = '{service}', loaded_at, NULL))) AS {service}"
            )
            for service in self.services
        )
        load_times = write_with_metrics(
            counts_df,
            partial(self._journal.record, batch_id=batch_id),
            *max_load_time_exprs,
        )
        return {
            service: micros
            for service, micros in load_times.items()
            if micros is not None
        }

    @abstractmethod
    def close(self, start: datetime, end: datetime, days: list[date]) -> None:
        """Publish the slots that start in ``[start, end)``. ``days`` lists their event dates."""

    def _load_times(self, batch_load_times: dict[str, int]) -> dict[str, int]:
        """Return each service's latest load time, including this batch, in epoch microseconds."""
        load_times = dict(self._ledger.latest.get("loaded_micros", {}))
        for service, micros in batch_load_times.items():
            load_times[service] = max(micros, load_times.get(service, micros))
        return load_times

    def _advance(self, cutoff: datetime, **progress) -> None:
        start = self.open_from
        days = [
            day for day in self._journal.days() if start.date() <= day <= cutoff.date()
        ]
        if cutoff > start and days:
            self.close(max(start, utc(days[0])), cutoff, days)
        self._ledger.record(open_from=max(start, cutoff).isoformat(), **progress)


class ClosedSlots(SlotClosingJob):
    """Appends metrics per service and OS once for each slot, and never updates them.

    Rows loaded more than ``wait`` after their slot's end go to the ``late_rows`` table, as do
    rows that arrive out of order for a slot that is already closed.
    """

    schema = _SLOT_METRICS_SCHEMA

    def __init__(self, spark: SparkSession, job_dir: str, wait: timedelta = SLOT):
        super().__init__(spark, job_dir, wait)
        self.late_rows = Table(
            spark, f"{job_dir}/late_rows", _LATE_ROWS_SCHEMA, ("batch_id",)
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        deadline = F.timestamp_seconds(
            F.unix_seconds(to_slot_start()) + to_seconds(SLOT + self.wait)
        )
        is_on_time = (F.col("loaded_at") <= deadline) & (
            to_slot_start() >= F.lit(self.open_from)
        )
        late_df = batch_df.filter(~is_on_time).withColumn("batch_id", F.lit(batch_id))
        load_times, _ = run_concurrently(
            self.spark,
            partial(super().take_in, batch_df.filter(is_on_time), batch_id),
            partial(self.late_rows.replace_partitions, late_df),
        )
        return load_times

    def close(self, start: datetime, end: datetime, days: list[date]) -> None:
        metrics_df = slots.slot_metrics(
            filter_time_ranges(self._journal.read(days), [(start, end)], "slot_start")
        )
        self.target.insert_new(
            metrics_df.select("*", to_event_date("slot_start")), slots.SLOT_KEY, days
        )


class SlotAlerts(SlotClosingJob):
    """Checks each slot for anomalies as it ends and writes alerts exactly once to the target outbox.

    A check uses only the rows loaded by then, so a late row is excluded from its own slot's check
    but included in the history for later ones.
    """

    columns = ("user_id", "time", "action", "os", "loaded_at")
    schema = ALERT_SCHEMA

    def __init__(
        self, spark: SparkSession, job_dir: str, coef: float = FENCE_COEFFICIENT
    ):
        super().__init__(spark, job_dir, wait=timedelta(0))
        self.coef = coef

    def close(self, start: datetime, end: datetime, days: list[date]) -> None:
        offsets = [days_back * DAY for days_back in range(slots.HISTORY_DAYS + 1)]
        journal_df = self._journal.read(
            day - offset for day in days for offset in offsets
        )
        # A live batch closes a slot or two, so filter the history to those times of day.
        counts_df = filter_time_ranges(
            journal_df,
            [(start - offset, end - offset) for offset in offsets],
            "slot_start",
        )
        history_df = histories.build_point_in_time_history(
            histories.build_slot_versions(counts_df)
        )
        scored_df = anomalies.score(
            filter_time_ranges(history_df, [(start, end)], "slot_start"), self.coef
        )
        alert_outbox(self.spark, self.target.path).post(
            anomalies.build_alert_messages(scored_df), days
        )


def _is_closed(slot_start: Column, open_from: dict[str, int]) -> Column:
    """Return whether a slot starts before its service's first open slot (in epoch seconds)."""
    is_closed = F.lit(False)
    for service, start in open_from.items():
        is_closed |= (F.col("service") == service) & (
            slot_start < F.timestamp_seconds(F.lit(start))
        )
    return is_closed


def _epoch_seconds_to_date(epoch_seconds: int) -> date:
    return (EPOCH + timedelta(seconds=epoch_seconds)).date()
