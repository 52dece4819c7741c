"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.frames import Schema
from feedgauge.functions.measures import FEED, MESSAGE
from feedgauge.operators.events import union_service_logs
from feedgauge.runtime import SHUFFLE_SETTING, write_with_metrics, parallelism
from feedgauge.session import STREAM_SETTINGS
from feedgauge.sources.logs import stream_log
from feedgauge.sources.tables import Table

_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query that keeps the table ``<job_dir>/target`` up to date.

    Restarting a job in the same directory resumes from its checkpoint. Spark retries an interrupted
    batch with the same rows and batch ID, so ``publish`` must be idempotent.
    """

    # The logs that the job consumes, and the columns it reads from them (all if empty).
    services: tuple[str, ...] = (FEED, MESSAGE)
    columns: tuple[str, ...] = ()

    # Whether rows must arrive in ``loaded_at`` order.
    needs_load_order = False

    output_mode = "append"

    # The target table's schema and layout; see ``Table``.
    schema: Schema
    partition_by = ("event_date",)
    summary = False
    order_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir
        layout = (self.partition_by, self.summary, self.order_by)
        self.target = Table(spark, f"{job_dir}/target", self.schema, *layout)

    def follow(
        self,
        log_paths: Mapping[str, str],
        files_per_batch: Mapping[str, int] | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start the query on directories of Parquet files. Both mappings are keyed by service."""
        streams = {}
        for service in self.services:
            options = (
                {"maxFilesPerTrigger": str(files_per_batch[service])}
                if files_per_batch
                else {}
            )
            streams[service] = stream_log(
                self.spark, log_paths[service], service, **options
            )
        return self.start(streams.get(FEED), streams.get(MESSAGE), **trigger)

    def start(
        self,
        feed: DataFrame | None = None,
        messages: DataFrame | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Run on the given streams. Without a ``trigger``, process the available data and stop."""
        events_df = union_service_logs(feed, messages)
        if self.columns:
            events_df = events_df.select("service", *self.columns)
        writer = (
            self.transform(events_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.publish)
            .trigger(**(trigger or {"availableNow": True}))
        )
        with _apply_stream_settings(events_df.sparkSession):
            return writer.start()

    def transform(self, events_df: DataFrame) -> DataFrame:
        """Build the streaming plan, whose state is managed by Spark."""
        return events_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the query's output."""

    def finish(self) -> None:
        """Flush any pending results once the logs are known to have ended."""

    def read(self) -> DataFrame:
        """Return the job's result so far."""
        return self.target.read()


def collect_event_dates(
    df: DataFrame, write_fn: Callable[[DataFrame], None] | None = None
) -> list[date]:
    """Return the sorted distinct event dates, observed during the write if ``write_fn`` is given."""
    if write_fn:
        date_rows = write_with_metrics(
            df, write_fn, F.expr("collect_set(struct(event_date)) AS days")
        )["days"]
    else:
        date_rows = df.select("event_date").distinct().collect()
    return sorted(row.event_date for row in date_rows)


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STREAM_SETTINGS`` defaults; in local mode, cap shuffle partitions at the core count.

    State store partitions each write files in every batch and are never coalesced. A query copies
    the session's settings when it starts, so they can be restored immediately afterwards.
    """
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(SHUFFLE_SETTING)
        unset_keys = [
            key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None
        ]
        spark.conf.set(
            SHUFFLE_SETTING, min(int(original_partitions), parallelism(spark))
        )
        for key in unset_keys:
            spark.conf.set(key, STREAM_SETTINGS[key])
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_SETTING, original_partitions)
            for key in unset_keys:
                spark.conf.unset(key)
