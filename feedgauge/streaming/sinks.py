"""Journal and upsert sinks that apply a batch to Parquet tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.frames import Schema, union_by_name
from feedgauge.functions.periods import is_event_date_in
from feedgauge.runtime import cached
from feedgauge.sources.ledger import CommitLog
from feedgauge.sources.tables import Table
from feedgauge.streaming.job import collect_event_dates


def make_batch_writer(table: Table, batch_id: int) -> Callable[[DataFrame], None]:
    """Return a function that overwrites the batch's partition of ``table`` with a DataFrame.

    ``batch_id`` is added last, so that Spark recognizes it as a constant and does not sort by it.
    """
    return lambda df: table.replace_partitions(
        df.withColumn("batch_id", F.lit(batch_id))
    )


class Journal:
    """Stores each batch's partial aggregates, from which a job recomputes the days that changed.

    A retried batch overwrites its own partition. A commit log tracks which batches have rows for
    each day, so old days cost only storage. This suits per-user state that must be retained for
    as long as late rows can arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        order_by: str = "event_date",
    ):
        schema = {**schema, "event_date": "date", "batch_id": "bigint"}
        self._table = Table(spark, path, schema, ("batch_id",), order_by=(order_by,))
        self._ledger = CommitLog(spark, f"{path}/_ledger")

    def record(self, df: DataFrame, batch_id: int) -> list[date]:
        """Store a batch's partial aggregates and return their event dates."""
        days = collect_event_dates(df, make_batch_writer(self._table, batch_id))
        ranges_by_day = {
            str(day): _extend_batch_ranges(self._runs(day), batch_id) for day in days
        }
        self._ledger.record(**ranges_by_day)
        return days

    def batch(self, batch_id: int) -> DataFrame:
        """Read one batch's rows."""
        return self._table.read([batch_id])

    def days(self) -> list[date]:
        """Return every day that has rows, in ascending order."""
        return sorted(map(date.fromisoformat, self._ledger.latest))

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the rows for the given days across all batches."""
        days = set(days)
        batch_ranges = (batch_range for day in days for batch_range in self._runs(day))
        df = self._table.read(
            batch_id
            for first, last in batch_ranges
            for batch_id in range(first, last + 1)
        )
        return df.filter(is_event_date_in(days))

    def _runs(self, day: date) -> list[list[int]]:
        """Return the inclusive ranges of consecutive batch IDs that have rows for ``day``."""
        return self._ledger.latest.get(str(day), [])


class UpsertSink:
    """Merges each batch's changes into the affected date partitions of a table.

    Merged partitions are staged before they overwrite the old ones. If the overwrite is
    interrupted, the retried batch reapplies the staged partitions rather than merging twice.
    """

    def __init__(self, table: Table, merge_fn: Callable[[DataFrame], DataFrame]):
        self._table = table
        self._merge = merge_fn
        self._ledger = CommitLog(table.spark, f"{table.path}/_ledger")
        schema = {**table.schema, "stage": "string"}
        self._staged = Table(table.spark, f"{table.path}-staged", schema, ("stage",))

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge the changes with the stored rows and overwrite the affected partitions."""
        with cached(changes_df):
            days = collect_event_dates(changes_df)
            if not days:
                return
            if self._ledger.latest.get("staged_batch") != batch_id:
                merged_df = self._merge(
                    union_by_name([self._table.read(days), changes_df])
                )
                self._staged.replace_partitions(
                    merged_df.withColumn("stage", F.lit("latest"))
                )
                self._ledger.record(staged_batch=batch_id)
        self._table.replace_partitions(self._staged.read())


def _extend_batch_ranges(
    batch_ranges: list[list[int]], batch_id: int
) -> list[list[int]]:
    if batch_ranges and batch_ranges[-1][1] >= batch_id - 1:
        return [*batch_ranges[:-1], [batch_ranges[-1][0], batch_id]]
    return [*batch_ranges, [batch_id, batch_id]]
