"""Partitioned Parquet tables that support incremental writes and reruns."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from feedgauge.frames import Schema, to_ddl, join_null_safe, create_literal_df
from feedgauge.sources.files import Folder, partition_name

# Writing many small partitions is I/O-bound, so it is parallelized across a few tasks.
_SUMMARY_WRITERS = 8


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema, which any Parquet reader can open.

    A ``summary`` table has few rows per partition regardless of log volume, and is written as one
    file per partition. In other tables partitioned by ``event_date``, a large day is split across
    as many tasks as needed. The rest receive one partition per write, which needs no shuffle.
    Files are sorted by ``order_by``, so that filters on those columns skip most of each file.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...] = ("event_date",)
    summary: bool = False
    order_by: tuple[str, ...] = ()

    def create(self) -> None:
        """Create the table if it does not exist."""
        Folder(self.spark, self.path).create()

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``."""
        self.create()
        location = (
            Folder(self.spark, self.path).uri.replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(self.schema)}) USING parquet"
            f" PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION '{location}'",
            args={"name": name},
        )
        self.spark.catalog.recoverPartitions(name)

    def read(self, partitions: Iterable[date | int] | None = None) -> DataFrame:
        """Read all rows, or only those with the given values of the first partition column.

        Only the requested directories are listed. A missing table returns an empty DataFrame.
        """
        folder = Folder(self.spark, self.path)
        partition_dirs = [""]
        if partitions is not None:
            partition_dirs = [
                f"{self.partition_by[0]}={value}" for value in sorted(set(partitions))
            ]
        paths = [
            f"{self.path}/{name}" for name in partition_dirs if folder.exists(name)
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

    def replace_load(self, df: DataFrame, load_id: str) -> None:
        """Replace all rows whose last partition column equals ``load_id`` with ``df``.

        At most one partition column, such as the date, may precede that column.
        """
        self.replace_partitions(df)
        folder = Folder(self.spark, self.path)
        columns = self.partition_by
        written_partitions = df.select(*columns).distinct().collect()
        parents = [f"{name}/" for name in folder.names()] if len(columns) > 1 else [""]
        load_dirs = {
            parent + partition_name(columns[-1], load_id) for parent in parents
        }
        for stale_dir in load_dirs - {
            "/".join(map(partition_name, columns, row)) for row in written_partitions
        }:
            folder.supersede(stale_dir)

    def append(self, df: DataFrame, gathered: bool = False) -> None:
        """Append rows without checking for duplicates.

        Set ``gathered`` to skip the shuffle if each task already covers few table partitions.
        """
        # With the default attempt id, this write would also commit any task output that a
        # killed run left behind in the table's staging directory.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(df, gathered).mode("append")
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.path
        )

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], days: Iterable[date] | None = None
    ) -> None:
        """Insert rows whose key is not yet in the table, using null-safe equality.

        Keys must be unique in ``df``. Pass its dates as ``days`` to scan only those partitions.
        """
        self.append(
            join_null_safe(df, self.read(days).select(*keys), keys, "left_anti")
        )

    def _writer(self, df: DataFrame, gathered: bool = False) -> DataFrameWriter:
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.schema.items()
            )
        )
        if self.summary:
            df = df.repartition(_SUMMARY_WRITERS, *self.partition_by)
        elif "event_date" in self.partition_by and not gathered:
            df = self._gather_days(df)
        if self.order_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.order_by)
        return df.write.partitionBy(*self.partition_by)

    def _gather_days(self, df: DataFrame) -> DataFrame:
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", *self.partition_by)
        # The rebalance hint requires adaptive query execution, which stateful streams disable.
        return df.repartitionByRange(*self.partition_by, F.xxhash64(*df.columns))
