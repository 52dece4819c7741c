"""Cluster utilities for all jobs: shared scratch space, checkpointing and size-limited broadcasts."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgauge.sources.files import Folder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# A million rows of a few fixed-width columns take tens of megabytes on each executor.
BROADCAST_ROW_LIMIT = 1_000_000

_MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder, which ends with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="feedgauge-")
        Folder(spark, shared_dir).remove_on_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, without creating it."""
    return f"{get_shared_dir(spark)}/feedgauge/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet table, so the optimizer knows its actual size.

    A checkpoint inherits its plan's size estimate, which iterative self-joins square each time.
    The table is written to a new directory, which is deleted when the application exits.
    """
    path = make_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    Folder(frame.sparkSession, path).remove_on_exit()
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def write_with_metrics(
    frame: DataFrame, write_fn: Callable[[DataFrame], object], *aggregates: Column
) -> dict:
    """Write ``frame`` with ``write_fn`` and return the aggregates observed during the write.

    A retried task may count rows twice, which does not affect min, max or set aggregates.
    """
    observation = Observation()
    write_fn(frame.observe(observation, *aggregates))
    return observation.get


def broadcast_if_small(frame: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame within the row limit. Larger ones are shuffled."""
    return F.broadcast(frame) if row_count <= BROADCAST_ROW_LIMIT else frame


def repartition_across_cores(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all cores before a step that is expensive for its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce such rows into one task.
    """
    return frame.repartition(parallelism(frame.sparkSession), *keys)


def repartition_if_underpartitioned(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table scan only if it has fewer partitions than there are cores."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, *keys)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster, allowing for executors yet to register."""
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get(SHUFFLE_SETTING)))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as config overrides, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they ship with the tasks that call them.

    Executors then need only NumPy and Arrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
