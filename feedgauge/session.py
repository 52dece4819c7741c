"""Spark session configuration for the jobs.

The library works with any session and gives the same results in every session time zone. These
settings only affect performance and housekeeping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming jobs apply each of these themselves, unless the session already sets it.
STREAM_SETTINGS = {
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-user streaming state outgrows the heap, so it is stored on the executors' disks.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SETTINGS = {
    **STREAM_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report has more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site adds several JVM calls to each Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "feedgauge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, which ``settings`` can override.

    If ``master`` is omitted, the value passed to spark-submit is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
