"""Run a streaming job over stored logs, to backfill its tables or to test it."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.runtime import run_concurrently, clone_session
from feedgauge.sources.files import Folder
from feedgauge.sources.ledger import CommitLog
from feedgauge.sources.logs import LOG_SCHEMAS, read_log
from feedgauge.streaming.job import StreamJob

# With one open writer per delivery, a task does not have to buffer and sort all of its rows.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# An open Parquet writer buffers its rows; this limit keeps the buffer to several megabytes.
_ROWS_PER_FILE = 500_000


def replay(
    job: StreamJob, log_paths: Mapping[str, str], deliveries: int | Column = 3
) -> DataFrame:
    """Stream stored Parquet logs, keyed by service, through a job and return its final result.

    The logs are copied and split by ``deliveries``: either a number of similarly sized load-time
    buckets, or an integer expression with one delivery per value, in ascending order. The query
    stops after each delivery and restarts from its checkpoint. Call this again to resume an
    interrupted replay.
    """
    job_dir = Folder(job.spark, job.folder)
    progress = CommitLog(job.spark, f"{job.folder}/replay")
    if not progress.latest:
        staging_dir = f"waiting-{uuid.uuid4().hex[:8]}"
        delivery_names = _split_into_deliveries(
            job, log_paths, deliveries, f"{job.folder}/{staging_dir}"
        )
        progress.record(waiting=staging_dir, pending=delivery_names)
    input_dirs = {service: f"{job.folder}/inbox/{service}" for service in job.services}
    for input_dir in input_dirs.values():
        Folder(job.spark, input_dir).create()
    while progress.latest["pending"]:
        name, *remaining = progress.latest["pending"]
        for service in job.services:
            if job_dir.exists(
                delivery := f"{progress.latest['waiting']}/{service}/{name}"
            ):
                job_dir.move(delivery, f"inbox/{service}/{_number(name)}")
        job.follow(input_dirs).awaitTermination()
        progress.record(pending=remaining)
    job.finish()
    return job.read()


def replay_in_place(
    job: StreamJob, log_paths: Mapping[str, str], files_per_batch: int
) -> DataFrame:
    """Like ``replay``, but stream the source files without copying them, in no guaranteed order."""
    if job.needs_load_order:
        raise ValueError(
            f"{type(job).__name__} needs its rows in load order; use replay"
        )
    job.follow(log_paths, dict.fromkeys(log_paths, files_per_batch)).awaitTermination()
    job.finish()
    return job.read()


def _split_into_deliveries(
    job: StreamJob,
    log_paths: Mapping[str, str],
    deliveries: int | Column,
    staging_dir: str,
) -> list[str]:
    """Stage the columns that the job reads, in one write per log, and return the delivery names."""
    copy_session = clone_session(job.spark, _COPY_SETTINGS)
    logs = {
        service: read_log(copy_session, log_paths[service], service)
        for service in job.services
    }
    if isinstance(deliveries, int):
        deliveries = _bucket_by_load_time(union_by_name(logs.values()), deliveries)

    def stage_log(service: str) -> list[str]:
        columns = [
            name for name in LOG_SCHEMAS[service] if name in (job.columns or [name])
        ]
        log_df = logs[service].select(*columns, deliveries.alias("delivery"))
        writer = log_df.write.partitionBy("delivery").option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        writer.parquet(f"{staging_dir}/{service}")
        return Folder(job.spark, f"{staging_dir}/{service}").names()

    names_per_log = run_concurrently(
        job.spark, *(partial(stage_log, service) for service in logs)
    )
    return sorted(set().union(*names_per_log), key=_number)


def _bucket_by_load_time(events_df: DataFrame, num_buckets: int) -> Column:
    load_times_df = events_df.select(F.unix_seconds("loaded_at").alias("second"))
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = (
        load_times_df.approxQuantile("second", probabilities, 0.1 / num_buckets)
        if probabilities
        else []
    )
    return sum(
        (
            (F.unix_seconds("loaded_at") > int(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )


def _number(delivery: str) -> int:
    return int(delivery.removeprefix("delivery="))
