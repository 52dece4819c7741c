"""Warehouse queries: cube loads, per-user tables, file ingestion and data quality audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.periods import to_event_date, utc
from feedgauge.operators import activity, cube, profiles, quality
from feedgauge.operators.events import union_service_logs
from feedgauge.plans import cube_loads, ingestion, user_state
from feedgauge.queries import inputs
from feedgauge.runtime import make_scratch_path
from feedgauge.sources import schemas

LAST_CUBE_REFRESH = "2023-02-20 12:00:00"

# Three daily runs, followed by a rerun of the last one.
CUBE_RUN_TIMES = (
    "2023-02-20 12:00:00",
    "2023-02-21 12:00:00",
    inputs.NOON,
    inputs.NOON,
)

# The ``loaded_at`` cutoffs that split the logs into three batches.
DELIVERY_CUTOFFS = ("2023-02-01", "2023-02-22")


def daily_cube_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the noon load of the previous day's cube twice on a new table and return its contents."""
    logs = inputs.read_logs(spark, data_dir)
    target_path = make_scratch_path(spark, "cube")
    cube_loads.load_daily_cube(*logs, inputs.NOON, target_path)
    return cube_loads.load_daily_cube(*logs, inputs.NOON, target_path)


def cube_named_table_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run several daily cube loads into a new catalog table, persisting profiles between runs."""
    logs = inputs.read_logs(spark, data_dir)
    target_path = make_scratch_path(spark, "named-cube")
    table_name = f"activity_cube_{uuid.uuid4().hex}"
    for run_time in CUBE_RUN_TIMES:
        cube_df = cube_loads.load_catalog_cube(*logs, run_time, table_name, target_path)
    return cube_df


def cube_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cube for all event dates, stopping halfway and then resuming."""
    logs = inputs.read_logs(spark, data_dir)
    target_path = make_scratch_path(spark, "cube")
    start_date, end_date = (
        union_service_logs(*logs)
        .agg(F.min(to_event_date()), F.max(to_event_date()))
        .first()
    )
    if start_date is not None:
        days_per_step = (end_date - start_date).days // 2 + 1
        cube_loads.backfill_cube(
            *logs,
            start_date,
            end_date,
            target_path,
            days_per_step=days_per_step,
            max_steps=1,
        )
        cube_loads.backfill_cube(
            *logs, start_date, end_date, target_path, days_per_step=days_per_step
        )
    return cube_loads.get_cube_table(spark, target_path).read()


def cube_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored cube and recompute the dates that received rows since its last refresh."""
    target_path = make_scratch_path(spark, "legacy-cube")
    cube_loads.import_legacy_cube(_read_stored_cube(spark, data_dir), target_path)
    return cube_loads.refresh_stale_days(
        *inputs.read_logs(spark, data_dir), LAST_CUBE_REFRESH, target_path
    )


def stored_cube_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stored cube to the correct types and remove duplicates created by reruns."""
    return cube_loads.migrate_legacy_cube(
        _read_stored_cube(spark, data_dir), make_scratch_path(spark, "migration")
    )


def cube_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much users with multiple profiles inflate the cube's daily totals."""
    return cube.overcount_audit(*inputs.read_logs(spark, data_dir))


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, incomplete, duplicate, late and early rows per day in both logs."""
    return quality.compute_log_quality(*inputs.read_logs(spark, data_dir))


def log_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text export and return each line's parsed values or rejection reason."""
    lines = inputs.table(spark, data_dir, "log_export_lines", schemas.LOG_EXPORT_LINES)
    return ingestion.ingest_log_export(
        lines, "export", make_scratch_path(spark, "log-export")
    )


def unit_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded unit files and return each line's parsed values or rejection reason."""
    files = inputs.table(spark, data_dir, "unit_files", schemas.UNIT_FILES)
    return ingestion.ingest_unit_files(
        files, "uploads", make_scratch_path(spark, "unit-files")
    )


def user_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logs into the user state table in three batches, delivering the second twice."""
    logs = inputs.read_logs(spark, data_dir)
    target_path = make_scratch_path(spark, "user-state")
    since_first_cutoff, since_second_cutoff = (
        F.col("loaded_at") >= F.lit(utc(cutoff)) for cutoff in DELIVERY_CUTOFFS
    )
    batch_filters = {
        "first": ~since_first_cutoff,
        "second": since_first_cutoff & ~since_second_cutoff,
        "third": since_second_cutoff,
    }
    for batch_id in ("first", "second", "second", "third"):
        user_state.merge_delivery(
            *(log.filter(batch_filters[batch_id]) for log in logs),
            batch_id,
            target_path,
        )
    return user_state.read_user_state(spark, target_path)


def user_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and received messages and distinct contacts per user and day."""
    return activity.aggregate_message_activity(inputs.messages(spark, data_dir))


def user_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed views and likes per user and day."""
    return activity.aggregate_feed_activity(inputs.feed(spark, data_dir))


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user activity joined with profiles, the input to the cube aggregation."""
    return cube.user_days(*inputs.read_logs(spark, data_dir))


def user_profiles_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct profiles for each user."""
    return profiles.get_distinct_profiles(*inputs.read_logs(spark, data_dir))


def user_profiles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each user."""
    return profiles.latest_profiles(*inputs.read_logs(spark, data_dir))


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's profile versions with their validity intervals (SCD Type 2)."""
    return profiles.build_profile_history(inputs.feed(spark, data_dir))


def _read_stored_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "stored_cube", schemas.LEGACY_CUBE)
