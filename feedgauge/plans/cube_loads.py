"""Cube table jobs: daily load, backfill, and legacy cube repair and migration."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.parsing import parse_strict_date
from feedgauge.functions.periods import (
    DAY,
    Moment,
    filter_before,
    date_range,
    to_event_date,
    filter_on_days,
    utc,
)
from feedgauge.operators import cube
from feedgauge.operators.activity import user_activity
from feedgauge.operators.events import union_service_logs
from feedgauge.operators.profiles import get_distinct_profiles, get_first_seen_profiles
from feedgauge.plans.profile_store import refresh_profiles
from feedgauge.plans.sections import ReportFolder
from feedgauge.runtime import materialize, run_concurrently
from feedgauge.sources.ledger import CommitLog
from feedgauge.sources.schemas import CUBE, LEGACY_CUBE
from feedgauge.sources.tables import Table


def get_cube_table(spark: SparkSession, path: str) -> Table:
    """Return the cube table, partitioned by event date."""
    return Table(spark, path, CUBE, summary=True)


def load_daily_cube(
    feed: DataFrame,
    messages: DataFrame,
    run_time: Moment,
    target_path: str,
    append: bool = False,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Write the cube for the day before ``run_time`` and return the full target table.

    The day's partition is overwritten unless ``append`` is set. If ``profiles`` is omitted, it is
    derived from the full history. ``refresh_profiles`` returns the same profiles without a full
    scan, and ``latest_profiles`` counts each user only once.
    """
    table = get_cube_table(feed.sparkSession, target_path)
    table.create()
    write = table.append if append else table.replace_partitions
    write(cube.build_previous_day_cube(feed, messages, run_time, profiles))
    return table.read()


def load_catalog_cube(
    feed: DataFrame,
    messages: DataFrame,
    run_time: Moment,
    table_name: str,
    base_path: str,
) -> DataFrame:
    """Load the day before ``run_time`` into the catalog table ``table_name`` and return the table.

    The table is created at ``<base_path>/cube`` if it does not exist. Only rows loaded before
    ``run_time`` are read, so reruns are idempotent even if more data has arrived. Profiles are
    stored in ``<base_path>/profiles``, and only the first run scans the full history for them.
    """
    logs = [
        log.filter(F.col("loaded_at") < F.lit(utc(run_time)))
        for log in (feed, messages)
    ]
    # A profile is available from its load time, even if its event time is later.
    load_time_logs = (log.withColumn("time", F.col("loaded_at")) for log in logs)
    profiles = refresh_profiles(*load_time_logs, run_time, f"{base_path}/profiles")
    load_daily_cube(*logs, run_time, f"{base_path}/cube", profiles=profiles)
    get_cube_table(feed.sparkSession, f"{base_path}/cube").register(table_name)
    return feed.sparkSession.table(table_name).select(*CUBE)


def backfill_cube(
    feed: DataFrame,
    messages: DataFrame,
    first_day: Moment,
    last_day: Moment,
    target_path: str,
    days_per_step: int = 60,
    max_steps: int | None = None,
) -> list[date]:
    """Backfill a date range to match the daily load's output and return the days still pending.

    After each batch, per-day row counts are recorded in a commit log. Later runs skip days whose
    stored counts still match, so both missing and partially written days are reloaded.
    ``max_steps`` limits the number of batches so that a run fits a maintenance window.
    """
    table = get_cube_table(feed.sparkSession, target_path)
    table.create()
    commit_log = CommitLog(feed.sparkSession, f"{target_path}/_backfill")
    pending_days = _find_pending_days(
        table, commit_log, date_range(first_day, last_day)
    )
    batches = list(batched(pending_days, days_per_step))[:max_steps]
    if not batches:
        return pending_days
    last_run = utc(batches[-1][-1]) + DAY + cube.DAILY_RUN_DELAY
    first_seen_profiles = get_first_seen_profiles(
        filter_before(feed, last_run), filter_before(messages, last_run)
    )
    validity_periods = cube.compute_profile_validity_periods(first_seen_profiles)
    if len(batches) > 1:
        validity_periods = materialize(validity_periods)
    for days in batches:
        activity = user_activity(
            filter_on_days(feed, days), filter_on_days(messages, days)
        )
        cube_df = materialize(cube.build_historical_cube(activity, validity_periods))
        table.replace_partitions(cube_df)
        commit_log.record(**_count_rows_per_day(cube_df, days))
    return pending_days[len(batches) * days_per_step :]


def import_legacy_cube(legacy_df: DataFrame, target_path: str) -> None:
    """Copy a legacy cube's rows unchanged into a table partitioned by day.

    Once the copy is complete, further calls are no-ops.
    """
    commit_log = CommitLog(legacy_df.sparkSession, f"{target_path}/_adoption")
    if not commit_log.latest:
        _get_legacy_table(legacy_df.sparkSession, target_path).replace_partitions(
            _with_stored_day(legacy_df)
        )
        commit_log.record(complete=True)


def refresh_stale_days(
    feed: DataFrame, messages: DataFrame, last_refresh: Moment, target_path: str
) -> DataFrame:
    """Recompute the days of an imported legacy cube with events loaded after ``last_refresh``.

    Each affected partition is overwritten or created. Returns the full table in the legacy schema.
    """
    new_events = union_service_logs(feed, messages).filter(
        F.col("loaded_at") > F.lit(utc(last_refresh))
    )
    stale_days = [
        row.event_date
        for row in new_events.select(to_event_date()).distinct().collect()
    ]
    table = _get_legacy_table(feed.sparkSession, target_path)
    if stale_days:
        activity = user_activity(
            filter_on_days(feed, stale_days), filter_on_days(messages, stale_days)
        )
        enriched_activity = cube.attach_profiles(
            activity, get_distinct_profiles(feed, messages)
        )
        table.replace_partitions(
            _with_stored_day(cube.build_dimension_cube(enriched_activity))
        )
    return table.read().select(*LEGACY_CUBE)


def migrate_legacy_cube(legacy_df: DataFrame, output_path: str) -> DataFrame:
    """Write a typed, deduplicated cube to ``<output_path>/cube`` and return it.

    Invalid rows are written to ``<output_path>/quarantine``, and days that need reloading to
    ``<output_path>/incomplete_days``.
    """
    validated_df = cube.validate_legacy_cube(legacy_df)
    deduplicated_df = materialize(
        cube.deduplicate_legacy_cube(validated_df.filter("problem IS NULL"))
    )
    table = Table(
        legacy_df.sparkSession,
        f"{output_path}/cube",
        {**CUBE, "loads": "bigint"},
        summary=True,
    )
    quality_sections = {
        "quarantine": validated_df.filter("problem IS NOT NULL"),
        "incomplete_days": cube.incomplete_days(deduplicated_df),
    }
    run_concurrently(
        legacy_df.sparkSession,
        lambda: table.replace_partitions(deduplicated_df),
        lambda: ReportFolder(output_path, "migration").write_all(quality_sections),
    )
    return table.read()


def _find_pending_days(
    table: Table, commit_log: CommitLog, days: list[date]
) -> list[date]:
    committed_counts = commit_log.latest
    actual_counts = _count_rows_per_day(
        table.read(day for day in days if committed_counts.get(str(day))), days
    )
    return [
        day for day in days if committed_counts.get(str(day)) != actual_counts[str(day)]
    ]


def _count_rows_per_day(df: DataFrame, days: Iterable[date]) -> dict[str, int]:
    counts = dict(df.groupBy("event_date").count().collect())
    return {str(day): counts.get(day, 0) for day in days}


def _get_legacy_table(spark: SparkSession, path: str) -> Table:
    # Keep the string date as a data column: not every string round-trips through a partition path.
    return Table(
        spark,
        path,
        {**LEGACY_CUBE, "stored_day": "date"},
        ("stored_day",),
        summary=True,
    )


def _with_stored_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "stored_day", parse_strict_date(F.col("event_date").cast("string"))
    )
