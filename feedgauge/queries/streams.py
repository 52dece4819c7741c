"""Queries that replay the full logs through each streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.periods import to_week_start
from feedgauge.queries import inputs
from feedgauge.runtime import make_scratch_path
from feedgauge.streaming import (
    archive,
    closing_slots,
    experiment_monitor,
    live_cube,
    live_metrics,
)
from feedgauge.streaming.job import StreamJob
from feedgauge.streaming.replay import replay


def stream_feed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed metrics per 15-minute slot and OS, updated as late rows arrive."""
    return _replay_job(spark, data_dir, live_metrics.FeedSlots).drop("event_date")


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs for both services."""
    return _replay_job(spark, data_dir, live_metrics.DailyKpis)


def stream_daily_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed row counts and approximate distinct user counts per OS."""
    return _replay_job(spark, data_dir, live_metrics.DailyUserEstimates)


def stream_shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each user was active in both services."""
    return _replay_job(spark, data_dir, live_metrics.SharedAudience)


def stream_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent and received message counts and distinct contact counts per user and day."""
    return _replay_job(spark, data_dir, live_cube.MessageActivity)


def stream_daily_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily activity cube by gender, age and OS."""
    return _replay_job(spark, data_dir, live_cube.DailyCube)


def stream_closed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slot metrics for both services as published 15 minutes after each slot ended."""
    return _replay_job(spark, data_dir, closing_slots.ClosedSlots).drop("event_date")


def stream_watermarked_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs in weekly batches and return slots finalized by the event-time watermark."""
    job = closing_slots.WatermarkedSlots(
        spark, make_scratch_path(spark, "WatermarkedSlots")
    )
    weekly_batch_key = F.unix_date(to_week_start("loaded_at"))
    return replay(job, inputs.get_log_paths(data_dir), weekly_batch_key).drop(
        "event_date"
    )


def stream_slot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by evaluating each slot at its end time."""
    outbox = _replay_job(spark, data_dir, closing_slots.SlotAlerts)
    return outbox.drop("series", "message", "event_date")


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment monitor's latest results for both rankers."""
    experiment_settings = (inputs.RANKER_PAIRS, inputs.AB_WEEK)
    return _replay_job(
        spark, data_dir, experiment_monitor.ExperimentMonitor, *experiment_settings
    )


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed event archive."""
    return _replay_job(spark, data_dir, archive.FeedArchive)


def _replay_job(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], *settings
) -> DataFrame:
    job = job_type(spark, make_scratch_path(spark, job_type.__name__), *settings)
    return replay(job, inputs.get_log_paths(data_dir))
