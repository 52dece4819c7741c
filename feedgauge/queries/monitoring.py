"""Queries for 15-minute slot metrics, anomaly alerts, and alert diagnostics and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import last_closed_slot
from feedgauge.operators import anomalies, histories, slots
from feedgauge.plans import alert_checks
from feedgauge.queries import inputs
from feedgauge.runtime import make_scratch_path


def feed_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed users, likes, views and CTR per 15-minute slot and OS."""
    return slots.compute_feed_slot_metrics(inputs.feed(spark, data_dir))


def message_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sender and message counts per 15-minute slot and OS."""
    return slots.compute_message_slot_metrics(inputs.messages(spark, data_dir))


def slot_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the noon alert check for the reporting day and return the status of every metric."""
    outbox_path = make_scratch_path(spark, "alerts")
    return alert_checks.check_last_slot(
        *inputs.read_logs(spark, data_dir), inputs.NOON, outbox_path
    )


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences and alert status for every historical slot and metric."""
    metrics_df = alert_checks.get_historical_metrics(*inputs.read_logs(spark, data_dir))
    return anomalies.score(metrics_df).drop(*histories.HISTORY_COLUMNS)


def alert_outbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all historical alerts to an outbox with their text and time series, then read them back."""
    outbox_path = make_scratch_path(spark, "alerts")
    return alert_checks.post_past_alerts(
        *inputs.read_logs(spark, data_dir), outbox_path
    ).drop("event_date")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerts into episodes."""
    return anomalies.merge_alert_episodes(alert_backtest(spark, data_dir))


def alert_coefficient_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of four IQR fence coefficients would have raised."""
    return anomalies.sweep_fence_coefficients(
        alert_checks.get_historical_metrics(*inputs.read_logs(spark, data_dir))
    )


def silent_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals with no events, along with the event count for the same interval a week earlier."""
    return slots.find_traffic_gaps(inputs.read_events(spark, data_dir))


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down views in the last slot before noon by gender, source, city and arm."""
    return slots.compute_view_drilldown(
        inputs.feed(spark, data_dir), last_closed_slot(inputs.NOON)
    )


def late_rows_alert_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slots where late-arriving data changed the alert status for views."""
    return anomalies.find_late_data_status_changes(inputs.feed(spark, data_dir))
