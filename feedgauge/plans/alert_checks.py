"""Anomaly detection jobs for the latest 15-minute slot and for historical slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.periods import (
    DAY,
    SLOT,
    Moment,
    last_closed_slot,
    filter_same_slot,
    filter_time_ranges,
)
from feedgauge.operators import anomalies, histories
from feedgauge.operators.anomalies import FENCE_COEFFICIENT
from feedgauge.operators.events import union_service_logs
from feedgauge.operators.slots import HISTORY_DAYS, compute_event_slot_metrics
from feedgauge.runtime import materialize
from feedgauge.sources.outbox import alert_outbox


def check_last_slot(
    feed: DataFrame,
    messages: DataFrame,
    run_time: Moment,
    outbox_path: str,
    coef: float = FENCE_COEFFICIENT,
    silence_as_zero: bool = False,
) -> DataFrame:
    """Score the last closed slot as of ``run_time``, post its alerts, and return all scores.

    The slot is derived from ``run_time`` rather than from the data, so a slice with no events is
    reported as ``no_data``. With ``silence_as_zero``, its counts are scored as 0 and can trigger
    alerts. Only the 15 slots needed for the comparison are read.
    """
    slot = last_closed_slot(run_time)
    events = union_service_logs(
        *(filter_same_slot(log, slot, HISTORY_DAYS) for log in (feed, messages))
    )
    metrics = histories.build_slot_history(compute_event_slot_metrics(events), slot)
    if silence_as_zero:
        metrics = metrics.withColumn(
            "value", F.expr("coalesce(value, if(metric = 'ctr', NULL, 0))")
        )
    scored = materialize(anomalies.score(metrics, coef))
    alert_outbox(feed.sparkSession, outbox_path).post(
        anomalies.build_alert_messages(scored), [slot.date()]
    )
    result_columns = (
        "slot_start",
        "value",
        "history_n",
        "lower_fence",
        "upper_fence",
        "status",
    )
    return scored.select(*anomalies.SERIES_KEY, *result_columns)


def get_historical_metrics(
    feed: DataFrame, messages: DataFrame, between: tuple[Moment, Moment] | None = None
) -> DataFrame:
    """Return monitored metrics with their history, optionally for slots closed in ``between``."""
    if between is None:
        return histories.build_rolling_history(
            compute_event_slot_metrics(union_service_logs(feed, messages))
        )
    start, end = (last_closed_slot(bound) + SLOT for bound in between)
    logs = (
        filter_time_ranges(log, [(start - HISTORY_DAYS * DAY, end)])
        for log in (feed, messages)
    )
    return get_historical_metrics(*logs).filter(F.col("slot_start") >= F.lit(start))


def post_past_alerts(
    feed: DataFrame,
    messages: DataFrame,
    outbox_path: str,
    coef: float = FENCE_COEFFICIENT,
    between: tuple[Moment, Moment] | None = None,
) -> DataFrame:
    """Backfill alerts missing from the outbox and return the full outbox.

    To catch up on missed checks, pass the last check time and the current time as ``between``.
    """
    scored = anomalies.score(get_historical_metrics(feed, messages, between), coef)
    outbox = alert_outbox(feed.sparkSession, outbox_path)
    outbox.post(anomalies.build_alert_messages(scored))
    return outbox.read()
