"""Anomaly detection on metric values, using the history built by the ``histories`` module.

A value triggers an alert if it lies strictly outside Tukey's fences, ``coef`` interquartile ranges
beyond the quartiles of its history. With a constant history, any change triggers an alert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import (
    create_literal_df,
    union_by_name,
    with_columns_evaluated_once,
)
from feedgauge.functions.measures import IS_VIEW, count_rows, safe_divide
from feedgauge.functions.periods import (
    SLOT,
    to_event_date,
    day_sql,
    format_utc_minute,
    period_number,
    to_seconds,
)
from feedgauge.operators import histories
from feedgauge.operators.events import union_service_logs
from feedgauge.operators.slots import SERVICE_METRICS, SLOT_KEY, aggregate_user_slots

FENCE_COEFFICIENT = 1.5
SERIES_KEY = ("service", "os", "metric")

# Values and fences are compared at this precision so floating-point error never triggers an alert.
_DECIMALS = 9


def score(metric_values: DataFrame, coef: float = FENCE_COEFFICIENT) -> DataFrame:
    """Add ``history_n``, fences and a status: ``no_data``, ``no_history``, ``alert`` or ``ok``."""
    with_fences = _with_fences(
        _with_quartiles(metric_values).withColumn("coef", F.lit(float(coef)))
    )
    status = F.expr("""CASE WHEN value IS NULL THEN 'no_data'
                WHEN history_n = 0 THEN 'no_history'
                WHEN value < lower_fence OR value > upper_fence THEN 'alert'
                ELSE 'ok' END""")
    return with_fences.withColumn("status", status).drop("q1", "q3", "coef")


def build_alert_messages(scored: DataFrame) -> DataFrame:
    """Build an outbox row for each alert, with the message text and chart series."""
    message = F.format_string(
        "Alert: %s %s on OS %s is %s in the slot from %s UTC, outside the usual %s to %s.",
        "service",
        "metric",
        F.expr("""coalesce(concat('"', os, '"'), 'null')"""),
        _format_number("value"),
        format_utc_minute("slot_start"),
        _format_number("lower_fence"),
        _format_number("upper_fence"),
    )
    return scored.filter("status = 'alert'").select(
        *SLOT_KEY,
        "metric",
        "value",
        "lower_fence",
        "upper_fence",
        _chart_series().alias("series"),
        message.alias("message"),
        to_event_date("slot_start"),
    )


def merge_alert_episodes(scored: DataFrame) -> DataFrame:
    """Merge alerts in consecutive slots with the same series and direction into one episode."""
    alerts = scored.filter("status = 'alert'").select(
        *SERIES_KEY,
        period_number("slot_start", SLOT).alias("slot"),
        F.expr("if(value > upper_fence, 'high', 'low') AS direction"),
    )
    # Gaps and islands: the slot minus its row number is constant within an episode.
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_KEY, "direction").orderBy("slot")
    )
    episodes = (
        alerts.withColumn("episode", F.col("slot") - row_number)
        .groupBy(*SERIES_KEY, "direction", "episode")
        .agg(
            F.expr(
                f"timestamp_seconds(min(slot) * {to_seconds(SLOT)}) AS episode_start"
            ),
            F.expr(
                f"timestamp_seconds((max(slot) + 1) * {to_seconds(SLOT)}) AS episode_end"
            ),
            count_rows("slots"),
        )
    )
    return episodes.select(
        *SERIES_KEY, "episode_start", "episode_end", "direction", "slots"
    )


def sweep_fence_coefficients(
    metric_values: DataFrame, coefs: Sequence[float] = (1, 1.5, 2, 3)
) -> DataFrame:
    """Count the alerts each coefficient would trigger per service and metric.

    Only non-null values with a history are scored.
    """
    coefs = [float(coef) for coef in dict.fromkeys(coefs)]
    scorable = _with_quartiles(metric_values).filter(
        "value IS NOT NULL AND history_n > 0"
    )
    with_fences = _with_fences(scorable.withColumn("coef", F.explode(F.lit(coefs))))
    key_schema = {"service": "string", "metric": "string", "coef": "double"}
    all_keys = [
        (service, metric, coef)
        for service, metrics in SERVICE_METRICS.items()
        for metric in metrics
        for coef in coefs
    ]
    counts = (
        union_by_name(
            [
                with_fences,
                create_literal_df(metric_values.sparkSession, all_keys, key_schema),
            ]
        )
        .groupBy(*key_schema)
        .agg(
            F.count("value").alias("scored"),
            F.expr("count_if(value < lower_fence) AS low_alerts"),
            F.expr("count_if(value > upper_fence) AS high_alerts"),
        )
    )
    return counts.select(
        "*", safe_divide("low_alerts + high_alerts", "scored", "alert_rate")
    )


def find_late_data_status_changes(
    feed: DataFrame, coef: float = FENCE_COEFFICIENT
) -> DataFrame:
    """Find slots where late-arriving data changed the anomaly status of the view count."""
    # User IDs are irrelevant here; a constant ID lets partial aggregation reduce the shuffle.
    views = union_service_logs(feed.filter(IS_VIEW)).withColumn("user_id", F.lit(0))
    versions = histories.build_slot_versions(
        aggregate_user_slots(views, histories.days_late())
    )
    on_time_views = F.expr("max(if(days_late = 0, views, 0))").over(
        Window.partitionBy(*SLOT_KEY)
    )
    slots = (
        histories.with_earlier_versions(
            versions.withColumn("live_views", on_time_views)
        )
        .filter("revised_after IS NULL")
        .selectExpr(
            "os",
            "slot_start",
            "live_views",
            "views AS final_views",
            f"{histories.HISTORY_AS_OF_SLOT_END}.views AS live_history",
            f"{histories.FINAL_HISTORY}.views AS final_history",
        )
    )
    for prefix in ("live", "final"):
        metric_values = slots.selectExpr(
            "*",
            f"double(nullif({prefix}_views, 0)) AS value",
            f"{prefix}_history AS history",
        )
        slots = score(metric_values, coef).selectExpr(
            *slots.columns, f"status AS {prefix}_status"
        )
    return slots.filter("live_status != final_status").drop(
        "live_history", "final_history"
    )


def _with_quartiles(metric_values: DataFrame) -> DataFrame:
    def quantile_sql(probability: float) -> str:
        position = f"(array_size(ordered) - 1) * {probability}D"
        lower, upper = (
            f"get(ordered, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    return with_columns_evaluated_once(
        metric_values, {"ordered": "sort_array(array_compact(history))"}
    ).selectExpr(
        *metric_values.columns,
        "bigint(array_size(ordered)) AS history_n",
        f"{quantile_sql(0.25)} AS q1",
        f"{quantile_sql(0.75)} AS q3",
    )


def _with_fences(quartiles: DataFrame) -> DataFrame:
    rounded_exprs = {
        "value": f"round(value, {_DECIMALS})",
        "lower_fence": f"round(q1 - coef * (q3 - q1), {_DECIMALS})",
        "upper_fence": f"round(q3 + coef * (q3 - q1), {_DECIMALS})",
    }
    with_fences = with_columns_evaluated_once(quartiles, rounded_exprs)
    return with_fences.select(*quartiles.columns, "lower_fence", "upper_fence")


def _chart_series() -> Column:
    """Build chart points from the history and current value, labelled with day and month."""
    points = """arrays_zip(array_append(history_slots, slot_start), array_append(history, value))
                ::array<struct<time: timestamp, value: double>>"""
    day = day_sql("point.time")
    labelled_point = (
        f"struct(date_format({day}, 'dd.MM') AS label, point.value AS value)"
    )
    non_null_points = f"filter({points}, point -> point.value IS NOT NULL)"
    return F.expr(f"transform({non_null_points}, point -> {labelled_point})")


def _format_number(column_name: str) -> Column:
    return F.expr(f"format_number({column_name}, '0.{'#' * _DECIMALS}')")
