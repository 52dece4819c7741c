"""Data quality checks on the event logs, to run before relying on reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import FEED, IS_LIKE, IS_VIEW, MESSAGE, sum_columns
from feedgauge.functions.periods import to_event_date
from feedgauge.skew import merge_duplicates


def compute_log_quality(
    feed: DataFrame,
    messages: DataFrame,
    late_threshold: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Count unusable, incomplete, resent, late and early rows per service and day.

    A resent row duplicates another row, ignoring load time. An early row has a load time before
    its event time, which indicates clock skew. A row can count towards several categories.
    """
    feed_quality = _audit_log(
        feed, FEED, f"({IS_VIEW} OR {IS_LIKE}) IS NOT TRUE", late_threshold
    )
    return feed_quality.unionByName(
        _audit_log(messages, MESSAGE, "receiver_id IS NULL", late_threshold)
    )


def _audit_log(
    events: DataFrame, service: str, unusable_condition: str, late_threshold: timedelta
) -> DataFrame:
    dedup_keys = [
        name for name in events.columns if name not in ("loaded_at", "event_date")
    ]
    delay_sql = "unix_micros(loaded_at) - unix_micros(time)"
    flagged_events = events.selectExpr(
        "*",
        "1L AS copies",
        f"if({delay_sql} > {late_threshold // timedelta(microseconds=1)}, 1L, 0L) AS late_rows",
        f"if({delay_sql} < 0, 1L, 0L) AS early_rows",
        f"{delay_sql} AS delay",
    )
    aggregations = {
        "copies": "sum",
        "late_rows": "sum",
        "early_rows": "sum",
        "delay": "max",
    }
    deduplicated = merge_duplicates(
        flagged_events, dedup_keys, aggregations, count_by=("time", "user_id")
    )
    return deduplicated.groupBy(F.lit(service).alias("service"), to_event_date()).agg(
        F.expr("sum(copies) AS total_rows"),
        F.expr(f"sum(if({unusable_condition}, copies, 0)) AS unusable_rows"),
        F.expr(
            "sum(if(gender IS NULL OR age IS NULL OR os IS NULL, copies, 0)) AS incomplete_rows"
        ),
        F.expr("sum(copies - 1) AS resent_rows"),
        *sum_columns("late_rows", "early_rows"),
        F.expr("floor(max(delay) / 1e6) AS max_delay_seconds"),
    )
