"""Persist daily user sketches to estimate rolling user counts without scanning the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.events import union_service_logs
from feedgauge.operators.sketches import (
    build_daily_user_sketches,
    estimate_rolling_users,
)
from feedgauge.sources.tables import Table


def store_daily_sketches(
    feed: DataFrame, messages: DataFrame, target_path: str
) -> None:
    """Write one sketch per service and day. The input must contain complete days."""
    sketches = build_daily_user_sketches(union_service_logs(feed, messages))
    _get_sketch_table(feed.sparkSession, target_path).replace_partitions(sketches)


def read_rolling_users(spark: SparkSession, path: str) -> DataFrame:
    """Return estimated daily, weekly, monthly and lifetime user counts for each stored day."""
    return estimate_rolling_users(_get_sketch_table(spark, path).read())


def _get_sketch_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        {"service": "string", "sketch": "binary", "event_date": "date"},
        summary=True,
    )
