"""Per-user lifetime metrics, updated incrementally from deliveries of new log rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedgauge.frames import to_ddl, create_literal_df
from feedgauge.operators.activity import merge_user_totals, compute_user_totals
from feedgauge.operators.events import union_service_logs
from feedgauge.sources.ledger import CommitLog

_SNAPSHOT_SCHEMA = {
    "user_id": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "active_dates": "array<date>",
    "views": "bigint",
    "likes": "bigint",
    "messages": "bigint",
}


def merge_delivery(
    feed: DataFrame, messages: DataFrame, delivery_id: str, target_path: str
) -> bool:
    """Merge a delivery into the user state table, unless ``delivery_id`` was already merged.

    The new snapshot is written before it is recorded in the commit log, so an interrupted merge
    leaves the previous state intact. Older snapshots are retained, though the commit log does not
    need them. Returns whether the delivery was merged.
    """
    spark = feed.sparkSession
    commit_log = CommitLog(spark, f"{target_path}/_ledger")
    merged_deliveries = commit_log.latest.get("deliveries", [])
    if delivery_id in merged_deliveries:
        return False
    user_totals = merge_user_totals(
        _read_latest_snapshot(spark, target_path, commit_log),
        compute_user_totals(union_service_logs(feed, messages)),
    )
    snapshot_name = f"snapshot-{len(merged_deliveries) + 1:06d}-{uuid.uuid4().hex[:8]}"
    user_totals.write.parquet(f"{target_path}/{snapshot_name}")
    commit_log.record(
        snapshot=snapshot_name, deliveries=[*merged_deliveries, delivery_id]
    )
    return True


def read_user_state(spark: SparkSession, path: str) -> DataFrame:
    """Return the user state as of the last committed merge."""
    return _read_latest_snapshot(
        spark, path, CommitLog(spark, f"{path}/_ledger")
    ).selectExpr(
        "user_id",
        "first_seen",
        "last_seen",
        "bigint(array_size(active_dates)) AS active_days",
        "views",
        "likes",
        "messages",
    )


def _read_latest_snapshot(
    spark: SparkSession, path: str, commit_log: CommitLog
) -> DataFrame:
    if not commit_log.latest:
        return create_literal_df(spark, [], _SNAPSHOT_SCHEMA)
    return spark.read.schema(to_ddl(_SNAPSHOT_SCHEMA)).parquet(
        f"{path}/{commit_log.latest['snapshot']}"
    )
