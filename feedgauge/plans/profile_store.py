"""Incremental user profile store that avoids a full history scan in the daily cube load."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.periods import Moment, utc
from feedgauge.operators import profiles
from feedgauge.sources.ledger import CommitLog
from feedgauge.sources.schemas import PROFILE_OBSERVATIONS
from feedgauge.sources.tables import Table

# A row can become visible some time after its ``loaded_at``. Reprocessing it is idempotent.
_LOOKBACK = timedelta(hours=6)


def refresh_profiles(
    feed: DataFrame, messages: DataFrame, run_time: Moment, store_path: str
) -> DataFrame:
    """Update the store and return the ``get_distinct_profiles`` result as of ``run_time``.

    The first run scans both logs in full. Later runs read rows loaded since the last watermark
    and append only new observations, so an interruption or rerun at worst repeats some work.
    """
    table = Table(feed.sparkSession, store_path, PROFILE_OBSERVATIONS, partition_by=())
    commit_log = CommitLog(feed.sparkSession, f"{store_path}/_ledger")
    if commit_log.latest:
        is_new = F.col("loaded_at") >= F.lit(
            utc(commit_log.latest["loaded_until"]) - _LOOKBACK
        )
        feed = feed.filter(is_new)
        messages = messages.filter(is_new)
    watermark = min(utc(run_time), datetime.now(timezone.utc))
    table.append(
        profiles.find_new_or_earlier_profiles(
            profiles.get_first_seen_profiles(feed, messages), table.read()
        )
    )
    commit_log.record(loaded_until=watermark.isoformat())
    observations = table.read().filter(F.col("first_seen") < F.lit(utc(run_time)))
    return profiles.resolve_profiles(profiles.merge_first_seen_profiles(observations))
