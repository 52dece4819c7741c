"""Union of the feed and message logs as a single events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.functions.measures import FEED, MESSAGE


def union_service_logs(
    feed: DataFrame | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Union the given logs, adding a ``service`` column that identifies each row's log."""
    logs = {
        service: log
        for service, log in ((FEED, feed), (MESSAGE, messages))
        if log is not None
    }
    events = union_by_name(
        log.withColumn("service", F.lit(service)) for service, log in logs.items()
    )
    # If only one log has the partition column, date filters on it would drop the other log's rows.
    all_have_event_date = all("event_date" in log.columns for log in logs.values())
    return events if all_have_event_date else events.drop("event_date")
