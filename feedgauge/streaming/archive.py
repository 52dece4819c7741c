"""A deduplicated, date-partitioned archive of feed events."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import probably_among, union_by_name
from feedgauge.functions.measures import FEED
from feedgauge.functions.periods import (
    EPOCH,
    SLOT,
    to_event_date,
    to_slot_start,
    filter_time_ranges,
)
from feedgauge.runtime import cached
from feedgauge.skew import merge_duplicates, compute_row_counts
from feedgauge.sources.schemas import FEED_ACTIONS
from feedgauge.streaming.job import StreamJob

# There is no event id, so rows that differ only in load time are treated as duplicates.
_EVENT_SCHEMA = {
    name: data_type for name, data_type in FEED_ACTIONS.items() if name != "loaded_at"
}
# These two columns uniquely identify most events.
_LOOKUP_COLUMNS = ("time", "user_id")

# Filtering on more time ranges than this costs more than scanning the gaps between them.
_MAX_TIME_RANGES = 32


class FeedArchive(StreamJob):
    """Appends the first occurrence of each event and drops duplicates, however late they arrive.

    With unbounded lateness, a state store would have to hold a second copy of the whole feed, so
    batches are deduplicated against the archive itself. Its files are sorted by time, so a batch
    scans only the time ranges it has rows in, and shuffles only candidate duplicates from them.
    One range shuffle on time both co-locates duplicates and partitions the output files. A single
    count of the batch determines both the time ranges to scan and the partition boundaries.
    """

    services = (FEED,)
    schema = {**_EVENT_SCHEMA, "event_date": "date", "loaded_at": "timestamp"}
    order_by = ("time",)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = F.unix_seconds(to_slot_start())
        batch_counts = compute_row_counts(batch_df, _LOOKUP_COLUMNS, slot)
        archived_df = self.archived_near(
            batch_df, _to_sorted_datetimes(batch_counts.sections)
        )
        # Rows outside the archived time ranges cannot match and would only saturate the filter.
        overlap_df = filter_time_ranges(
            batch_df, _merge_slots_into_ranges(_collect_slot_starts(archived_df))
        )
        # Cache the few rows that pass the filter, since recomputing them would rescan the batch.
        with cached(
            probably_among(archived_df, overlap_df.select(*_LOOKUP_COLUMNS)).select(
                *_EVENT_SCHEMA
            )
        ) as candidates_df:
            combined_df = union_by_name(
                [
                    batch_df.select(*FEED_ACTIONS, F.lit(False).alias("archived")),
                    candidates_df.select(*_EVENT_SCHEMA, F.lit(True).alias("archived")),
                ]
            )
            keys = list(dict.fromkeys([*_LOOKUP_COLUMNS, *_EVENT_SCHEMA]))
            aggregations = {"loaded_at": "min", "archived": "max"}
            counts = batch_counts + compute_row_counts(
                candidates_df, _LOOKUP_COLUMNS, slot
            )
            deduplicated_df = merge_duplicates(
                combined_df, keys, aggregations, _LOOKUP_COLUMNS, in_ranges=counts
            )
            self.target.append(
                deduplicated_df.filter("NOT archived").select("*", to_event_date()),
                gathered=True,
            )

    def archived_near(
        self, df: DataFrame, slots: list[datetime] | None = None
    ) -> DataFrame:
        """Read archived rows in the 15-minute slots of ``df`` and the shortest gaps between them.

        Pass the sorted slot start times as ``slots`` to avoid scanning ``df`` for them.
        """
        if slots is None:
            slots = _collect_slot_starts(df)
        return filter_time_ranges(
            self.target.read(slot.date() for slot in slots),
            _merge_slots_into_ranges(slots),
        )


def _collect_slot_starts(df: DataFrame) -> list[datetime]:
    starts = df.select(F.unix_seconds(to_slot_start())).distinct().collect()
    return _to_sorted_datetimes(start for (start,) in starts)


def _to_sorted_datetimes(epoch_seconds: Iterable[int]) -> list[datetime]:
    return sorted(EPOCH + timedelta(seconds=seconds) for seconds in epoch_seconds)


def _merge_slots_into_ranges(slots: list[datetime]) -> list[tuple[datetime, datetime]]:
    """Merge sorted slots into at most ``_MAX_TIME_RANGES`` ranges, split at the longest gaps."""
    gaps = nlargest(
        _MAX_TIME_RANGES - 1, pairwise(slots), key=lambda gap: gap[1] - gap[0]
    )
    boundaries = [*slots[:1], *chain.from_iterable(sorted(gaps)), *slots[-1:]]
    return [(first, last + SLOT) for first, last in batched(boundaries, 2)]
