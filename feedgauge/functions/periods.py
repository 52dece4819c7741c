"""UTC day, week and time slot helpers, and time range filters.

All periods are derived from the Unix epoch, so results do not depend on the session time zone.
Filters compare the raw ``time`` column with literals, so predicate pushdown can skip row groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Moment = datetime | date | str

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
SLOT = timedelta(minutes=15)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(moment: Moment) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def utc_date(moment: Moment) -> date:
    """Return the UTC date of ``moment``."""
    return utc(moment).date()


def get_week_start(moment: Moment) -> date:
    """Return the Monday of the week containing ``moment``."""
    day = utc_date(moment)
    return day - day.weekday() * DAY


def date_range(start_date: Moment, end_date: Moment) -> list[date]:
    """Return the dates in the inclusive range, or an empty list if the bounds are reversed."""
    start_date, end_date = utc_date(start_date), utc_date(end_date)
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def last_closed_slot(moment: Moment, slot: timedelta = SLOT) -> datetime:
    """Return the start of the latest slot that ends at or before ``moment``."""
    return EPOCH + ((utc(moment) - EPOCH) // slot - 1) * slot


def to_seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return int(duration.total_seconds())


def period_number(time_col: str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return F.expr(_period_sql(time_col, period))


def day_sql(time_col: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp."""
    return f"date_from_unix_date(int({_period_sql(time_col, DAY)}))"


def to_event_date(time_col: str = "time") -> Column:
    """Return the UTC date of a timestamp, aliased as ``event_date``."""
    return F.expr(f"{day_sql(time_col)} AS event_date")


def to_week_start(time_col: str = "time") -> Column:
    """Return the Monday of a timestamp's UTC week, aliased as ``week_start``."""
    return F.expr(f"trunc({day_sql(time_col)}, 'week') AS week_start")


def to_slot_start(time_col: str = "time", slot: timedelta = SLOT) -> Column:
    """Truncate a timestamp to the start of its slot, aliased as ``slot_start``."""
    return F.expr(
        f"timestamp_seconds({_period_sql(time_col, slot)} * {to_seconds(slot)}) AS slot_start"
    )


def second_of_day(time_col: str) -> Column:
    """Return the seconds since UTC midnight, which identify the same slot across days."""
    return F.expr(f"pmod(unix_seconds({time_col}), {to_seconds(DAY)})")


def format_utc_minute(time_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    seconds = second_of_day(time_col)
    return F.format_string(
        "%s %02d:%02d",
        to_event_date(time_col).cast("string"),
        F.floor(seconds / 3600),
        F.floor(seconds % 3600 / 60),
    )


def filter_before(df: DataFrame, moment: Moment) -> DataFrame:
    """Filter to rows before ``moment``, so that a run can be reproduced later."""
    df = df.filter(F.col("time") < F.lit(utc(moment)))
    if "event_date" in df.columns:
        df = df.filter(F.col("event_date") <= F.lit(utc_date(moment)))
    return df


def filter_since(df: DataFrame, moment: Moment) -> DataFrame:
    """Filter to rows at or after ``moment``."""
    df = df.filter(F.col("time") >= F.lit(utc(moment)))
    if "event_date" in df.columns:
        df = df.filter(F.col("event_date") >= F.lit(utc_date(moment)))
    return df


def filter_time_ranges(
    df: DataFrame, spans: Iterable[tuple[Moment, Moment]], time_col: str = "time"
) -> DataFrame:
    """Filter to rows whose ``time_col`` is in any of the half-open ``(start, end)`` spans.

    If the input has an ``event_date`` column, also filter on it to enable partition pruning.
    """
    spans = _merge_spans((utc(start), utc(end)) for start, end in spans)
    predicates = (
        f"{time_col} >= TIMESTAMP '{start.isoformat()}' AND {time_col} < TIMESTAMP '{end.isoformat()}'"
        for start, end in spans
    )
    df = df.filter(" OR ".join(predicates) or "false")
    return (
        df.filter(_build_partition_filter(spans)) if "event_date" in df.columns else df
    )


def is_event_date_in(days: Iterable[date]) -> Column:
    """Check whether ``event_date`` is in ``days``, using range predicates that allow pushdown."""
    return _build_partition_filter(
        _merge_spans((utc(day), utc(day + DAY)) for day in days)
    )


def filter_between_dates(
    df: DataFrame, start_date: Moment, end_date: Moment
) -> DataFrame:
    """Filter to rows from ``start_date`` through ``end_date``, inclusive."""
    return filter_time_ranges(df, [(utc_date(start_date), utc_date(end_date) + DAY)])


def filter_on_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to rows on the given days."""
    return filter_time_ranges(df, [(day, day + DAY) for day in days])


def filter_trailing_days(df: DataFrame, as_of: Moment, days: int) -> DataFrame:
    """Filter to the ``days`` complete days preceding the date of ``as_of``."""
    as_of_date = utc_date(as_of)
    return filter_time_ranges(df, [(as_of_date - days * DAY, as_of_date)])


def filter_same_slot(
    df: DataFrame, slot_start: Moment, days: int, slot: timedelta = SLOT
) -> DataFrame:
    """Filter to the slot at ``slot_start`` and the same slot on the previous ``days`` days."""
    starts = [utc(slot_start) - days_ago * DAY for days_ago in range(days + 1)]
    return filter_time_ranges(df, [(start, start + slot) for start in starts])


def _period_sql(time_col: str, period: timedelta) -> str:
    return f"floor(unix_seconds({time_col}) / {to_seconds(period)})"


def _build_partition_filter(spans: list[tuple[datetime, datetime]]) -> Column:
    predicates = (
        f"event_date BETWEEN DATE '{start.date()}' AND DATE '{(end - timedelta.resolution).date()}'"
        for start, end in spans
    )
    return F.expr(" OR ".join(predicates) or "false")


def _merge_spans(
    spans: Iterable[tuple[datetime, datetime]],
) -> list[tuple[datetime, datetime]]:
    merged: list[tuple[datetime, datetime]] = []
    for start, end in sorted(span for span in spans if span[0] < span[1]):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
