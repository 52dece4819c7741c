"""Strict parsers for string columns.

Spark's casts accept padding, plus signs and partial dates. These parsers return null unless the
input matches the exact format, so malformed values are detected rather than silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_strict_integer(col: Column, data_type: str, signed: bool = True) -> Column:
    """Parse ASCII digits that fit in ``data_type``, allowing a leading minus if ``signed``."""
    return _null_unless_matches(col, "-?[0-9]+" if signed else "[0-9]+").try_cast(
        data_type
    )


def parse_strict_date(col: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return _null_unless_matches(col, _DATE_PATTERN).try_cast("date")


def parse_strict_utc_timestamp(col: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC, returning null if invalid."""
    return F.concat(
        _null_unless_matches(col, f"{_DATE_PATTERN} {_TIME_PATTERN}"), F.lit("Z")
    ).try_cast("timestamp")


def _null_unless_matches(col: Column, pattern: str) -> Column:
    return F.when(col.rlike(rf"\A{pattern}\z"), col)
