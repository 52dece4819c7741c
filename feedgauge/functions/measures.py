"""Canonical product metric definitions.

Actions are matched exactly (``View`` is not a view), and rows are not deduplicated. Ratios with a
zero denominator are null, which excludes them from downstream statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED = "feed"
MESSAGE = "message"
APP = "app"

IS_VIEW = "action = 'view'"
IS_LIKE = "action = 'like'"
IS_FEED = f"service = '{FEED}'"
IS_MESSAGE = f"service = '{MESSAGE}'"


def count_views() -> Column:
    """Return an aggregate that counts feed views."""
    return F.expr(f"count_if({IS_VIEW}) AS views")


def count_likes() -> Column:
    """Return an aggregate that counts feed likes."""
    return F.expr(f"count_if({IS_LIKE}) AS likes")


def count_messages() -> Column:
    """Return an aggregate that counts sent messages in the combined events of both services."""
    return F.expr(f"count_if({IS_MESSAGE}) AS messages")


def count_users(alias: str = "users") -> Column:
    """Return an aggregate for the exact distinct user count."""
    return F.expr(f"count(DISTINCT user_id) AS {alias}")


def count_rows(alias: str) -> Column:
    """Return an aggregate that counts rows."""
    return F.expr(f"count(*) AS {alias}")


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate per column, keeping its name and replacing a null sum with 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]


def max_columns(*col_names: str) -> list[Column]:
    """Return a max aggregate per column, keeping its name."""
    return [F.expr(f"max({name}) AS {name}") for name in col_names]


def safe_divide(numerator: str, denominator: str, alias: str) -> Column:
    """Divide two SQL expressions, returning null if the denominator is zero."""
    return F.expr(f"try_divide({numerator}, {denominator}) AS {alias}")


def ctr() -> Column:
    """Return CTR as likes per view. It can exceed 1 because likes can be logged without a view."""
    return safe_divide("likes", "views", "ctr")
