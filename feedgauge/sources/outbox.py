"""Outbox tables of job notifications, consumed by a chat bot or mailer.

Posting is idempotent on the message key, so a retry never sends a duplicate alert.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources.tables import Table

ALERT_SCHEMA = {
    "service": "string",
    "os": "string",
    "slot_start": "timestamp",
    "metric": "string",
    "value": "double",
    "lower_fence": "double",
    "upper_fence": "double",
    "series": "array<struct<label:string,value:double>>",
    "message": "string",
    "event_date": "date",
}

REPORT_SCHEMA = {
    "report": "string",
    "section": "string",
    "message": "string",
    "attachment": "string",
    "report_date": "date",
}


@dataclass(frozen=True)
class Outbox:
    """A table of messages and its unique key columns."""

    table: Table
    key: tuple[str, ...]

    def post(self, messages_df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Insert messages not yet posted. Pass their dates as ``days`` to prune the key lookup."""
        self.table.insert_new(messages_df, self.key, days)

    def read(self) -> DataFrame:
        """Return all posted messages."""
        return self.table.read()


def alert_outbox(spark: SparkSession, path: str) -> Outbox:
    """Return the alert outbox: one message per anomalous metric and slot, with its chart series."""
    table = Table(spark, path, ALERT_SCHEMA, summary=True)
    return Outbox(table, ("service", "os", "slot_start", "metric"))


def report_outbox(spark: SparkSession, path: str) -> Outbox:
    """Return the report outbox: one message per daily report section, with its table's location."""
    table = Table(spark, path, REPORT_SCHEMA, ("report_date",), summary=True)
    return Outbox(table, ("report", "section", "report_date"))
