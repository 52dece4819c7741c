"""Jobs that load uploaded text into typed tables and quarantine invalid lines with a reason.

Rows are partitioned by ``delivery``. Reloading a delivery overwrites only its own rows; other
deliveries are preserved, even if they cover the same dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.frames import Schema, union_by_name
from feedgauge.functions.periods import to_event_date
from feedgauge.operators import uploads
from feedgauge.runtime import cached, run_concurrently
from feedgauge.sources.schemas import EXPERIMENT_UNITS
from feedgauge.sources.tables import Table

_DELIVERY_SCHEMA = {"delivery": "string"}
_IS_OK = f"status = '{uploads.OK}'"


def ingest_log_export(
    lines: DataFrame, delivery_id: str, output_path: str
) -> DataFrame:
    """Load exported lines into ``<output_path>/feed``, ``/message`` and ``/quarantine``.

    Returns each line of the delivery with its status, read back from those tables.
    """
    spark = lines.sparkSession
    key_schema = {"line_id": "bigint", "service": "string"}
    tables = {f"NOT {_IS_OK}": _get_quarantine_table(spark, output_path, key_schema)}
    for service, fields in uploads.EXPORT_FIELDS.items():
        column_types = {name: uploads.EXPORT_TYPES[name] for name in fields}
        schema = {
            **key_schema,
            **column_types,
            "event_date": "date",
            **_DELIVERY_SCHEMA,
        }
        table = Table(
            spark, f"{output_path}/{service}", schema, ("event_date", "delivery")
        )
        tables[f"{_IS_OK} AND service = '{service}'"] = table
    ingested_df = _route_to_tables(
        uploads.parse_log_export(lines).select("*", to_event_date()),
        tables,
        delivery_id,
    )
    return ingested_df.select(*key_schema, "status", *uploads.EXPORT_TYPES)


def ingest_unit_files(
    files: DataFrame, delivery_id: str, output_path: str
) -> DataFrame:
    """Load CSV files of experiment units into ``<output_path>/units`` and ``/quarantine``.

    Returns each line of the delivery with its status, read back from those tables.
    """
    spark = files.sparkSession
    key_schema = {"file_id": "bigint", "line_no": "int", "study": "string"}
    schema = {**key_schema, **EXPERIMENT_UNITS, **_DELIVERY_SCHEMA}
    tables = {
        _IS_OK: Table(spark, f"{output_path}/units", schema, ("delivery",)),
        f"NOT {_IS_OK}": _get_quarantine_table(spark, output_path, key_schema),
    }
    ingested_df = _route_to_tables(uploads.parse_unit_files(files), tables, delivery_id)
    return ingested_df.select(*key_schema, "status", *EXPERIMENT_UNITS)


def _get_quarantine_table(
    spark: SparkSession, output_path: str, key_schema: Schema
) -> Table:
    schema = {**key_schema, "line": "string", "status": "string", **_DELIVERY_SCHEMA}
    return Table(spark, f"{output_path}/quarantine", schema, ("delivery",))


def _route_to_tables(
    parsed_df: DataFrame, tables: Mapping[str, Table], delivery_id: str
) -> DataFrame:
    """Write the rows matching each SQL condition to its table, then read them all back."""
    parsed_df = parsed_df.withColumn("delivery", F.lit(delivery_id))

    def load_matching_rows(condition: str) -> DataFrame:
        tables[condition].replace_load(parsed_df.filter(condition), delivery_id)
        return tables[condition].read().filter(F.col("delivery") == delivery_id)

    with cached(parsed_df):
        ingested_dfs = run_concurrently(
            parsed_df.sparkSession,
            *(partial(load_matching_rows, condition) for condition in tables),
        )
    return union_by_name(ingested_dfs).fillna(uploads.OK, "status")
