"""Batch and streaming readers for the event logs and other input tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedgauge.frames import Schema, to_ddl
from feedgauge.functions.measures import FEED, MESSAGE
from feedgauge.sources import schemas
from feedgauge.sources.schemas import (
    COLUMN_ALIASES,
    validate_schema,
    conform_to_schema,
    add_column_aliases,
)

LOG_SCHEMAS = {FEED: schemas.FEED_ACTIONS, MESSAGE: schemas.MESSAGE_ACTIONS}

# Default expressions for columns that only some jobs read, used when a log lacks them.
_COLUMN_DEFAULTS = {
    "post_id": "CAST(NULL AS bigint)",
    "city": "CAST(NULL AS string)",
    "loaded_at": "time",
}

# Per-type sentinels that a stream reads when a file lacks a column. They never occur in a log.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<absent column 5f0c7e19>'",
    "int": "-2147480017",
    "bigint": "-9223372036854770017L",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01.000017Z'",
}

# A malformed line, or a CSV file whose header differs from the first file's, fails the read.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timeZone": "UTC",
    },
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
}


def read_table(
    spark: SparkSession,
    location: str,
    schema: Schema,
    kind: str = "parquet",
    optional: Collection[str] = (),
    **options: str,
) -> DataFrame:
    """Read a table with its declared schema. Only the ``optional`` columns may be missing.

    ``kind`` is a file format (``parquet``, ``orc``, ``csv``, ``json``) with a path as
    ``location``, or ``table`` with a catalog name, or ``jdbc`` with a URL and a ``dbtable``
    option. JSON omits null fields, so a missing JSON column is read as null without an error.
    """
    reader = spark.read.options(**_FORMAT_OPTIONS.get(kind, {}) | options)
    if kind == "json":
        return _read_with_column_aliases(reader.format(kind), location, schema)
    if kind == "table":
        source_df, source_name = reader.table(location), location
    elif kind == "jdbc":
        # The URL can contain a password, which must not leak into an error message.
        source_df, source_name = (
            reader.load(format=kind, url=location),
            "the JDBC source",
        )
    else:
        source_df, source_name = reader.load(location, kind), location
    missing_optional = set(optional) - set(source_df.columns)
    schema = {
        name: data_type
        for name, data_type in schema.items()
        if name not in missing_optional
    }
    if kind == "parquet":
        validate_schema(source_df, schema, source_name)
    if kind in ("parquet", "csv"):
        # Column names are inferred from one file. All files are then read with the declared types.
        declared_types = add_column_aliases(schema)
        read_schema = {
            name: declared_types.get(name.lower(), data_type)
            for name, data_type in source_df.dtypes
        }
        source_df = reader.schema(to_ddl(read_schema)).load(location, kind)
    return conform_to_schema(source_df, schema, source_name)


def read_log(
    spark: SparkSession,
    location: str,
    service: str,
    kind: str = "parquet",
    basic: bool = False,
    **options: str,
) -> DataFrame:
    """Read the log of the ``feed`` or the ``message`` service; see ``read_table`` for ``kind``.

    With ``basic``, the ``post_id``, ``city`` and ``loaded_at`` columns are optional, and
    ``loaded_at`` defaults to the event time. If the log is partitioned by ``event_date``, the UTC
    date of ``time``, that column is kept so that time filters can prune partitions.
    """
    schema = dict(LOG_SCHEMAS[service])
    defaults = {
        name: sql for name, sql in _COLUMN_DEFAULTS.items() if basic and name in schema
    }
    if kind != "json":
        schema["event_date"] = "date"
    log_df = read_table(
        spark, location, schema, kind, {"event_date", *defaults}, **options
    )
    for name, sql in defaults.items():
        fill_expr = f"coalesce({name}, {sql})" if name in log_df.columns else sql
        log_df = log_df.withColumn(name, F.expr(fill_expr))
    return log_df


def stream_log(
    spark: SparkSession, path: str, service: str, kind: str = "parquet", **options: str
) -> DataFrame:
    """Stream a log from a landing directory of ``parquet``, ``orc`` or ``json`` files.

    Pass ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` to limit the micro-batch size. The query
    fails on any Parquet or ORC file that lacks a column it uses, whenever that file arrives.
    """
    options = {"recursiveFileLookup": "true"} | _FORMAT_OPTIONS.get(kind, {}) | options
    reader = spark.readStream.format(kind).options(**options)
    read_fn = (
        _read_with_column_aliases if kind == "json" else _read_with_required_columns
    )
    return read_fn(reader, path, LOG_SCHEMAS[service])


def _read_with_required_columns(
    reader: DataStreamReader, location: str, schema: Schema
) -> DataFrame:
    """Read a stream that fails on missing columns. Sentinel defaults distinguish them from nulls."""
    read_schema = StructType.fromDDL(to_ddl(add_column_aliases(schema)))
    for field in read_schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
    select_exprs = []
    for name, data_type in schema.items():
        when_clauses = " ".join(
            f"WHEN NOT {candidate} <=> {_MISSING_COLUMN_SENTINELS[data_type]} THEN {candidate}"
            for candidate in (name, *COLUMN_ALIASES.get(name, ()))
        )
        error_expr = f"raise_error('A delivered file lacks the column {name}')"
        select_exprs.append(f"CASE {when_clauses} ELSE {error_expr} END AS {name}")
    return reader.schema(read_schema).load(location).selectExpr(*select_exprs)


def _read_with_column_aliases(
    reader: DataFrameReader | DataStreamReader, location: str, schema: Schema
) -> DataFrame:
    """Read files with unknown or varying columns, coalescing each column with its aliases."""
    select_exprs = (
        (
            f"coalesce({name}, {', '.join(COLUMN_ALIASES[name])}) AS {name}"
            if name in COLUMN_ALIASES
            else name
        )
        for name in schema
    )
    return (
        reader.schema(to_ddl(add_column_aliases(schema)))
        .load(location)
        .selectExpr(*select_exprs)
    )
