"""Parsing and validation of external text: exported log lines and CSV files of experiment units.

Values are not trimmed, unquoted or repaired. Every line gets a ``status``, and its parsed columns
are null unless the status is ``ok``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import FEED, MESSAGE, count_rows, ctr, sum_columns
from feedgauge.functions.parsing import parse_strict_integer, parse_strict_utc_timestamp
from feedgauge.runtime import repartition_if_underpartitioned

OK = "ok"

# The tab-separated fields of each service's exported lines, in order.
EXPORT_FIELDS = {
    FEED: ("user_id", "time", "action", "gender", "age", "os", "source", "exp_group"),
    MESSAGE: ("user_id", "receiver_id", "time", "gender", "age", "os"),
}
EXPORT_NULL = r"\N"
EXPORT_TYPES = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp",
    "action": "string",
    "gender": "int",
    "age": "int",
    "os": "string",
    "source": "string",
    "exp_group": "int",
}

UNIT_FIELDS = {
    "exp_group": "int",
    "user_id": "bigint",
    "likes": "bigint",
    "views": "bigint",
}


def parse_log_export(lines: DataFrame) -> DataFrame:
    """Parse exported log lines into typed columns.

    Invalid lines get the status ``bad_shape``, ``missing_key`` or ``bad_value``.
    """
    tokenized = repartition_if_underpartitioned(lines, "line_id").withColumn(
        "fields", F.split("line", "\t", -1)
    )
    raw_fields = tokenized.withColumns(
        {
            f"{name}_text": F.nullif(
                F.expr(_export_field_sql(name)), F.lit(EXPORT_NULL)
            )
            for name in EXPORT_TYPES
        }
    )
    parsed_columns = {}
    for name, data_type in EXPORT_TYPES.items():
        text = F.col(f"{name}_text")
        if data_type == "timestamp":
            parsed_columns[name] = parse_strict_utc_timestamp(text)
        else:
            parsed_columns[name] = (
                text if data_type == "string" else parse_strict_integer(text, data_type)
            )
    has_valid_field_count = " OR ".join(
        f"service = '{service}' AND array_size(fields) = {len(fields)}"
        for service, fields in EXPORT_FIELDS.items()
    )
    has_parse_error = " OR ".join(
        f"{name} IS NULL AND {name}_text IS NOT NULL"
        for name, data_type in EXPORT_TYPES.items()
        if data_type != "string"
    )
    status = F.expr(f"""CASE WHEN ({has_valid_field_count}) IS NOT TRUE THEN 'bad_shape'
                 WHEN user_id_text IS NULL OR time_text IS NULL THEN 'missing_key'
                 WHEN {has_parse_error} THEN 'bad_value'
                 ELSE '{OK}' END""")
    validated = raw_fields.withColumns(parsed_columns).withColumn("status", status)
    return validated.selectExpr(
        "line_id", "service", "line", "status", *map(_null_unless_ok_sql, EXPORT_TYPES)
    )


def parse_unit_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into one experiment unit row per non-empty line after the header.

    Columns are resolved by name, and extra columns, including the stored CTR, are ignored. Invalid
    lines get the status ``bad_header``, ``bad_shape`` or ``bad_value``.
    """
    split_files = files.selectExpr(
        "file_id", "study", r"split(replace(csv_text, '\r\n', '\n'), '\n', -1) AS lines"
    )
    with_positions = _with_field_positions(
        split_files.selectExpr("*", "lines[0] AS header")
    )
    lines = with_positions.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (position, line)"
    )
    lines = repartition_if_underpartitioned(
        lines.filter("position > 0 AND line != ''"), "file_id", "position"
    )
    return _parse_units(lines.selectExpr("*", "position + 1 AS line_no"))


def parse_unit_lines(lines: DataFrame) -> DataFrame:
    """Parse individual lines that each include their file's ``header``; see ``parse_unit_files``."""
    return _parse_units(_with_field_positions(lines))


def deduplicate_uploads(lines: DataFrame) -> DataFrame:
    """Keep the last valid line of the newest file per study, arm and user.

    The ``lines`` column is the row count before deduplication. Each study's rejected lines are
    counted in one additional row with a null arm and user.
    """
    units = lines.groupBy("study", "exp_group", "user_id").agg(
        F.expr("max(struct(file_id, line_no, likes, views)) AS latest"),
        count_rows("lines"),
    )
    units = units.select(
        "study", "exp_group", "user_id", "latest.likes", "latest.views", "lines"
    )
    return units.select("*", ctr())


def count_upload_outcomes(uploads: DataFrame) -> DataFrame:
    """Count each study's lines by outcome, given the output of ``deduplicate_uploads``."""
    return uploads.groupBy("study").agg(
        *sum_columns("lines"),
        F.expr("sum(if(user_id IS NULL, lines, 0)) AS rejected_lines"),
        F.expr("sum(if(user_id IS NULL, 0, lines - 1)) AS superseded_lines"),
        F.expr("count_if(views = 0) AS units_without_views"),
        F.expr("count_if(views > 0) AS units"),
    )


def _with_field_positions(df: DataFrame) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and the index of each unit field."""
    return df.withColumn("header", F.split("header", ",", -1)).selectExpr(
        "* EXCEPT (header)",
        "array_size(header) AS width",
        *(
            f"int(array_position(header, '{name}')) - 1 AS {name}_at"
            for name in UNIT_FIELDS
        ),
    )


def _parse_units(lines: DataFrame) -> DataFrame:
    tokenized = lines.withColumn("fields", F.split("line", ",", -1))
    parsed_columns = {
        name: parse_strict_integer(
            F.expr(f"get(fields, {name}_at)"), data_type, signed=False
        )
        for name, data_type in UNIT_FIELDS.items()
    }
    status = F.expr(
        f"""CASE WHEN {" OR ".join(f"{name}_at < 0" for name in UNIT_FIELDS)} THEN 'bad_header'
                 WHEN array_size(fields) != width THEN 'bad_shape'
                 WHEN {" OR ".join(f"{name} IS NULL" for name in UNIT_FIELDS)} THEN 'bad_value'
                 ELSE '{OK}' END"""
    )
    validated = tokenized.withColumns(parsed_columns).withColumn("status", status)
    source_columns = ("file_id", "line_no", "study", "line")
    return validated.selectExpr(
        *source_columns, "status", *map(_null_unless_ok_sql, UNIT_FIELDS)
    ).select("*", ctr())


def _export_field_sql(name: str) -> str:
    cases = " ".join(
        f"WHEN '{service}' THEN {fields.index(name)}"
        for service, fields in EXPORT_FIELDS.items()
        if name in fields
    )
    return f"get(fields, CASE service {cases} END)"


def _null_unless_ok_sql(name: str) -> str:
    return f"if(status = '{OK}', {name}, NULL) AS {name}"
