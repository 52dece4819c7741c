"""Readers and writers for round-trip-safe CSV exports and experiment unit CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.frames import Schema, to_ddl, create_literal_df, union_by_name
from feedgauge.functions.measures import ctr
from feedgauge.runtime import parallelism, clone_session, materialize_as_parquet
from feedgauge.sources.files import Folder, partition_name
from feedgauge.sources.schemas import EXPERIMENT_UNITS, SchemaError

# RFC 4180 quoting, with no whitespace trimming or line separator detection.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file's header is replicated for each chunk of this size, so that no task joins a whole file.
_STRETCH_BYTES = 64 << 20
_STUDY_LINES_SCHEMA = {
    "study": "string",
    "file_id": "string",
    "file_size": "bigint",
    "line_no": "struct<split: bigint, row: bigint>",
    "line": "string",
}

# Spark's default open cost of 4 MB limits a task to 32 files, however small they are.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

# A task's per-directory file counter has three digits, so this many files sort in write order.
_FILES_PER_FOLDER = 1000
# On a mounted disk, the default file system would write a checksum file for each small file.
_FILE_PER_ROW_OPTIONS = {
    "maxRecordsPerFile": "1",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_csv(df: DataFrame, folder: str, edition: str) -> None:
    """Export ``df`` with a header to ``folder/edition=<edition>``, replacing that edition."""
    has_string_columns = "string" in dict(df.dtypes).values()
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=has_string_columns)
    Folder(df.sparkSession, folder).publish(
        partition_name("edition", edition), writer.csv
    )


def read_csv(
    spark: SparkSession, folder: str, edition: str, schema: Schema
) -> DataFrame:
    """Read a CSV export. Empty fields are empty strings in string columns and null otherwise."""
    string_columns = [
        name for name, data_type in schema.items() if data_type == "string"
    ]
    reader = spark.read.schema(to_ddl(schema))
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=bool(string_columns), mode="FAILFAST"
    )
    df = reader.csv(f"{folder}/{partition_name('edition', edition)}")
    return df.fillna("", string_columns) if string_columns else df


def read_units_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read experiment units from a CSV file, or a directory of files with the same header.

    Columns are resolved by name, so an unnamed index column is ignored. CTR is recomputed rather
    than read from the file. A malformed line fails the read; to quarantine such lines instead, use
    ``feedgauge.operators.uploads.parse_unit_files``.
    """
    required_schema = {
        name: data_type for name, data_type in EXPERIMENT_UNITS.items() if name != "ctr"
    }
    first_line = spark.read.text(path).first()
    header = (
        [name.strip('"') for name in first_line.value.split(",")] if first_line else []
    )
    if missing := [name for name in required_schema if name not in header]:
        raise SchemaError(f"{path}: the header lacks {', '.join(missing)}")
    read_schema = {
        name or f"unnamed_{index}": "string" for index, name in enumerate(header)
    }
    # Headers are read as rows: matching ones are filtered out, and any other fails the casts.
    raw_df = spark.read.schema(to_ddl(read_schema)).option("mode", "FAILFAST").csv(path)
    is_header = " AND ".join(f"{name} <=> '{name}'" for name in required_schema)
    cast_exprs = [
        f"coalesce(try_cast({name} AS {data_type}),"
        f" raise_error(concat_ws(' ', 'Not a valid {name} in the units:', {name}))) AS {name}"
        for name, data_type in required_schema.items()
    ]
    return (
        raw_df.filter(f"NOT ({is_header})").selectExpr(*cast_exprs).select("*", ctr())
    )


def read_study_lines(
    spark: SparkSession, paths: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read each study's files or directories as one row per ``line``, with the file's ``header``.

    ``header`` is the file's first line, ``file_id`` is its path, and ``line_no`` orders its lines.
    Large files are split across tasks, and small files share one. Lines end in LF or CRLF, and a
    leading byte order mark is stripped.
    """
    scan_session = clone_session(spark, _SMALL_FILE_SETTINGS)
    study_dfs = [create_literal_df(spark, [], _STUDY_LINES_SCHEMA)]
    for study, study_paths in paths.items():
        study_paths = (
            [study_paths] if isinstance(study_paths, str) else list(study_paths)
        )
        study_df = scan_session.read.text(
            study_paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_size",
            "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS row)"
            " AS line_no",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        study_dfs.append(study_df.withColumn("study", F.lit(study)))
    lines_df = union_by_name(study_dfs)
    headers_df = materialize_as_parquet(
        lines_df.filter("line_no.split = 0")
        .groupBy("file_id", "file_size")
        .agg(F.expr("min_by(line, line_no.row) AS header"))
        .withColumn(
            "stretch", F.expr(f"explode(sequence(0L, file_size DIV {_STRETCH_BYTES}))")
        )
    )
    chunked_df = lines_df.selectExpr(
        "*", f"line_no.split DIV {_STRETCH_BYTES} AS stretch"
    )
    joined_df = chunked_df.join(headers_df, ["file_id", "stretch"])
    return joined_df.select("study", "file_id", "line_no", "line", "header")


def write_study_files(uploads_df: DataFrame, folder: str) -> dict[str, str]:
    """Write one file per upload to a new directory and return each study's path.

    File paths sort in ``file_id`` order, and ``read_study_lines`` returns the original lines.
    """
    files_df = uploads_df.selectExpr(
        "study",
        "md5(study) AS study_key",
        "file_id",
        # The reader strips one byte order mark, so double a leading one to preserve it.
        r"regexp_replace(csv_text, '^\ufeff', '$0$0') AS csv_text",
    )
    file_order = F.asc_nulls_last("file_id")
    subdir_expr = (
        f"lpad(hex(monotonically_increasing_id() DIV {_FILES_PER_FOLDER}), 16, '0')"
    )
    partitioned_df = (
        files_df.repartitionByRange(
            parallelism(uploads_df.sparkSession), "study_key", file_order
        )
        .sortWithinPartitions("study_key", file_order)
        .withColumn("shelf", F.expr(subdir_expr))
        .sortWithinPartitions("study_key", "shelf", file_order)
        .select("study_key", "shelf", "csv_text")
    )
    writer = partitioned_df.write.partitionBy("study_key", "shelf").options(
        **_FILE_PER_ROW_OPTIONS
    )
    # If a file was truncated after a CR, a bare LF would turn that CR into a line ending.
    writer.text(folder, lineSep="\r\n")
    studies = files_df.select("study", "study_key").distinct().collect()
    return {study: f"{folder}/study_key={key}" for study, key in studies}
