"""General-purpose DataFrame utilities shared across the library."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Ordered mapping of column names to SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from local rows, such as job parameters, without a Python worker."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    if not records:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
    return spark.createDataFrame(pa.Table.from_pylist(records), to_ddl(schema))


def with_columns_evaluated_once(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add or replace columns from expensive SQL expressions, evaluating each only once per row.

    When pushing a filter through a projection, the optimizer inlines a column's expression at
    every reference. Generator output is not inlined, so the columns are wrapped in a generator.
    """
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in column_exprs]
    return df.selectExpr(*passthrough_cols, f"inline(array(struct({fields_sql})))")


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    key_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def probably_among(
    df: DataFrame, keys_df: DataFrame, words: int = 1_000_000
) -> DataFrame:
    """Filter ``df`` to rows matching ``keys_df`` on its columns, allowing false positives.

    Unlike a semi join, this never shuffles ``df``. It broadcasts a bitmap of the key hashes (a
    single-hash Bloom filter) of at most ``words`` 64-bit words, regardless of the number of keys.
    """
    key_hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"pmod({key_hash_sql} >> 6, {words}) AS _word")
    bit_mask_sql = f"1L << int({key_hash_sql} & 63)"
    bitmap_df = keys_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS _bits")
    )
    candidates_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "_word")
    return candidates_df.filter(f"(_bits & ({bit_mask_sql})) != 0").select(*df.columns)


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot metrics to ``(keys, metric, value)`` rows. Defaults to numeric non-key columns."""
    if metrics is None:
        metrics = [
            field.name
            for field in df.schema
            if field.name not in keys and isinstance(field.dataType, NumericType)
        ]
    cast_df = df.selectExpr(*keys, *(f"double({name}) AS {name}" for name in metrics))
    return cast_df.unpivot(list(keys), list(metrics), "metric", "value")


def unpivot_dimensions(
    df: DataFrame,
    id_cols: Sequence[str],
    dimensions: Sequence[str] | Mapping[str, str],
    value_name: str = "dimension_value",
) -> DataFrame:
    """Unpivot each row to one row per dimension, with its name and its value cast to string.

    ``dimensions`` is a list of columns or a mapping of dimension names to SQL expressions.
    """
    if not isinstance(dimensions, Mapping):
        dimensions = {name: name for name in dimensions}
    cast_df = df.selectExpr(
        *id_cols, *(f"string({sql}) AS {name}" for name, sql in dimensions.items())
    )
    return cast_df.unpivot(list(id_cols), list(dimensions), "dimension", value_name)
