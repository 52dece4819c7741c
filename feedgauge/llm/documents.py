"""Helpers for joining operator results back to their source documents.

During processing, each input row is wrapped in a struct named ``doc``, so the caller's column names
cannot collide with intermediate columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.runtime import materialize_as_parquet

# The largest prime under 2^26. The bitmap has this many bits, in about a million 64-bit words.
_BITMAP_BITS = 67_108_859
_MAX_COPIES_PER_EXPLODE = 10_000


def doc_key() -> Column:
    """Return a non-null join key: ``doc_id``, falling back to a hash of the text."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias(
        "doc_key"
    )


def text_key() -> Column:
    """Return a secondary join key that distinguishes texts with the same ``doc_id``."""
    return F.xxhash64("text").alias("text_key")


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct, add its join keys and left-join its annotations.

    ``annotations_df`` is a materialized table, unique on ``doc_key`` or ``(doc_key, text_key)``. A
    broadcast bitmap of bounded size lets unannotated documents bypass the shuffle.
    """
    join_keys = [
        key for key in ("doc_key", "text_key") if key in annotations_df.columns
    ]
    candidates_df, unmatched_df = _split_by_key_bitmap(
        docs.select(doc_key(), text_key(), F.struct("*").alias("doc")), annotations_df
    )
    return candidates_df.join(annotations_df, join_keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def collapse_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``(doc_id, text)``, recording the row count in ``copies``.

    Texts with a unique id bypass the shuffle. Duplicates are aggregated map-side, so each task
    shuffles only a few rows regardless of the number of copies.
    """
    keyed_df = docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("doc_key")
    )
    candidates_df, unique_df = _split_by_key_bitmap(
        keyed_df,
        materialize_as_parquet(keyed_df.groupBy("doc_key").count().filter("count > 1")),
    )
    counts_df = candidates_df.groupBy("doc_id", "text").agg(
        F.count("*").alias("copies")
    )
    return counts_df.union(unique_df.selectExpr("doc_id", "text", "1L AS copies"))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in batches to bound the array size."""
    batches_df = df.selectExpr(
        "*", f"explode(sequence(1L, copies, {_MAX_COPIES_PER_EXPLODE}L)) AS _first"
    )
    explode_sql = f"explode(sequence(_first, least(_first + {_MAX_COPIES_PER_EXPLODE - 1}, copies))) AS _copy"
    return batches_df.selectExpr("*", explode_sql).drop("copies", "_first", "_copy")


def flatten_doc(
    df: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``doc`` struct into columns, adding or replacing the fields in ``updates``."""
    doc = F.col("doc")
    for name, value in (updates or {}).items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


def _split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible ``doc_key`` matches in ``keys_df`` and definite non-matches."""
    bit_index = f"pmod(doc_key, {_BITMAP_BITS})"
    word_index = F.expr(f"{bit_index} >> 6 AS _word")
    bit_mask = f"1L << int({bit_index} & 63)"
    bitmap_df = keys_df.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "_word", "left")
    is_hit = F.expr(f"(_bits & ({bit_mask})) != 0")
    is_miss = F.isnull("_bits") | ~is_hit
    return joined_df.filter(is_hit).select(df.columns), joined_df.filter(
        is_miss
    ).select(df.columns)
