"""Reproducible weighted mixing of data sources, without sorting the document text.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word
count. Each output shard samples its per-source block counts from a multinomial distribution.
A source's n-th draw selects the n-th block of a pseudorandom permutation, so blocks are sampled
without replacement within an epoch. Shard slots are then joined to blocks on the block index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import join_null_safe
from feedgauge.llm.documents import doc_key, flatten_doc
from feedgauge.llm.offsets import with_offsets
from feedgauge.llm.texts import (
    WORD_PATTERN,
    Span,
    excerpts,
    merge_spans,
    make_text_udf,
    splitmix64,
    text_or_empty,
)
from feedgauge.runtime import repartition_across_cores, materialize_as_parquet
from feedgauge.skew import salted_join

# Consecutive shards sampled by one task, which gets an exact slice of each source's blocks.
_SHARDS_PER_SERIES = 32
_FEISTEL_ROUNDS = 6
_SLOT_COLUMNS = ("shard", "slot", "source_number", "epoch", "block", "words")
_DOC_KEYS = ["doc_key", "content_key"]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing ``docs``.

    ``sizes`` has one row per input row. ``pieces`` has one row per document span in a sampled
    block, with ``shard``, ``slot``, ``epoch``, ``doc_id``, and ``start`` and ``length`` in words.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the row's word count in the mix, including repeats.
        """
        totals = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.sizes.join(totals, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the columns of ``docs``.

        Fully sampled documents are unchanged. For partially sampled documents, ``text`` contains
        the sampled spans joined with newlines.
        """
        doc_spans = self.pieces.groupBy(*_DOC_KEYS, "row", "size", "epoch").agg(
            F.collect_list(_span()).alias("spans"), F.sum("length").alias("taken")
        )
        text_to_slice = F.expr("if(taken < size, binary(doc.text), NULL)")
        text = make_text_udf(_extract_span_text, "binary")(text_to_slice, "spans").cast(
            "string"
        )
        return flatten_doc(
            self._with_docs(doc_spans), {"text": F.coalesce(text, "doc.text")}
        )

    def blocks(self) -> DataFrame:
        """Return ``source``, ``doc_ids`` and ``text`` for each ``shard`` and ``slot``.

        Shard and slot define the read order. Documents within a block are separated by newlines.
        """
        piece = F.struct("shard", "slot", "source", "offset", _span().alias("span"))
        doc_spans = self.pieces.groupBy(*_DOC_KEYS, "row").agg(
            F.collect_list(piece).alias("use")
        )
        texts = make_text_udf(excerpts, "array<binary>")(
            F.expr("binary(doc.text)"), "use.span"
        )
        block_part = F.expr("struct(use.offset, doc_id, string(text) AS text)")
        return (
            self._with_docs(doc_spans)
            .select("doc.doc_id", "use", texts.alias("text"))
            .selectExpr("doc_id", "inline(arrays_zip(use, text))")
            .groupBy("use.shard", "use.slot", "use.source")
            .agg(F.sort_array(F.collect_list(block_part)).alias("parts"))
            .withColumn("doc_ids", F.col("parts.doc_id"))
            .withColumn("text", F.array_join("parts.text", "\n"))
            .drop("parts")
        )

    def _with_docs(self, doc_spans: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(
            doc_key(), _content_key(), F.struct("*").alias("doc")
        )
        return keyed_docs.dropDuplicates(_DOC_KEYS).join(doc_spans, _DOC_KEYS)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``(doc_id, text, source)`` given one ``(source, weight)`` row per source.

    A budget of ``total_share`` times the corpus word count is allocated by weight. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources. Each source's last block is truncated to meet its target to the nearest word. A shard
    holds up to about ``shard_blocks`` blocks. The same seed produces the same mix on any cluster.

    Null is treated as its own source. Sources without a positive weight are not sampled. Null and
    empty texts have size 0 and are never sampled. Rows with the same id, text and source are
    counted separately, but take their other columns from one of the duplicates. Empty input
    produces an empty mix.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    word_counts = docs.select("doc_id", doc_key(), _content_key(), "source", size)
    sort_key = F.xxhash64(F.lit(seed), "doc_key")
    row_id = F.monotonically_increasing_id()
    sizes = materialize_as_parquet(
        word_counts.withColumns({"lot": sort_key, "row": row_id})
    )
    sources = materialize_as_parquet(
        _compute_source_targets(sizes, weights, total_share, max_epochs)
    )
    # The row id only breaks ties, which lets duplicate rows span multiple range partitions.
    doc_offsets = with_offsets(sizes, "size", ["lot", *_DOC_KEYS, "row"], by=["source"])
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("boxed")
    keyed_docs = materialize_as_parquet(doc_offsets.select("*", join_key))
    layout = salted_join(
        keyed_docs, sources.select("*", join_key).drop("source"), "boxed", "row"
    )
    block_range_sql = (
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    pieces = (
        layout.filter("size > 0")
        .withColumn("block", F.explode(F.expr(block_range_sql)))
        .join(
            _slots(sources, block_words, shard_blocks, seed), ["source_number", "block"]
        )
        .withColumn("lead", F.expr(f"block * {block_words} - offset"))
        .withColumn("start", F.expr("greatest(lead, 0)"))
        .withColumn("length", F.expr("least(size, lead + words) - start"))
        .filter("length > 0")
    )
    return Mix(docs, layout, pieces)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    The permutation is never materialized in memory.
    """
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        shift = half_widths[pending]
        mask = (np.uint64(1) << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & mask
        for step in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + step) ^ right) & mask
            )
        values[pending] = (left << shift) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _content_key() -> Column:
    return F.xxhash64("text", F.isnull("source"), "source").alias("content_key")


def _span() -> Column:
    return F.expr("array(start, start + length)")


def _extract_span_text(text: bytes | None, spans: list[Span]) -> bytes | None:
    return text and b"\n".join(excerpts(text, merge_spans(spans)))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return ``source_number``, ``source_size`` and ``target`` for each source.

    Uses water-filling: sources saturate in order of cap / weight. Capping any prefix of that order
    implies a words-per-weight level for the remaining sources, and the solution is the maximum of
    those levels.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = "ORDER BY try_divide(cap, weight), source"
    return (
        join_null_safe(totals, weights.select("source", "weight"), ["source"], "left")
        .withColumn("weight", F.expr("if(weight > 0, double(weight), 0D)"))
        .withColumn("cap", F.expr(f"if(weight > 0, source_size * {max_epochs}, 0)"))
        .selectExpr(
            "*",
            f"bigint(row_number() OVER ({order})) AS source_number",
            f"sum(source_size) OVER () * {float(share)}D - sum(cap) OVER ({order}) + cap AS rest",
            "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, source DESC) AS rest_weight",
        )
        .selectExpr(
            "source",
            "source_number",
            "source_size",
            "least(double(cap), weight * max(try_divide(rest, rest_weight)) OVER ()) AS target",
        )
    )


def _slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per output shard slot, with its assigned block and word count (``words``)."""
    quotas = (
        sources.selectExpr(
            "source_number", "source_size", "bigint(round(target)) AS wanted"
        )
        .filter("wanted > 0")
        .withColumn("per_epoch", F.expr(f"ceil(source_size / {block_words})"))
        .withColumn("last_epoch", F.expr(f"ceil(wanted % source_size / {block_words})"))
        .withColumn(
            "draws", F.expr("(wanted DIV source_size) * per_epoch + last_epoch")
        )
    )
    num_shards = -(-(quotas.agg(F.sum("draws")).first()[0] or 1) // shard_blocks)
    num_series = -(-num_shards // _SHARDS_PER_SERIES)
    series_size = -(-num_shards // num_series)
    # A per-source hash offset prevents small sources from all being assigned to the last series.
    jitter_sql = f"pmod(xxhash64({seed}, source_number), {num_series})"
    ranges = quotas.selectExpr(
        "*", f"explode(sequence(0L, {num_series - 1})) AS series"
    ).selectExpr(
        "*",
        f"(draws * series + {jitter_sql}) DIV {num_series} AS first",
        f"(draws * (series + 1) + {jitter_sql}) DIV {num_series} AS stop",
    )

    def allocate_series(group):
        return _allocate_draws_to_shards(
            group.sort_by("source_number"), series_size, block_words, seed
        )

    schema = ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    by_series = repartition_across_cores(
        ranges.filter("first < stop"), "series"
    ).groupBy("series")
    return by_series.applyInArrow(allocate_series, schema)


def _allocate_draws_to_shards(
    sources: pa.Table, num_shards: int, block_words: int, seed: int
) -> pa.Table:
    """Distribute each source's draws in ``[first, stop)`` across equally sized shards."""
    series_id = sources["series"][0].as_py()
    rng = np.random.default_rng([seed, series_id])
    cursors = sources["first"].to_numpy().copy()
    stops = sources["stop"].to_numpy()
    tables = []
    for shard in range(num_shards):
        remaining = stops - cursors
        counts = _sample_capped_multinomial(
            rng, -(-remaining.sum() // (num_shards - shard)), remaining
        )
        source_idx = np.repeat(np.arange(len(counts)), counts)
        draws = (
            np.arange(len(source_idx))
            + (cursors - (np.cumsum(counts) - counts))[source_idx]
        )
        cursors += counts
        source_number, size, target_words, blocks_per_epoch = (
            sources[name].to_numpy()[source_idx]
            for name in ("source_number", "source_size", "wanted", "per_epoch")
        )
        epochs, blocks = np.divmod(draws, blocks_per_epoch)
        words_left = (
            np.minimum(size, target_words - epochs * size) - blocks * block_words
        )
        # Permute only full blocks, so a source's trailing partial block stays last in every epoch.
        is_full = blocks < size // block_words
        keys = splitmix64(
            splitmix64(splitmix64(source_number) + seed) + epochs.astype(np.uint64)
        )
        blocks[is_full] = permute_indexes(
            blocks[is_full], size[is_full] // block_words, keys[is_full]
        )
        slots = (
            np.full(len(source_idx), series_id * num_shards + shard),
            rng.permutation(len(source_idx)),
        )
        columns = [
            *slots,
            source_number,
            epochs,
            blocks,
            np.minimum(words_left, block_words),
        ]
        tables.append(pa.table(columns, _SLOT_COLUMNS))
    return pa.concat_tables(tables)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to each source's remaining capacity, resampling any overflow."""
    counts = np.zeros_like(remaining)
    while num_unfilled := num_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, capacity / capacity.sum()), capacity
        )
    return counts
