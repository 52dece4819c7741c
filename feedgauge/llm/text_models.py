"""Train and apply language models that are too large to broadcast.

A model treats a text as a bag of keys (words or byte n-grams) and scores it by summing a few
values per key. For scoring, texts are hash-partitioned into blocks. Each block looks up its
distinct keys and receives only the matching model rows, so even the most frequent key produces
just one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import to_ddl, union_by_name
from feedgauge.llm.documents import collapse_duplicates, expand_duplicates
from feedgauge.llm.texts import split_batch_by_bytes, text_or_empty

# Maps an array of texts to all their keys and the index of each key's source text.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Per-row overhead, excluding the text, used when sizing blocks.
_ROW_BYTES = 64
# Text size that yields about a million keys: one n-gram per byte, or one word per several bytes.
_CHUNK_BYTES = {"bigint": 1 << 20, "string": 4 << 20}
_SLOT_BITS = 22


@dataclass(frozen=True)
class TextModel:
    """A trained model. ``look_up`` adds the ``values`` columns to a DataFrame with a ``key``."""

    keys_of: KeyExtractor
    key_type: str
    values: Mapping[str, str]
    look_up: Callable[[DataFrame], DataFrame]


def count_keys(docs: DataFrame, keys_of: KeyExtractor, key_type: str) -> DataFrame:
    """Return each distinct ``key`` and its ``count`` across all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_partial_keys(keys_of, key_type, batch).to_batches()

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, f"key {key_type}, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def score_texts(
    docs: DataFrame, models: Sequence[TextModel], block_bytes: int = 32 << 20
) -> DataFrame:
    """Return ``doc_id`` and the sum of each model value for every row of ``docs``.

    Texts are shuffled once, regardless of the number of models. Null text is treated as empty.
    Duplicate rows are scored once to avoid skewed blocks. Duplicates and null ids are preserved
    in the output, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // block_bytes + 1,
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), num_blocks)
    blocks = collapse_duplicates(texts).withColumn("block", block_id)
    lookups = []
    scorers = []
    schema = {"doc_id": "bigint", "copies": "bigint"}
    for model_idx, model in enumerate(models):
        block_keys = blocks.groupBy("block").applyInArrow(
            _make_key_extractor(model.keys_of, model.key_type),
            f"asker bigint, key {model.key_type}",
        )
        key_col = f"key_{model_idx}"
        lookups.append(
            model.look_up(block_keys).select(
                "asker", F.col("key").alias(key_col), *model.values
            )
        )
        scorers.append(
            partial(_sums, model.keys_of, model.key_type, key_col, list(model.values))
        )
        schema |= model.values

    def score_block(block, model_rows):
        columns = {"doc_id": block["doc_id"], "copies": block["copies"]}
        for scorer in scorers:
            columns |= scorer(block, model_rows)
        return pa.table(columns)

    cogrouped = blocks.groupBy("block").cogroup(union_by_name(lookups).groupBy("asker"))
    return expand_duplicates(cogrouped.applyInArrow(score_block, to_ddl(schema)))


class NumberIndex:
    """Position index over distinct 64-bit integer keys. Every queried key must be present.

    Lookups use a 16 MB hash table and fall back to binary search for keys whose hash slots
    collide.
    """

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._ordered = keys[self._order]
        slots, first_idx, counts = np.unique(
            self._slots(keys), return_index=True, return_counts=True
        )
        self._table = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._table[slots[counts == 1]] = first_idx[counts == 1]

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key in the indexed array."""
        indices = self._table.take(self._slots(keys))
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = self._order[
            np.searchsorted(self._ordered, keys[collisions])
        ]
        return indices

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * 0x9E3779B97F4A7C15
        hashes >>= 64 - _SLOT_BITS
        return hashes.view(np.int64)


def _iter_text_chunks(
    rows: pa.RecordBatch | pa.Table, key_type: str
) -> Iterator[pa.Array]:
    """Yield texts in chunks, releasing unused Arrow memory after each one.

    Arrow would otherwise retain that memory in its pool, where NumPy cannot reuse it.
    """
    for chunk in split_batch_by_bytes(rows, _CHUNK_BYTES[key_type]):
        yield chunk["text"]
        pa.default_memory_pool().release_unused()


def _count_partial_keys(
    keys_of: KeyExtractor, key_type: str, rows: pa.RecordBatch | pa.Table
) -> pa.Table:
    chunk_counts = (
        _value_counts(keys_of(texts)[0]) for texts in _iter_text_chunks(rows, key_type)
    )
    keys, counts = map(pa.concat_arrays, zip(*chunk_counts, strict=True))
    keys = keys.dictionary_encode()
    totals = np.bincount(keys.indices, counts).astype(np.int64)
    return pa.table({"key": keys.dictionary, "count": totals})


def _value_counts(keys: pa.Array) -> list[pa.Array]:
    """Return the distinct keys and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(keys.type):
        return list(map(pa.array, np.unique_counts(keys.to_numpy())))
    return pc.value_counts(keys).flatten()


def _make_index_lookup(vocabulary: pa.ChunkedArray) -> Callable[[pa.Array], np.ndarray]:
    if pa.types.is_integer(vocabulary.type):
        index = NumberIndex(vocabulary.to_numpy())
        return lambda keys: index.positions(keys.to_numpy())
    return lambda keys: pc.index_in(keys, vocabulary).to_numpy()


def _make_key_extractor(
    keys_of: KeyExtractor, key_type: str
) -> Callable[[pa.Table], pa.Table]:
    def extract_distinct_keys(block):
        keys = _count_partial_keys(keys_of, key_type, block)["key"]
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    return extract_distinct_keys


def _sums(
    keys_of: KeyExtractor,
    key_type: str,
    key: str,
    names: list[str],
    block: pa.Table,
    answers: pa.Table,
) -> dict[str, np.ndarray]:
    model_rows = answers.select([key, *names]).filter(answers[key].is_valid())
    find_indices = _make_index_lookup(model_rows[key])
    values = {name: model_rows[name].to_numpy() for name in names}
    sums: dict[str, list[np.ndarray]] = {name: [] for name in names}
    for texts in _iter_text_chunks(block, key_type):
        keys, text_idx = keys_of(texts)
        key_idx = find_indices(keys)
        for name in names:
            sums[name].append(
                np.bincount(text_idx, values[name].take(key_idx), len(texts))
            )
    return {
        name: np.concatenate(sums[name]).astype(values[name].dtype) for name in names
    }
