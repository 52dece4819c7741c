"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), and text pooling.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus. Words are hashed into a fixed number of buckets,
so the embedding table takes 8 MB regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedgauge.llm.texts import split_batch_by_bytes, text_bytes, hash_words
from feedgauge.llm.vectors import normalize_rows

_WORD_BUCKETS = 1 << 15
_DIMS = 64
_NONZEROS = 4
# Each band of table rows is aggregated in two stages: per group of tasks, then across groups.
_BANDS = 64
_TASKS_PER_SUM = 256
_WORDS_PER_CHUNK = 4096

POOLED_DIMS = 2 * _DIMS + 4


def train_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Train a table of unit vectors: one row per word bucket, then 256 rows for word-final bytes.

    A word's vector is its index vector plus the component of its context orthogonal to the mean
    context. The sums are exact, so they do not depend on partitioning. Null texts are ignored.
    """
    schema = "band int, tasks int, sums binary"
    sums = docs.select(text_bytes().alias("text")).mapInArrow(
        partial(_sum_context_vectors, seed), schema
    )
    for keys in (["band", "tasks"], ["band"]):
        sums = sums.groupBy(*keys).applyInArrow(_sum_bands, schema)
    bands = np.zeros((_BANDS, _WORD_BUCKETS * _DIMS // _BANDS))
    for row in sums.collect():
        bands[row.band] = _decode_band(row.sums)
    contexts = bands.reshape(_WORD_BUCKETS, _DIMS)
    mean_context, _ = normalize_rows(contexts.sum(axis=0, keepdims=True))
    indices, signs = _generate_index_vectors(seed)
    table = np.zeros((len(indices), _DIMS))
    np.put_along_axis(table, indices, signs / np.sqrt(_NONZEROS), axis=1)
    table[:_WORD_BUCKETS] += normalize_rows(
        contexts - (contexts @ mean_context.T) * mean_context
    )[0]
    return normalize_rows(table)[0].astype(np.float32)


def embed_text(table: np.ndarray, text: bytes) -> np.ndarray:
    """Embed a text as ``POOLED_DIMS`` features, all zero if it has no words.

    The features are the mean word vector; the mean last-byte vector, which generalizes to unseen
    words; the norms of both means and the mean cosine similarity of adjacent words, which increase
    with repetition; and the log word count.
    """
    words = text.split()
    if not words:
        return np.zeros(POOLED_DIMS, np.float32)
    buckets = _hash_to_buckets(words)
    num_words = len(words)
    vector_sum, cosine_sum = np.zeros(_DIMS), 0.0
    for start in range(0, num_words, _WORDS_PER_CHUNK):
        vectors = table.take(buckets[start : start + _WORDS_PER_CHUNK + 1], axis=0)
        vector_sum += vectors[:_WORDS_PER_CHUNK].sum(axis=0)
        cosine_sum += float(np.einsum("ij,ij->", vectors[1:], vectors[:-1]))
    last_bytes = np.frombuffer(bytes(map(itemgetter(-1), words)), np.uint8)
    means = (
        np.stack(
            [vector_sum, np.bincount(last_bytes, minlength=256) @ table[_WORD_BUCKETS:]]
        )
        / num_words
    )
    scalar_features = [
        *np.linalg.norm(means, axis=1),
        cosine_sum / num_words,
        np.log(num_words),
    ]
    return np.append(means, scalar_features).astype(np.float32)


def _hash_to_buckets(words: list[bytes]) -> np.ndarray:
    return (hash_words(words) & (_WORD_BUCKETS - 1)).view(np.int64)


def _generate_index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of each index vector's nonzeros, one per block of dimensions."""
    rng = np.random.default_rng(seed)
    shape = (_WORD_BUCKETS + 256, _NONZEROS)
    block_size = _DIMS // _NONZEROS
    indices = rng.integers(block_size, size=shape) + np.arange(0, _DIMS, block_size)
    return indices, rng.choice([-1, 1], shape)


def _sum_context_vectors(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indices, signs = _generate_index_vectors(seed)
    sums = np.zeros(_WORD_BUCKETS * _DIMS, np.int64)
    for batch in batches:
        for chunk in split_batch_by_bytes(batch, 1 << 20):
            hashed_texts = [
                _hash_to_buckets(text.split()) for text in chunk["text"].to_pylist()
            ]
            left = np.concatenate([buckets[:-1] for buckets in hashed_texts])
            right = np.concatenate([buckets[1:] for buckets in hashed_texts])
            for words, neighbours in ((left, right), (right, left)):
                flat_indices = words[:, None] * _DIMS + indices.take(neighbours, axis=0)
                np.add.at(
                    sums, flat_indices.ravel(), signs.take(neighbours, axis=0).ravel()
                )
    task_group = TaskContext.get().partitionId() // _TASKS_PER_SUM
    for band, values in enumerate(sums.reshape(_BANDS, -1)):
        if values.any():
            yield _encode_band(band, task_group, values)


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total = sum((_decode_band(packed.as_py()) for packed in batch["sums"]), total)
    yield _encode_band(batch["band"][0].as_py(), batch["tasks"][0].as_py(), total)


def _encode_band(band: int, task_group: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize a band's sums using the smallest integer type that fits them."""
    packed = values.astype(np.min_scalar_type(-np.abs(values).max() - 1)).tobytes()
    return pa.record_batch(
        {"band": np.int32([band]), "tasks": np.int32([task_group]), "sums": [packed]}
    )


def _decode_band(packed: bytes) -> np.ndarray:
    itemsize = len(packed) * _BANDS // (_WORD_BUCKETS * _DIMS)
    return np.frombuffer(packed, f"i{itemsize}").astype(np.int64)
