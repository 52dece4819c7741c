"""Tokenization, hashing and span utilities that the text operators use within a task.

Words are delimited by ASCII whitespace (space, and tab through carriage return), matching
``bytes.split`` on UTF-8. Spans are zero-based and end-exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Span = tuple[int, int]

_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def make_text_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row of a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns):
        rows = zip(*columns, strict=True)
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return F.arrow_udf(apply, return_type)


def split_batch_by_bytes(
    rows: pa.RecordBatch | pa.Table, chunk_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about ``chunk_bytes`` of ``text`` to bound task memory."""
    for batch in rows.to_batches() if isinstance(rows, pa.Table) else [rows]:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            np.cumsum(lengths) // chunk_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_word_ngrams(words: Sequence[bytes], ngram_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of each n-gram of ``ngram_size`` words."""
    if len(words) < ngram_size:
        return np.empty(0, np.int64)
    return np.correlate(hash_words(words), splitmix64(np.arange(ngram_size)) | 1).view(
        np.int64
    )


def encode_byte_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    """Encode each n-gram of ``ngram_size`` bytes (at most 8) as a little-endian integer."""
    num_ngrams = max(0, len(data) - ngram_size + 1)
    return np.ndarray(num_ngrams, "<u8", data + bytes(8), strides=1) & (
        (1 << 8 * ngram_size) - 1
    )


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in ``hashes`` of each sliding window's leftmost minimum."""
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    windows = sliding_window_view(hashes, window_size)
    return windows.argmin(axis=1) + np.arange(len(windows))


def merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def excerpts(text: bytes, spans: Iterable[Sequence[int]]) -> list[bytes]:
    """Extract each non-empty word span from ``text``, preserving its original whitespace."""
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    offsets = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return [
        text[offsets[2 * start] : offsets[2 * end - 1]]
        for start, end in spans
        if start < end
    ]
