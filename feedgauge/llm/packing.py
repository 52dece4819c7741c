"""Pack documents into training sequences, grouping similar documents together.

Each document's hashed token counts are projected to a few dimensions, and the corpus is sorted by
the resulting Hilbert curve index. Token ids are concatenated in that order and split at the
sequence length, so only the final sequence can be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.documents import text_key
from feedgauge.llm.hilbert import hilbert_keys
from feedgauge.llm.offsets import with_offsets
from feedgauge.llm.texts import (
    make_text_udf,
    split_batch_by_bytes,
    splitmix64,
    text_or_empty,
)
from feedgauge.llm.token_ids import TOKEN_ID, TokenEncoder
from feedgauge.runtime import materialize_as_parquet

SEQUENCE_TOKENS = 2048

_HASH_BITS = 16
_CURVE_DIMS = 4
_CURVE_BITS = 15


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    ``end_id`` is appended to each document's tokens, so null or empty text yields only that token.
    Every token belongs to exactly one piece. A piece has ``doc_id``, ``doc_tokens``, ``curve_key``,
    its ``start`` and ``length`` in the document, its ``sequence_id`` and ``offset`` in that
    sequence, and its token ``ids`` as little-endian 32-bit integers.

    Ties on ``curve_key`` are broken by ``doc_id``, nulls first. Duplicate rows are kept and packed
    consecutively. Other columns are ignored, and empty input produces no rows. ``tokenizer_path``
    only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_key(), text_or_empty().alias("text")
    )
    encoded = texts.mapInArrow(
        partial(_encode, tokenizer_bc, end_id, seed),
        "doc_id bigint, text_key bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    tokens = materialize_as_parquet(
        encoded.withColumn("row", F.monotonically_increasing_id())
    )
    order_by = ["curve_key", "doc_id", "text_key", "row"]
    doc_offsets = with_offsets(tokens.drop("ids"), "doc_tokens", order_by)
    seq_len = sequence_length
    token_bytes = TOKEN_ID.itemsize
    return (
        tokens.join(doc_offsets.selectExpr("row", "offset AS first"), "row")
        .withColumn("stop", F.expr("first + doc_tokens"))
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {seq_len}, (stop - 1) DIV {seq_len})) AS number",
        )
        .withColumn("start", F.expr(f"greatest(number * {seq_len} - first, 0)"))
        .withColumn(
            "length", F.expr(f"least(stop, (number + 1) * {seq_len}) - first - start")
        )
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "curve_key",
            "start",
            "length",
            "number AS sequence_id",
            f"(first + start) % {seq_len} AS offset",
            f"substring(ids, int({token_bytes} * start + 1), int({token_bytes} * length)) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``input_ids`` and its pieces' ``doc_ids`` and ``lengths``.

    A short sequence is padded with ``pad_id`` unless its length is a power of two.
    """

    def concat_and_pad(parts: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), TOKEN_ID).astype(np.int32)
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            make_text_udf(concat_and_pad, "array<int>")("parts.ids").alias("input_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _encode(
    shared: Broadcast, end_id: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TokenEncoder(shared.value["definition"])
    projection = np.random.default_rng(seed).normal(size=(1 << _HASH_BITS, _CURVE_DIMS))
    end_token = np.array([end_id], TOKEN_ID).tobytes()
    for batch in batches:
        for chunk in split_batch_by_bytes(batch, 6 << 20):
            tokenized_docs = shared.value["encoder"].encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_key": chunk["text_key"],
                    "curve_key": _curve_keys(tokenized_docs, projection),
                    "doc_tokens": [len(ids) + 1 for ids in tokenized_docs],
                    "ids": [ids.tobytes() + end_token for ids in tokenized_docs],
                }
            )


def _curve_keys(
    tokenized_docs: Sequence[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    max_token_id = max(int(ids.max(initial=0)) for ids in tokenized_docs)
    token_vectors = projection[
        splitmix64(np.arange(max_token_id + 1)) >> (64 - _HASH_BITS)
    ]
    points = np.zeros((len(tokenized_docs), _CURVE_DIMS))
    for point, ids in zip(points, tokenized_docs, strict=True):
        unique_ids, counts = np.unique(ids, return_counts=True)
        point += np.sqrt(counts / max(len(ids), 1)) @ token_vectors.take(
            unique_ids, axis=0
        )
    # Projected unit vectors are standard normal; an approximate CDF spreads them over the grid.
    uniform_coords = 1 / (1 + np.exp(-1.7 * points))
    return hilbert_keys(
        (uniform_coords * (2**_CURVE_BITS - 1)).astype(np.int64), _CURVE_BITS
    )
