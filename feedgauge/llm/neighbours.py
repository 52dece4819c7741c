"""Approximate nearest neighbour search with one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is mean-centred, randomly rotated, and encoded as sign bits plus two scalars. These give
an unbiased estimate of its distance to any query, with an error bound. Exact distances are computed
only for candidates whose lower bound is within the query's current top-k distances.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.tiles import compare_tiles, pack_tiles, count_tiles
from feedgauge.llm.vectors import (
    as_matrix,
    get_embedding_shape,
    is_valid_vector,
    aggregate_vector_statistic,
    normalize_rows,
    estimate_vector_bytes,
)
from feedgauge.runtime import materialize_as_parquet

_QUERY_BITS = 4
_QUERIES_PER_TILE = 2048
# Exact distances are first computed for the top (factor * k) candidates by estimated distance.
_INITIAL_CANDIDATE_FACTOR = 3


@dataclass(frozen=True)
class OneBitIndex:
    """A materialized table of valid vectors with their ``code``, ``radius`` and ``alignment``.

    ``radius`` is the distance from ``centre``. ``alignment`` is the cosine similarity between the
    rotated residual and its quantized vector, the hypercube vertex that ``code`` represents.
    """

    rows: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


def build_index(
    embeddings: DataFrame, min_bits: int = 128, seed: int = 0
) -> OneBitIndex:
    """Build an index over ``(vec_id, embedding)``, ignoring other columns.

    Codes use one bit per dimension, at least ``min_bits``, rounded up to a multiple of 64. Rows
    with a null id are skipped, as are vectors that are null, zero or contain null or non-finite
    components. Duplicate rows count once. Shorter vectors are treated as zero-padded.
    """
    vectors = _filter_usable_embeddings(embeddings)
    size, dims = get_embedding_shape(vectors)
    centre = aggregate_vector_statistic(vectors, dims, partial(np.sum, axis=0)) / max(
        size, 1
    )
    num_bits = -(-max(dims, min_bits) // 64) * 64
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, dims))
    ).Q.T
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id bigint, embedding {vector_type}, code binary, radius double, alignment double"
    encoded = vectors.mapInArrow(partial(_encode, centre, rotation), schema)
    return OneBitIndex(materialize_as_parquet(encoded), size, centre, rotation)


def search(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours as ``(query_id, rank, vec_id, score)``.

    ``queries`` follows the same input rules as the indexed table, and matches on a query's own id
    are excluded. ``score`` is the exact Euclidean distance, with ties broken by the smaller id.
    ``confidence`` is the width of the error bound in standard deviations: higher values improve
    recall at a higher cost. A query with fewer than ``k`` candidates returns all of them. The
    result is empty if either input is empty.

    Query tiles are compared with index tiles, so neither side is broadcast.
    """
    valid_queries = _filter_usable_embeddings(queries)
    count, dims = get_embedding_shape(valid_queries)
    extra_dims = max(0, dims - len(index.centre))
    centre = np.pad(index.centre, (0, extra_dims))
    rotation = np.pad(index.rotation, [(0, extra_dims), (0, 0)])
    num_query_tiles = count_tiles(count, _QUERIES_PER_TILE)
    num_index_tiles = count_tiles(index.size, tile_rows)
    tile_pairs = queries.sparkSession.range(
        num_query_tiles * num_index_tiles
    ).selectExpr(
        f"id DIV {num_index_tiles} AS left", f"id % {num_index_tiles} AS right"
    )
    matches = compare_tiles(
        tile_pairs,
        _build_tiles(valid_queries, num_query_tiles),
        _build_tiles(index.rows, num_index_tiles),
        (
            estimate_vector_bytes(valid_queries, count, dims),
            estimate_vector_bytes(index.rows, index.size, len(index.centre)),
        ),
        partial(_nearest_in_tile, centre, rotation, k, confidence),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


class Codes:
    """Bit-packed codes, radii and alignments for a batch of indexed rows."""

    def __init__(self, rows: pa.StructArray):
        packed = np.frombuffer(b"".join(rows.field("code").to_pylist()), np.uint64)
        self._words = np.ascontiguousarray(packed.reshape(len(rows), -1).T)
        self._ones = np.bitwise_count(self._words).sum(axis=0, dtype=np.int32)
        self._radii = rows.field("radius").to_numpy()
        self._alignments = rows.field("alignment").to_numpy()

    def squared_distances(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distance estimates and standard errors for a centred, rotated query.

        The query is quantized to a few bit planes, so inner products reduce to popcounts.
        """
        num_bits, low = len(residual), residual.min()
        step = np.ptp(residual) / (2**_QUERY_BITS - 1)
        quantized = np.rint((residual - low) / (step or 1)).astype(np.uint8)
        binary_dot = low * self._ones
        for plane in range(_QUERY_BITS):
            mask = np.packbits((quantized >> plane) & 1).view(np.uint64)[:, None]
            popcounts = np.bitwise_count(self._words & mask).sum(axis=0, dtype=np.int32)
            binary_dot += step * 2**plane * popcounts
        signed_dot = (
            2 * binary_dot - (low * num_bits + step * quantized.sum())
        ) / np.sqrt(num_bits)
        squared_norm = residual @ residual
        variance = (
            squared_norm * (1 - self._alignments**2) / (num_bits - 1) + step**2 / 12
        )
        scale = 2 * self._radii / self._alignments
        return self._radii**2 + squared_norm - scale * signed_dot, scale * np.sqrt(
            variance
        )


def _filter_usable_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(is_valid_vector()).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def _build_tiles(rows: DataFrame, num_tiles: int) -> DataFrame:
    tile = F.pmod(F.xxhash64("vec_id", "embedding"), num_tiles)
    return pack_tiles(
        rows.dropDuplicates(["vec_id", "embedding"]), tile, F.struct(*rows.columns)
    )


def _encode(
    centre: np.ndarray, rotation: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        directions, radii = normalize_rows(
            as_matrix(batch["embedding"], len(centre)) - centre
        )
        rotated = directions @ rotation
        alignments = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "code": pa.array(
                    map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()
                ),
                "radius": radii,
                "alignment": np.where(radii > 0, np.minimum(alignments, 1), 1),
            }
        )


def _nearest_in_tile(
    centre: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
    queries: pa.StructArray,
    rows: pa.StructArray,
) -> dict[str, np.ndarray]:
    codes = Codes(rows)
    ids = rows.field("vec_id").to_numpy()
    vectors, query_vectors = (
        as_matrix(tile.field("embedding"), len(centre)) for tile in (rows, queries)
    )

    def rerank_top_k(
        query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.linalg.norm(vectors[candidates] - query, axis=1)
        top_k = np.lexsort((ids[candidates], distances))[:k]
        return candidates[top_k], distances[top_k]

    matches = []
    for query_id, query in zip(
        queries.field("vec_id").to_numpy(), query_vectors, strict=True
    ):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > (num_initial := _INITIAL_CANDIDATE_FACTOR * k):
            estimates, std_errors = codes.squared_distances((query - centre) @ rotation)
            shortlist = candidates[
                np.argpartition(estimates[candidates], num_initial)[:num_initial]
            ]
            top_k, distances = rerank_top_k(query, shortlist)
            within_bound = estimates - confidence * std_errors <= distances[-1] ** 2 * (
                1 + 1e-9
            )
            within_bound[top_k] = True
            candidates = candidates[within_bound[candidates]]
        top_k, distances = rerank_top_k(query, candidates)
        matches.append((np.full(len(top_k), query_id), ids[top_k], distances))
    columns = map(np.concatenate, zip(*matches, strict=True))
    return dict(zip(("query_id", "vec_id", "score"), columns, strict=True))
