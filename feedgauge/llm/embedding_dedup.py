"""Exact detection of near-duplicate embeddings, using tiled comparison with early pruning.

Vectors are projected onto their principal axes, so the leading dimensions dominate the cosine
similarity. After each chunk of dimensions, the remaining contribution is bounded by the product of
the two suffix norms. Rows and columns in which no pair can reach the threshold are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.tiles import (
    LocalClusters,
    compare_tiles,
    assign_component_ids,
    pack_tiles,
    count_tiles,
)
from feedgauge.llm.vectors import (
    as_matrix,
    get_embedding_shape,
    is_valid_vector,
    aggregate_vector_statistic,
    normalize_rows,
    estimate_vector_bytes,
)
from feedgauge.runtime import materialize_as_parquet
from feedgauge.skew import salted_join

_PRUNING_STEPS = 4
_STRIP_ROWS = 512
# Bounds use single precision, so prune a pair only if it is this far below the threshold.
_ROUNDING_MARGIN = 1e-3


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = 4096
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``, with no
    false negatives. ``component_id`` is the smallest id in the connected component, and that row is
    marked ``kept``. Identical vectors, including duplicate rows, are compared once and linked to
    each other. Vectors that are null, zero or contain null or non-finite values have no links and
    are kept. Rows without an id are also kept. Shorter vectors are zero-padded. Other columns are
    ignored, and empty input returns no rows.
    """
    digest = F.when(
        is_valid_vector(), F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    )
    hashed_df = embeddings.select(
        F.col("vec_id").cast("bigint"), "embedding", digest.alias("digest")
    )
    distinct_df = materialize_as_parquet(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    linked_df = materialize_as_parquet(
        _find_linked_classes(distinct_df, threshold, tile_rows)
    )
    edges_df = linked_df.filter("node != lowest").selectExpr("node AS a", "lowest AS b")
    components_df = (
        distinct_df.join(
            linked_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(assign_component_ids(distinct_df, edges_df), "node", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
        .filter("n_links > 0")
    )
    members_df = materialize_as_parquet(hashed_df.drop("embedding"))
    return salted_join(
        members_df, components_df, "digest", "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def _find_linked_classes(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each linked node's ``links`` count and its cluster's ``lowest`` node, per tile pair."""
    num_vectors, dims = get_embedding_shape(distinct_df)
    axes = np.linalg.eigh(
        aggregate_vector_statistic(distinct_df, dims, _second_moments)
    ).eigenvectors[:, ::-1]
    num_tiles = count_tiles(num_vectors, tile_rows)
    item = F.struct("node", "copies", "embedding")
    tiles_df = pack_tiles(distinct_df, F.pmod(F.xxhash64("digest"), num_tiles), item)
    tile_pairs_df = distinct_df.sparkSession.range(num_tiles).selectExpr(
        "id AS right", "explode(sequence(0, id)) AS left"
    )
    size_bytes = estimate_vector_bytes(distinct_df, num_vectors, dims)
    compare = partial(_link_tiles, axes, threshold)
    schema = "node bigint, links bigint, lowest bigint"
    return compare_tiles(
        tile_pairs_df, tiles_df, tiles_df, (size_bytes, size_bytes), compare, schema
    )


def _second_moments(matrix: np.ndarray) -> np.ndarray:
    unit_vectors, _ = normalize_rows(matrix)
    return unit_vectors.T @ unit_vectors


class _Tile:
    """A tile's vectors and their normalized principal-axis projections, chunked by pruning step."""

    def __init__(self, items: pa.StructArray, axes: np.ndarray):
        self.nodes, self.copies = (
            items.field(name).to_numpy() for name in ("node", "copies")
        )
        self.vectors = as_matrix(items.field("embedding"), len(axes))
        unit_vectors, self.lengths = normalize_rows(self.vectors)
        self.steps = np.array_split(
            (unit_vectors @ axes).astype(np.float32), _PRUNING_STEPS, axis=1
        )
        squared_norms = np.array([np.square(chunk).sum(axis=1) for chunk in self.steps])
        self.suffix_norms = [
            np.sqrt(squared_norms[step + 1 :].sum(axis=0))
            for step in range(_PRUNING_STEPS)
        ]

    def strips(self) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(self.nodes)), count_tiles(len(self.nodes), _STRIP_ROWS)
        )


def _iter_candidate_blocks(
    left: _Tile, right: _Tile, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indexes that remain after pruning each pair of strips."""
    for rows, columns in product(left.strips(), right.strips()):
        partial_dot = np.float32(0)
        for step in range(_PRUNING_STEPS):
            partial_dot = (
                left.steps[step][rows] @ right.steps[step][columns].T + partial_dot
            )
            upper_bound = np.outer(
                left.suffix_norms[step][rows], right.suffix_norms[step][columns]
            )
            is_candidate = (
                np.add(upper_bound, partial_dot, out=upper_bound) >= min_similarity
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                break
            # Copying the remaining submatrix is only worthwhile if most of the block is pruned.
            if row_mask.mean() * column_mask.mean() < 0.25:
                rows = rows[row_mask]
                columns = columns[column_mask]
                partial_dot = partial_dot[row_mask][:, column_mask]
        else:
            yield rows, columns


def _link_tiles(
    axes: np.ndarray,
    threshold: float,
    left_items: pa.StructArray,
    right_items: pa.StructArray,
) -> dict[str, np.ndarray]:
    left = _Tile(left_items, axes)
    right = _Tile(right_items, axes)
    same_tile = left.nodes[0] == right.nodes[0]
    clusters = LocalClusters(left.nodes, right.nodes)
    link_counts = np.zeros(len(clusters.nodes), np.int64)
    for rows, columns in _iter_candidate_blocks(
        left, right, threshold - _ROUNDING_MARGIN
    ):
        dot_products = left.vectors[rows] @ right.vectors[columns].T
        is_linked = (
            dot_products / np.outer(left.lengths[rows], right.lengths[columns])
            >= threshold
        )
        if same_tile:
            is_linked &= rows[:, None] < columns
        link_counts[clusters.left[rows]] += is_linked @ right.copies[columns]
        link_counts[clusters.right[columns]] += left.copies[rows] @ is_linked
        row_indexes, column_indexes = np.nonzero(is_linked)
        clusters.link(rows[row_indexes], columns[column_indexes])
    has_links = link_counts > 0
    return {
        "node": clusters.nodes[has_links],
        "links": link_counts[has_links],
        "lowest": clusters.lowest()[has_links],
    }
