"""Connected components for graphs with high-degree nodes and long paths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.runtime import register_pickle_by_value, materialize_as_parquet

register_pickle_by_value(__name__)

# Number of Arrow batches of edges merged in memory at once (one million rows by default).
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, a member's ID.

    In each iteration, every task contracts its locally connected nodes into clusters, and
    clusters that share a node form the edges of a smaller graph. Each cluster is labelled with
    its first node in an order that is re-randomized per iteration, so even a long path shrinks by
    a constant factor each time (Bögeholz, Brand and Todor, 2020).
    """
    levels = []
    for seed in count():
        clusters = materialize_as_parquet(_find_local_components(edges, seed))
        levels.append(
            materialize_as_parquet(
                clusters.groupBy("node").agg(F.min("cluster").alias("component"))
            )
        )
        overlaps = clusters.join(levels[-1], "node").filter("cluster != component")
        edges = materialize_as_parquet(
            overlaps.selectExpr("component AS a", "cluster AS b").distinct()
        )
        if edges.isEmpty():
            break
    components = levels.pop()
    for level in reversed(levels):
        parent_labels = components.selectExpr(
            "node AS component", "component AS merged"
        )
        joined = level.join(parent_labels, "component", "left")
        components = materialize_as_parquet(
            joined.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its local ``cluster`` in every partition that contains it.

    The edges of a high-degree node are spread across many partitions.
    """
    partitioned_edges = (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .selectExpr(
            "a",
            "b",
            f"xxhash64({seed}, a) AS a_order",
            f"xxhash64({seed}, b) AS b_order",
        )
    )
    return partitioned_edges.mapInArrow(_merge_links, "node bigint, cluster bigint")


def _merge_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        hashes = np.concatenate([edges["a_order"], edges["b_order"]])
        # Hashing a 64-bit ID is one-to-one, so indexing the unique hashes also indexes the nodes.
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = label_components(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "cluster": nodes[roots]})


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
