"""Compare rows tile by tile and group the resulting edges into connected components.

A tile is a single Spark row holding a few thousand items. Only tile pairs become rows; item pairs
are generated in chunks inside a task. Each side's tiles are hash-partitioned into bands, and a
task processes one band from each side (Okcan and Riedewald, 2011). A tile is therefore shuffled
once per band it is paired with, regardless of how many tiles it is compared with in that band.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.operators.components import connected_components, label_components
from feedgauge.runtime import parallelism, materialize_as_parquet
from feedgauge.skew import with_group_totals

_BAND_BYTES = 32 << 20
_TASKS_PER_CORE = 4
# If there are more band pairs than this, each task processes several sequentially.
_MAX_TASKS = 100_000


def count_tiles(num_rows: int, tile_rows: int) -> int:
    """Return the number of tiles needed for ``num_rows`` rows (at least one)."""
    return max(1, -(-num_rows // tile_rows))


def pack_tiles(df: DataFrame, tile: Column, item: Column) -> DataFrame:
    """Return one row per ``tile`` with its sorted ``items``. The key must keep each tile small."""
    return df.groupBy(tile.alias("tile")).agg(
        F.sort_array(F.collect_list(item)).alias("items")
    )


def choose_band_counts(
    left_bytes: int, right_bytes: int, num_cores: int
) -> tuple[int, int]:
    """Return the smallest band count per side that fits in memory and keeps all cores busy."""
    num_tasks = _TASKS_PER_CORE * num_cores
    target_bytes = max(
        math.sqrt(left_bytes * right_bytes / num_tasks),
        max(left_bytes, right_bytes) / num_tasks,
        1,
    )
    band_bytes = min(_BAND_BYTES, math.ceil(target_bytes))
    return count_tiles(left_bytes, band_bytes), count_tiles(right_bytes, band_bytes)


def compare_tiles(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    side_bytes: tuple[int, int],
    compare: Callable[[pa.Array, pa.Array], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the items of each ``(left, right)`` tile pair and return its output.

    ``side_bytes`` holds the total item size of the left and right sides. Pairs that reference a
    missing tile produce no output.
    """

    def compare_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = pa.Table.from_batches(batches)
        right_tiles = dict(
            zip(tiles["name"].to_pylist(), tiles["right_items"], strict=True)
        )
        for paired_ids, left_items in zip(
            tiles["partners"], tiles["left_items"], strict=True
        ):
            for right_id in sorted(right_tiles.keys() & (paired_ids.as_py() or ())):
                matches = pa.record_batch(
                    compare(left_items.values, right_tiles[right_id].values)
                )
                if matches.num_rows:
                    yield matches

    spark = pairs.sparkSession
    left_bands, right_bands = choose_band_counts(
        *side_bytes, spark.sparkContext.defaultParallelism
    )
    band_pair_id = F.pmod(F.xxhash64("left"), left_bands) * right_bands + F.pmod(
        F.xxhash64("right"), right_bands
    )
    banded_pairs = pairs.withColumns(
        {"bands": band_pair_id, "name": F.col("right").cast("string")}
    )
    left_ids = banded_pairs.groupBy("bands", "left").agg(
        F.collect_list("name").alias("partners")
    )
    right_ids = banded_pairs.select("bands", "right", "name").distinct()
    sides = [
        left_ids.join(left.toDF("left", "left_items").hint("merge"), "left").drop(
            "left"
        ),
        right_ids.join(right.toDF("right", "right_items").hint("merge"), "right").drop(
            "right"
        ),
    ]
    num_partitions = max(parallelism(spark), min(left_bands * right_bands, _MAX_TASKS))
    grouped_tiles = (
        union_by_name(sides).repartition(num_partitions, "bands").groupBy("bands")
    )
    return grouped_tiles.applyInArrow(compare_bands, schema)


class LocalClusters:
    """Task-local connected components of the edges between two tiles.

    One edge from each node to the smallest node in its component preserves connectivity, however
    dense the graph is, so the task only needs to emit those edges.
    """

    def __init__(self, left_nodes: np.ndarray, right_nodes: np.ndarray):
        all_nodes = np.concatenate([left_nodes, right_nodes])
        self.nodes, node_idx = np.unique(all_nodes, return_inverse=True)
        self.left, self.right = np.split(node_idx, [len(left_nodes)])
        self._roots = np.arange(len(self.nodes))

    def link(self, left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        """Add edges between items, identified by their indices in the two tiles."""
        left_roots = self._roots[self.left[left_idx]]
        right_roots = self._roots[self.right[right_idx]]
        if (needs_merge := left_roots != right_roots).any():
            self._roots = label_components(
                len(self.nodes), left_roots[needs_merge], right_roots[needs_merge]
            )[self._roots]

    def lowest(self) -> np.ndarray:
        """Return the smallest node in the component of each entry in ``nodes``."""
        return self.nodes[self._roots]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with ``component_id``, the smallest ``first_id`` in its component.

    ``nodes`` has one ``(node, first_id)`` row per node, and ``edges`` has columns ``(a, b)``.
    """
    members = materialize_as_parquet(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    labelled_nodes = with_group_totals(
        members, "component", "node", {"component_id": ("min", "first_id")}
    )
    return labelled_nodes.select("node", "component_id")
