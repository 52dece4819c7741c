"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tile-by-tile comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and
the same bound holds for each lane (a fixed-width slice of bits). Distinct fingerprints are
therefore tiled by their per-lane popcounts, and two tiles are compared only if the total absolute
difference between those popcounts is within the distance threshold.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedgauge.llm.documents import doc_key, text_key, flatten_doc, join_annotations
from feedgauge.llm.texts import make_text_udf, text_bytes
from feedgauge.llm.tiles import (
    LocalClusters,
    compare_tiles,
    assign_component_ids,
    pack_tiles,
)
from feedgauge.runtime import broadcast_if_small, materialize_as_parquet
from feedgauge.skew import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 8192

_HASH_SEED = 42
# A cell id encodes the per-lane popcounts as digits in this base.
_CELL_BASE = 256
# Pairs compared per chunk, sized so that the XOR results fit in a core's cache.
_STRIP_PAIRS = 1 << 16


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` after lowercasing ASCII letters.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Text shorter
    than a shingle is treated as one shingle. Null text or text without words hashes to zero.
    """
    return make_text_udf(partial(_compute_simhash, shingle_words), "bigint")(
        text_bytes()
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. All texts without words form one group. Duplicate rows
    are preserved, and ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input produces empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "doc_id", "node AS fingerprint", "head.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``simhash_groups`` group, choosing the smallest id."""
    keys = ["doc_key", "text_key"]
    is_canonical = F.expr(
        "any(doc_key = head.doc_key AND text_key = head.text_key) AS is_head"
    )
    grouped = _assign_groups(docs, shingle_words, max_distance).groupBy(*keys)
    dedup_flags = materialize_as_parquet(
        grouped.agg(is_canonical, F.count("*").alias("rows")).filter(
            "NOT is_head OR rows > 1"
        )
    )
    unique_canonical = join_annotations(docs, dedup_flags).filter("is_head IS NULL")
    duplicated_canonical = join_annotations(docs, dedup_flags.filter("is_head")).filter(
        "is_head"
    )
    return flatten_doc(unique_canonical).union(
        flatten_doc(duplicated_canonical.dropDuplicates(keys))
    )


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance`` bits.

    ``nodes`` must be materialized, with distinct fingerprints in its ``node`` column. A cell with
    more than ``tile_rows`` fingerprints is split into multiple tiles.
    """
    num_nodes = nodes.count()
    num_lanes = _choose_lane_count(num_nodes, tile_rows)
    lane_bits = 64 // num_lanes
    digit_exprs = (
        f"bit_count((node << {lane_bits * lane}) >>> {64 - lane_bits}) * {_CELL_BASE**lane}L"
        for lane in range(num_lanes)
    )
    nodes_with_cell = nodes.selectExpr("node", f"{' + '.join(digit_exprs)} AS cell")
    cells = materialize_as_parquet(
        nodes_with_cell.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {tile_rows}) AS parts")
        )
    )
    tiles = pack_tiles(
        nodes_with_cell.join(
            broadcast_if_small(cells, (lane_bits + 1) ** num_lanes), "cell"
        ),
        F.expr("struct(cell, pmod(xxhash64(node), parts) AS part)"),
        F.col("node"),
    )
    tile_ids = cells.selectExpr("cell", "explode(sequence(0L, parts - 1)) AS part")
    offsets = F.lit(
        np.array(
            [
                step
                for step in _neighbour_cell_offsets(num_lanes, max_distance)
                if step >= 0
            ]
        )
    )
    left_ids = tile_ids.select(
        F.struct("cell", "part").alias("left"), F.explode(offsets).alias("step")
    )
    right_ids = tile_ids.select(F.struct("cell", "part").alias("right"))
    pairs = left_ids.join(
        right_ids, F.expr("left.cell + step = right.cell AND left <= right")
    )
    side_bytes = (8 * num_nodes, 8 * num_nodes)
    compare = partial(_link_tiles, max_distance)
    return compare_tiles(
        pairs.drop("step"), tiles, tiles, side_bytes, compare, "a bigint, b bigint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, keys, fingerprint (``node``) and canonical id and keys (``head``)."""
    node_col = fingerprint(shingle_words).alias("node")
    fingerprints = materialize_as_parquet(
        docs.select("doc_id", doc_key(), text_key(), node_col)
    )
    first_id_sql = (
        "min(struct(doc_id IS NULL AS unnamed, doc_key, text_key, doc_id)) AS first_id"
    )
    nodes = materialize_as_parquet(
        fingerprints.groupBy("node").agg(F.expr(first_id_sql))
    )
    components = assign_component_ids(
        nodes, link_similar_fingerprints(nodes, max_distance)
    )
    canonical_ids = nodes.join(components, "node", "left").selectExpr(
        "node", "coalesce(component_id, first_id) AS head"
    )
    return salted_join(fingerprints, canonical_ids, "node", "doc_key")


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return int(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2).view("<i8")[0]
    )


def _choose_lane_count(num_fingerprints: int, tile_rows: int) -> int:
    """Return the largest lane count whose typical cell fills at least a quarter of a tile.

    More lanes prune more candidate pairs.
    """
    for num_lanes in (8, 4, 2):
        lane_bits = 64 // num_lanes
        collision_probability = (
            comb(2 * lane_bits, lane_bits) / 4**lane_bits
        ) ** num_lanes
        if num_fingerprints * collision_probability >= tile_rows / 4:
            return num_lanes
    return 1


def _neighbour_cell_offsets(num_lanes: int, distance: int) -> list[int]:
    """Return the cell id offsets that change lane popcounts by at most ``distance`` in total."""
    if not num_lanes:
        return [0]
    return [
        delta + _CELL_BASE * offset
        for delta in range(-distance, distance + 1)
        for offset in _neighbour_cell_offsets(num_lanes - 1, distance - abs(delta))
    ]


def _link_tiles(
    max_distance: int, left: pa.Array, right: pa.Array
) -> dict[str, np.ndarray]:
    clusters = LocalClusters(left.to_numpy(), right.to_numpy())
    rows, columns = (side.to_numpy().view(np.uint64) for side in (left, right))
    chunk_rows = max(1, _STRIP_PAIRS // len(columns))
    for start in range(0, len(rows), chunk_rows):
        distances = np.bitwise_count(rows[start : start + chunk_rows, None] ^ columns)
        if distances.min() <= max_distance:
            row_idx, col_idx = np.divmod(
                np.flatnonzero(distances <= max_distance), len(columns)
            )
            clusters.link(start + row_idx, col_idx)
    roots = clusters.lowest()
    is_non_root = roots != clusters.nodes
    return {"a": clusters.nodes[is_non_root], "b": roots[is_non_root]}
