import random
import re

import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.simhash import link_similar_fingerprints


def find_near_duplicate_pairs(hashes):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.mark.parametrize("tile_rows", [1, 20, 100])
def test_components_match_brute_force_for_any_tile_size(spark, tile_rows):
    rng = random.Random(tile_rows)
    hashes = {0: 0, -1: 2**64 - 1}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            hashes[value - (value >> 63 << 64)] = value
    nodes_df = spark.createDataFrame(pa.table({"node": list(hashes)}))
    edges = link_similar_fingerprints(nodes_df, 4, tile_rows).collect()
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, find_near_duplicate_pairs(hashes)
    )
