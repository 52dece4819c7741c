"""Test connected components and PageRank on graphs that stress the distributed algorithms."""

from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from feedgauge.operators.circles import find_mutual_contact_components
from feedgauge.operators.influence import compute_pagerank
from tests.support import make_messages_df, rows, make_message_row, session_settings


def make_messages_from_pairs(spark, pairs):
    return make_messages_df(
        spark,
        [
            make_message_row(sender, receiver, "2023-01-02")
            for sender, receiver in pairs
        ],
    )


def test_components_use_only_mutual_edges(spark):
    pairs = [(1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (3, 4), (5, 5), (6, None)]
    components = find_mutual_contact_components(make_messages_from_pairs(spark, pairs))
    assert rows(components) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_finds_long_chain_and_star_components_across_small_partitions(spark):
    edges = [*pairwise(range(300)), *((5000, leaf) for leaf in range(1000, 3000))]
    messages = make_messages_from_pairs(
        spark, [*edges, *(edge[::-1] for edge in edges)]
    )
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with session_settings(spark, small_partition_conf):
        components = find_mutual_contact_components(messages)
    assert rows(components.groupBy("circle_id", "circle_size").count()) == [
        (0, 300, 300),
        (1000, 2001, 2001),
    ]


@pytest.mark.parametrize("with_dead_ends", [True, False])
def test_pagerank_matches_power_iteration_when_hubs_are_sharded(spark, with_dead_ends):
    num_users = 30
    adjacency = np.random.default_rng(0).random((num_users, num_users)) < 0.1
    adjacency[0, :] = adjacency[:, 0] = True
    adjacency[20:] &= not with_dead_ends
    messages = make_messages_from_pairs(spark, np.argwhere(adjacency).tolist() * 2)
    np.fill_diagonal(adjacency, False)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_users
    )
    expected = np.full(num_users, 1 / num_users)
    for _ in range(8):
        expected = 0.15 / num_users + 0.85 * expected @ transition_matrix
    ranks = compute_pagerank(messages, iterations=8, shard_size=4)
    assert [score for _, score in rows(ranks, "user_id", "score")] == approx(
        expected, rel=1e-12
    )
