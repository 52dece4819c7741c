"""User influence scores, computed as PageRank over the sender-to-receiver message graph.

Uniformly redistributed score passes through a virtual node, the pool, instead of a global
aggregate. Each iteration is then a plain join and sum, so several can run as one Spark query.
High-degree nodes, such as the pool or a bot, have their transitions sharded to limit skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import create_literal_df
from feedgauge.functions.measures import sum_columns
from feedgauge.runtime import materialize, materialize_as_parquet
from feedgauge.skew import salted_join

# Truncate the lineage after this many steps to limit recomputation when an executor is lost.
_STEPS_PER_CHECKPOINT = 7

_SCORE_SCHEMA = {
    "is_pool": "boolean",
    "node": "bigint",
    "shards": "int",
    "score": "double",
}
# The node comes first because sorting is fastest with a high-cardinality leading key.
_SOURCE_KEY = ("node", "is_pool", "shard")
_DESTINATION_KEY = ("to_pool", "to_node", "to_shards")


def compute_pagerank(
    messages: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_size: int = 10_000,
) -> DataFrame:
    """Return the in-degree, out-degree and PageRank ``score`` of every user with a contact.

    Dangling nodes (users with no outgoing edges) redistribute their score uniformly, so scores
    sum to 1.
    """
    contacts = messages.filter("user_id != receiver_id").select(
        "user_id", "receiver_id"
    )
    edges = materialize_as_parquet(contacts.distinct())
    users = materialize_as_parquet(
        _compute_degrees(edges).selectExpr(
            "*", f"int(ceil(contacts_out / {shard_size})) AS shards"
        )
    )
    num_users = max(users.count(), 1)
    pool_shards = math.ceil(num_users / shard_size)
    transitions = materialize_as_parquet(
        _build_transitions(edges, users, num_users, pool_shards, damping)
    )
    # Applying the not-null filters up front makes every step's scan identical, so Spark reuses it.
    transitions = transitions.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in transitions.columns)
    )

    # All score starts in the pool, so the first step only initializes users to a uniform score.
    scores = create_literal_df(
        messages.sparkSession, [(True, 0, pool_shards, 1.0)], _SCORE_SCHEMA
    )
    for step in range(1, iterations + 2):
        scores = _run_pagerank_step(scores, transitions, damping)
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    user_scores = scores.filter("NOT is_pool").selectExpr("node AS user_id", "score")
    return users.drop("shards").join(user_scores, "user_id")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, user_id, 0, 1, receiver_id, 1, 0) AS (user_id, contacts_in, contacts_out)"
    )
    return endpoints.groupBy("user_id").agg(*sum_columns("contacts_in", "contacts_out"))


def _build_transitions(
    edges: DataFrame, users: DataFrame, num_users: int, pool_shards: int, damping: float
) -> DataFrame:
    """Build the transition table, where ``weight`` is the fraction of score transferred per step."""
    receivers = users.selectExpr("user_id AS receiver_id", "shards AS to_shards")
    sender_edges = materialize_as_parquet(
        salted_join(edges, users.drop("contacts_in"), "user_id", "receiver_id")
    )
    user_transitions = salted_join(
        sender_edges, receivers, "receiver_id", "user_id"
    ).selectExpr(
        "false AS is_pool",
        "user_id AS node",
        "shards",
        *receivers.columns,
        f"{damping}D / contacts_out AS weight",
    )
    pool_transitions = receivers.selectExpr(
        "true AS is_pool",
        "0L AS node",
        f"{pool_shards} AS shards",
        *receivers.columns,
        f"1D / {num_users} AS weight",
    )
    # Score sent to a dangling node must be redistributed next step, so also send it to the pool.
    transitions = user_transitions.unionByName(pool_transitions).selectExpr(
        "is_pool",
        "node",
        "int(pmod(xxhash64(receiver_id), shards)) AS shard",
        f"""stack(2, false, receiver_id, to_shards, weight,
                     true, 0L, {pool_shards}, if(to_shards = 0, {damping}D * weight, 0D))
            AS (to_pool, to_node, to_shards, weight)""",
    )
    # Keep the pool's self-loops even at weight 0, or the pool could drop out of the scores.
    active_transitions = transitions.filter("weight > 0 OR is_pool")
    return active_transitions.groupBy(*_SOURCE_KEY, *_DESTINATION_KEY).agg(
        *sum_columns("weight")
    )


def _run_pagerank_step(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    return (
        scores.withColumn(
            "shard", F.expr("explode(sequence(0, greatest(shards - 1, 0)))")
        )
        .join(transitions, list(_SOURCE_KEY))
        .groupBy(*_DESTINATION_KEY)
        .agg(F.expr(f"sum(score * weight) + if(to_pool, {1 - damping}D, 0)"))
        .toDF(*_SCORE_SCHEMA)
    )
