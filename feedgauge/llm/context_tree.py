"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions, with one context tree over the preceding bytes
for each bit prefix. Every node averages its Krichevsky-Trofimov (KT) estimate with the product of
its children's weighted probabilities, so all depths contribute. The trees are frozen after
training, and texts are scored with the resulting mixture predictions.

An n-gram key stores the predicted byte in the high bits and its context in the low bits, most
recent byte highest. A node key replaces the predicted byte with a sentinel 1 bit followed by the
bit prefix; shifting it right by one byte gives the parent key. Subtrees below the last two context
bytes are independent, so their weights are computed in separate tasks. Only the top two levels,
at most 255 * 257 nodes, are collected and broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.llm.text_models import TextModel, count_keys
from feedgauge.llm.texts import encode_byte_ngrams
from feedgauge.runtime import repartition_across_cores, materialize_as_parquet

# This byte never occurs in UTF-8. It pads the initial context and marks the end of the text.
_BOUNDARY = b"\xff"
_TOP_LEVELS = 2
_MAX_DEPTH = 6


class _Level(NamedTuple):
    """The nodes at one depth. ``own_share`` is the posterior weight of a node's KT estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def train_context_tree(docs: DataFrame, depth: int = 4) -> TextModel:
    """Train a model for ``score_texts`` on all text bytes, with ``depth`` bytes of context.

    Scoring returns ``score`` (log10 probability) and ``n_symbols`` (byte count), both including the
    end-of-text marker. Null texts are treated as empty, and duplicate rows count each time. With no
    training rows, every symbol costs eight bits. Each task holds one subtree in memory, at most
    256^(depth - 1) n-grams.
    """
    if not _TOP_LEVELS <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_TOP_LEVELS} to {_MAX_DEPTH}")
    extract_keys = partial(_extract_ngrams, depth)
    counts_df = materialize_as_parquet(count_keys(docs, extract_keys, "bigint"))
    top_levels_bc = docs.sparkSession.sparkContext.broadcast(
        _compute_top_weights(counts_df, depth)
    )

    def predict(subtree):
        query_keys = subtree.filter(subtree["count"].is_null())["key"].to_numpy()
        levels = [
            *_compute_subtree_weights(depth, subtree.drop_null()),
            *map(_Level._make, top_levels_bc.value),
        ]
        return pa.table(
            {
                "key": query_keys,
                "score": _log10_probabilities(depth, levels, query_keys),
            }
        )

    def look_up_scores(query_df: DataFrame) -> DataFrame:
        subtrees = _group_by_subtree(
            union_by_name([counts_df, query_df.select("key").distinct()]), depth
        )
        predictions_df = subtrees.applyInArrow(predict, "key bigint, score double")
        return query_df.join(predictions_df, "key").withColumn(
            "n_symbols", F.expr("1L")
        )

    return TextModel(
        extract_keys,
        "bigint",
        {"score": "double", "n_symbols": "bigint"},
        look_up_scores,
    )


def bits_per_byte() -> Column:
    """Return a scored text's bits per byte, counting the end marker. Lower means more probable."""
    return -F.col("score") * math.log2(10) / F.col("n_symbols")


def _extract_ngrams(depth: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    ngrams = [
        encode_byte_ngrams(_BOUNDARY * depth + text + _BOUNDARY, depth + 1)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    text_indexes = np.repeat(np.arange(len(ngrams)), list(map(len, ngrams)))
    return pa.array(np.concatenate(ngrams).view(np.int64)), text_indexes


def _group_by_subtree(ngrams_df: DataFrame, depth: int) -> GroupedData:
    subtree_key = F.expr(
        f"(key >> {8 * (depth - _TOP_LEVELS)}) & {256**_TOP_LEVELS - 1}"
    )
    return repartition_across_cores(
        ngrams_df.withColumn("subtree", subtree_key), "subtree"
    ).groupBy("subtree")


def _compute_top_weights(counts_df: DataFrame, depth: int) -> list[tuple]:
    """Compute the weights of the levels above the subtrees, deepest first."""
    sum_cols = ("zeros", "ones", "log_below")

    def compute_root_stats(subtree):
        root = _compute_subtree_weights(depth, subtree)[-1]
        columns = [root.nodes >> 8, root.zeros, root.ones, root.log_weighted]
        return pa.table(columns, ["node", *sum_cols])

    parent_stats = (
        _group_by_subtree(counts_df, depth)
        .applyInArrow(
            compute_root_stats,
            "node bigint, zeros double, ones double, log_below double",
        )
        .groupBy("node")
        .sum(*sum_cols)
        .toArrow()
    )
    return list(
        map(
            tuple,
            _compute_level_weights(
                _TOP_LEVELS, *(c.to_numpy() for c in parent_stats.columns)
            ),
        )
    )


def _compute_subtree_weights(depth: int, ngrams: pa.Table) -> list[_Level]:
    nodes, bits = _get_bit_contexts(depth, ngrams["key"].to_numpy())
    counts = np.repeat(ngrams["count"].to_numpy(), 8)
    return _compute_level_weights(
        depth - _TOP_LEVELS + 1, nodes, counts * (1 - bits), counts * bits, None
    )


def _get_bit_contexts(depth: int, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deepest context node and the value of each bit in each n-gram's predicted byte."""
    symbols, contexts = np.divmod(ngrams[:, None], 256**depth)
    prefixes = (256 | symbols) >> np.arange(7, -1, -1)
    return ((prefixes >> 1) * 256**depth + contexts).ravel(), (prefixes & 1).ravel()


def _compute_level_weights(
    num_levels: int,
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None,
) -> list[_Level]:
    """Sum counts per node and compute weights bottom-up. ``log_children`` is None for leaves."""
    levels = []
    while len(nodes) and len(levels) < num_levels:
        nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(inverse, zeros)
        ones = np.bincount(inverse, ones)
        terms = _log_gamma(np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1]))
        log_kt = terms[0] + terms[1] - terms[2] - math.log(math.pi)
        if log_children is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(nodes))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(inverse, log_children))
            log_weighted = log_total - math.log(2)
            kt_weight = np.exp(log_kt - log_total)
        levels.append(_Level(nodes, zeros, ones, log_weighted, kt_weight))
        nodes, log_children = nodes >> 8, log_weighted
    return levels


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values.tolist()), float)[inverse]


def _log10_probabilities(
    depth: int, levels: Sequence[_Level], ngrams: np.ndarray
) -> np.ndarray:
    """Score n-grams using ``levels``, ordered root last. Unseen contexts predict 0.5 per bit."""
    leaf_nodes, bits = _get_bit_contexts(depth, ngrams)
    probabilities = np.full(len(bits), 0.5)
    for height, level in enumerate(levels, depth + 1 - len(levels)):
        nodes = leaf_nodes >> 8 * height
        indexes = np.minimum(np.searchsorted(level.nodes, nodes), len(level.nodes) - 1)
        zeros = level.zeros[indexes]
        ones = level.ones[indexes]
        kt_estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        kt_weight = np.where(level.nodes[indexes] == nodes, level.own_share[indexes], 0)
        probabilities = kt_weight * kt_estimate + (1 - kt_weight) * probabilities
    return np.log10(probabilities).reshape(-1, 8).sum(axis=1)
