"""User segmentation by k-means clustering of feed and messenger activity."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedgauge.functions import measures
from feedgauge.functions.periods import to_event_date
from feedgauge.runtime import materialize

SEGMENT_FEATURES = ("active_days", "views", "likes", "messages")
_SCORE_COLUMNS = tuple(f"{name}_score" for name in SEGMENT_FEATURES)
_CELL_COLUMNS = tuple(f"{name}_cell" for name in SEGMENT_FEATURES)

# Steps per axis of the grid used to choose the initial centres. It has at most 17^4 cells.
_GRID_STEPS = 16
_NUM_RESTARTS = 20

# Refinement stops once the relative cost decrease is below the tolerance, or fails at the pass limit.
_TOLERANCE = 2e-3
_MAX_PASSES = 50

Centres = list[list[float]]


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's activity metrics and ``segment``, numbered from least to most active.

    Users are clustered on standardized, log-transformed metrics. A single k-means run can converge
    far from the optimum, and Spark's KMeans does not accept initial centres. So multiple restarts
    run on a grid summary, and the best result is refined over all users.
    """
    users = materialize(
        events.groupBy("user_id", to_event_date())
        .agg(measures.count_views(), measures.count_likes(), measures.count_messages())
        .groupBy("user_id")
        .agg(
            measures.count_rows("active_days"),
            *measures.sum_columns("views", "likes", "messages"),
        )
    )
    points = _standardize_features(users)
    centres = _choose_initial_centres(points, num_segments, np.random.default_rng(seed))
    return _assign_to_nearest_centre(
        points, _refine_centres(points, centres, num_segments)
    ).select(*users.columns, "segment")


def segment_summary(users: DataFrame) -> DataFrame:
    """Return the user count and mean metrics of each segment from ``segment_users``."""
    means = (F.avg(name).alias(f"mean_{name}") for name in SEGMENT_FEATURES)
    return users.groupBy("segment").agg(measures.count_rows("users"), *means)


def _standardize_features(users: DataFrame) -> DataFrame:
    """Add the z-score and grid cell index of each log-transformed feature."""
    agg_funcs = (F.avg, F.stddev_pop, F.min, F.max)
    summaries = (
        F.array(*(func(F.log1p(name)) for func in agg_funcs))
        for name in SEGMENT_FEATURES
    )
    exprs = []
    for name, score_col, cell_col, summary in zip(
        SEGMENT_FEATURES, _SCORE_COLUMNS, _CELL_COLUMNS, users.agg(*summaries).first()
    ):
        mean, stddev, low, high = summary
        if low == high:
            exprs += [f"0D AS {score_col}", f"0L AS {cell_col}"]
        else:
            exprs += [
                f"(log1p({name}) - {mean}D) / {stddev}D AS {score_col}",
                f"floor((log1p({name}) - {low}D) / {high - low}D * {_GRID_STEPS}) AS {cell_col}",
            ]
    return users.selectExpr("*", *exprs)


def _assign_to_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre's index as ``segment``, and the squared ``distance`` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"({col} - {coord}D) * ({col} - {coord}D)"
            for col, coord in zip(_SCORE_COLUMNS, centre)
        )
        for centre in sorted(centres, key=sum)
    )
    return points.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )


def _refine_centres(points: DataFrame, centres: Centres, num_segments: int) -> Centres:
    """Run Lloyd's algorithm, seeding a missing cluster at the point furthest from its own centre."""
    prev_cost = math.inf
    for _ in range(_MAX_PASSES):
        clusters = _summarize_clusters(points, centres)
        cost = sum(cluster.cost for cluster in clusters)
        new_centres = [cluster.centre for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.divisible]
        if len(clusters) < num_segments and splittable:
            new_centres.append(max(cluster.furthest for cluster in splittable).point)
        elif cost >= prev_cost * (1 - _TOLERANCE) or not splittable:
            return centres
        centres, prev_cost = new_centres, cost
    raise RuntimeError(f"The segments did not converge in {_MAX_PASSES} passes")


def _summarize_clusters(points: DataFrame, centres: Centres) -> list[Row]:
    """Return one summary row per non-empty cluster, in a single pass over all users."""
    has_distinct_points = " OR ".join(
        f"min({col}) < max({col})" for col in _SCORE_COLUMNS
    )
    clusters = (
        _assign_to_nearest_centre(points, centres)
        .groupBy("segment")
        .agg(
            F.array(*map(F.avg, _SCORE_COLUMNS)).alias("centre"),
            F.sum("distance").alias("cost"),
            F.expr(has_distinct_points).alias("divisible"),
            F.max(F.struct("distance", F.array(*_SCORE_COLUMNS).alias("point"))).alias(
                "furthest"
            ),
        )
    )
    return sorted(clusters.collect())


def _choose_initial_centres(
    points: DataFrame, num_segments: int, rng: np.random.Generator
) -> Centres:
    cells = sorted(
        points.groupBy(*_CELL_COLUMNS)
        .agg(F.count("*"), *map(F.avg, _SCORE_COLUMNS))
        .collect()
    )
    if not cells:
        return [[0.0] * len(_SCORE_COLUMNS)]
    summary = np.array(cells, dtype=float)[:, len(_CELL_COLUMNS) :]
    weights = summary[:, 0]
    cell_means = summary[:, 1:]
    if len(cell_means) <= num_segments:
        return cell_means.tolist()
    runs = (
        _weighted_k_means(cell_means, weights, num_segments, rng)
        for _ in range(_NUM_RESTARTS)
    )
    _, centres = min(runs, key=lambda run: run[0])
    return centres.tolist()


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the cost and centres of one run seeded by k-means++ (Arthur and Vassilvitskii, 2007)."""
    centres = np.empty((0, points.shape[1]))
    min_distances = np.ones(len(points))
    while len(centres) < k:
        sampling_weights = weights * min_distances
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        min_distances = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
    cost = math.inf
    while True:
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        cost, prev_cost = weights @ distances.min(axis=1), cost
        if cost >= prev_cost * (1 - 1e-4):
            return cost, centres
        member_weights = (distances.argmin(axis=1) == np.arange(k)[:, None]) * weights
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        centres = np.where(
            cluster_sizes > 0,
            member_weights @ points / np.maximum(cluster_sizes, 1),
            centres,
        )
