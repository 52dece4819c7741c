import os

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.neighbours import Codes, build_index, search


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def test_distance_estimates_are_unbiased_with_calibrated_errors(spark):
    points = np.random.default_rng(0).normal(3, 1, size=(2000, 100))
    table = pa.table({"vec_id": range(2000), "embedding": points.tolist()})
    index = build_index(spark.createDataFrame(table))
    codes = Codes(
        index.rows.orderBy("vec_id").toArrow().to_struct_array().combine_chunks()
    )
    estimates, errors = codes.squared_distances(
        (points[0] - index.centre) @ index.rotation
    )
    z_scores = (estimates - np.square(points - points[0]).sum(axis=1)) / errors
    assert abs(z_scores.mean()) < 0.1
    assert 0.8 < z_scores.std() < 1.1


def test_search_handles_ties_duplicates_short_vectors_and_few_candidates(spark):
    rows = [
        (5, [1.0]),
        (5, [1.0]),
        (4, [1.0, 0.0]),
        (None, [1.0]),
        (7, [1.0, 2.0]),
        (8, None),
    ]
    index = build_index(vectors(spark, rows).selectExpr("*", "1 AS code", "2 AS tile"))
    neighbours_df = search(index, vectors(spark, [(7, [1.0, 3.0, 4.0]), (9, [0.0])]))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (7, 1, 4, 5.0),
        (7, 2, 5, 5.0),
    ]


def test_search_returns_smallest_ids_among_many_duplicates(spark):
    vectors_df = vectors(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(200)])
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), k=3, tile_rows=70
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [0, 2, 3]
