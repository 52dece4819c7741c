import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedgauge.llm.tiles import choose_band_counts, compare_tiles, pack_tiles


def collect_tile_comparisons(spark, num_tiles, side_bytes, missing=0):
    """Return both tiles' items and the task's partition ID for each pair with left <= right."""

    def record_comparison(left, right):
        partition_id = TaskContext.get().partitionId()
        return {
            "left": [left.to_pylist()],
            "right": [right.to_pylist()],
            "task": [partition_id],
        }

    tiles_df = pack_tiles(
        spark.range(2 * (num_tiles - missing)), F.expr("id DIV 2"), F.col("id")
    )
    pairs_df = spark.range(num_tiles).selectExpr(
        "id AS right", "explode(sequence(0, id)) AS left"
    )
    schema = "left array<bigint>, right array<bigint>, task bigint"
    return compare_tiles(
        pairs_df, tiles_df, tiles_df, side_bytes, record_comparison, schema
    ).collect()


@pytest.mark.parametrize("side_bytes", [(0, 0), (1, 10**6), (2 * 10**8, 2 * 10**8)])
def test_each_pair_is_compared_once_for_any_band_count(spark, side_bytes):
    tiles = [[2 * tile, 2 * tile + 1] for tile in range(12)]
    actual = sorted(
        (row.left, row.right) for row in collect_tile_comparisons(spark, 12, side_bytes)
    )
    assert actual == [
        (left, right) for left in tiles for right in tiles if left <= right
    ]


def test_skips_pairs_with_empty_tile(spark):
    assert [
        row.right for row in collect_tile_comparisons(spark, 3, (0, 0), missing=2)
    ] == [[0, 1]]


def test_tile_is_shuffled_once_per_band_not_per_pair(spark):
    _, num_bands = choose_band_counts(1600, 1600, spark.sparkContext.defaultParallelism)
    rows = [
        row
        for row in collect_tile_comparisons(spark, 100, (1600, 1600))
        if row.left == [0, 1]
    ]
    assert len(rows) == 100
    assert 1 < len({row.task for row in rows}) <= num_bands


@given(st.integers(0, 10**14), st.integers(0, 10**14), st.integers(1, 8000))
def test_bands_fit_in_memory_and_use_all_cores(left_bytes, right_bytes, cores):
    left_bands, right_bands = choose_band_counts(left_bytes, right_bytes, cores)
    assert max(left_bytes / left_bands, right_bytes / right_bands) <= 32 << 20
    assert left_bands * right_bands >= min(cores, max(left_bytes, right_bytes))
