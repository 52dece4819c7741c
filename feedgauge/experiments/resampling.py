"""Resampling methods: Poisson bootstrap of pooled CTR and repeated A/A tests on subsamples.

Replicates are stored as rows rather than as a replicate-by-user matrix. All random draws are
seeded hashes, so results are deterministic across row order, partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.experiments.significance import moments, with_welch
from feedgauge.frames import union_by_name
from feedgauge.functions.hashing import poisson_weights
from feedgauge.functions.measures import safe_divide
from feedgauge.operators.ordering import (
    rank_value_counts,
    value_counts,
    lookup_values_by_position,
)
from feedgauge.runtime import (
    materialize,
    parallelism,
    register_pickle_by_value,
    repartition_across_cores,
)

register_pickle_by_value(__name__)

ALPHA = 0.05

# Number of weights generated per chunk, sized to fit in the CPU cache.
_DRAWS_PER_TILE = 32_000


def bootstrap_ctrs(
    units: DataFrame, replicates: int = 1000, seed: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the pooled ``ctr`` per bootstrap ``replicate``, ``by`` group and arm.

    Each unit gets a Poisson(1) weight per replicate (Hanley and MacGibbon, 2006). Weighted sums
    are pre-aggregated, so each Arrow batch emits only one row per replicate and arm.
    """
    arm_keys = [*by, "exp_group"]
    hashed_df = units.selectExpr(
        *arm_keys,
        "double(likes) AS likes",
        "double(views) AS views",
        f"xxhash64(xxhash64({seed}L, {', '.join(arm_keys)}, user_id)) AS unit",
    )
    output_schema = hashed_df.selectExpr(
        *arm_keys, "0 AS replicate", "likes", "views"
    ).schema.toNullable()
    sums_df = repartition_across_cores(hashed_df, "unit").mapInArrow(
        partial(_weighted_sums, arm_keys, replicates), output_schema
    )
    return sums_df.groupBy("replicate", *arm_keys).agg(
        safe_divide("sum(likes)", "sum(views)", "ctr")
    )


def poisson_bootstrap(
    units: DataFrame,
    control: int,
    treatment: int,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Pivot two arms' ``bootstrap_ctrs`` into columns and add ``diff`` (control - treatment)."""
    arm_units_df = units.filter(F.col("exp_group").isin(control, treatment))
    ctrs_df = bootstrap_ctrs(arm_units_df, replicates, seed)
    pivoted_df = (
        union_by_name(
            [ctrs_df, _create_range_df(units.sparkSession, replicates, "replicate")]
        )
        .groupBy("replicate")
        .agg(
            F.expr(f"max(if(exp_group = {control}, ctr, NULL)) AS ctr_control"),
            F.expr(f"max(if(exp_group = {treatment}, ctr, NULL)) AS ctr_treatment"),
        )
    )
    return pivoted_df.selectExpr("*", "ctr_control - ctr_treatment AS diff")


def bootstrap_interval(replicates: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Summarize ``diff`` in one row with its mean, standard deviation and percentile interval."""
    return replicates.selectExpr(
        "count(diff) AS replicates",
        "avg(diff) AS diff_mean",
        "stddev_samp(diff) AS diff_sd",
        f"percentile(diff, {alpha / 2}D) AS diff_low",
        f"percentile(diff, {1 - alpha / 2}D) AS diff_high",
        "avg(int(diff > 0)) AS control_higher_share",
    )


def subsample_tests(
    units: DataFrame,
    arm_a: int,
    arm_b: int,
    replicates: int = 10_000,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Run Welch's t-test on CTR for repeated samples of both arms, drawn without replacement.

    The sample size is ``size``, capped at half the smaller arm. Each replicate samples positions
    and looks them up in the ranked distinct CTRs, so sampling cost is independent of arm size.
    """
    if arm_a == arm_b:
        raise ValueError("An A/A test needs two different arms")
    spark = units.sparkSession
    arm_units_df = units.filter(F.col("exp_group").isin(arm_a, arm_b))
    arm_units_df = arm_units_df.withColumn("side", F.expr(f"int(exp_group = {arm_b})"))
    ranked_df = materialize(
        rank_value_counts(value_counts(arm_units_df, ["side"], "ctr"), ["side"])
    )
    size_by_side = dict(ranked_df.filter("below = 0").select("side", "n").collect())
    population_sizes = (size_by_side.get(0, 0), size_by_side.get(1, 0))
    size = min(size, min(population_sizes) // 2)

    sampled_df = lookup_values_by_position(
        _sample_positions(spark, population_sizes, replicates, size, seed),
        ranked_df,
        ["side"],
    )
    moments_df = sampled_df.groupBy("replicate", "side").agg(*moments("value"))
    pivoted_df = (
        union_by_name([moments_df, _create_range_df(spark, replicates, "replicate")])
        .groupBy("replicate")
        .agg(
            *(
                F.expr(f"max(if(side = {side}, {moment}, NULL)) AS {moment}_{suffix}")
                for side, suffix in enumerate("ab")
                for moment in ("n", "mean", "var")
            )
        )
    )
    stat_exprs = (f"{size} AS sample_size", "mean_a", "var_a", "mean_b", "var_b")
    return with_welch(pivoted_df).selectExpr(
        "replicate", *stat_exprs, "p_two_sided AS p_value"
    )


def false_positive_rate(tests_df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compute the rejection rate of ``subsample_tests`` and check that it is at most ``alpha``."""
    rate_sql = f"count_if(p_value <= {alpha}D) / count(*)"
    return tests_df.selectExpr(
        "max(sample_size) AS sample_size",
        f"{rate_sql} AS false_positive_rate",
        f"{rate_sql} <= {alpha}D AS passed",
    )


def p_value_histogram(tests_df: DataFrame, bins: int = 50) -> DataFrame:
    """Count p-values in equal-width, right-closed bins over [0, 1], treating nulls as 1."""
    # Compare with the nearest edge to avoid floating-point error: 0.14 * 50 is slightly above 7.
    nearest_edge_df = tests_df.selectExpr(
        "coalesce(p_value, 1) AS p", f"int(rint(p * {bins})) AS edge"
    )
    binned_df = nearest_edge_df.selectExpr(
        "p", f"greatest(edge - int(p <= edge / {bins}), 0) AS bin"
    )
    counts_df = (
        union_by_name([binned_df, _create_range_df(tests_df.sparkSession, bins, "bin")])
        .groupBy("bin")
        .agg(F.count("p").alias("replicates"))
    )
    cumulative_sql = "sum(replicates) OVER (ORDER BY bin)"
    total_sql = "sum(replicates) OVER ()"
    return counts_df.select(
        "bin",
        F.expr(f"(bin + 1) / {bins} AS p_high"),
        "replicates",
        safe_divide(cumulative_sql, total_sql, "cumulative_share"),
    )


def _weighted_sums(
    arm: list[str], replicates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield weighted sums of likes and views per batch, arm and replicate, ignoring nulls."""
    metrics = ("likes", "views")
    chunk_size = max(1, _DRAWS_PER_TILE // replicates)
    for batch in batches:
        grouped = pa.table(batch).group_by(arm, use_threads=False)
        arm_table = grouped.aggregate([(name, "list") for name in ("unit", *metrics)])
        for row_idx in range(arm_table.num_rows):
            unit_hashes = arm_table["unit_list"][row_idx].values.to_numpy()
            columns = [arm_table[f"{name}_list"][row_idx].values for name in metrics]
            counts = np.array([column.fill_null(0).to_numpy() for column in columns])
            sums = np.zeros((len(metrics), replicates))
            for start in range(0, len(unit_hashes), chunk_size):
                chunk = slice(start, start + chunk_size)
                sums += counts[:, chunk] @ poisson_weights(
                    unit_hashes[chunk], replicates
                ).astype(float)
            result = {
                name: pa.repeat(arm_table[name][row_idx], replicates) for name in arm
            }
            result["replicate"] = np.arange(replicates, dtype=np.int32)
            for name, column, total in zip(metrics, columns, sums):
                has_non_null = column.null_count < len(column)
                result[name] = (
                    total if has_non_null else pa.nulls(replicates, pa.float64())
                )
            yield pa.record_batch(result)


def _create_range_df(
    spark: SparkSession, num_rows: int, col_name: str, num_partitions: int = 1
) -> DataFrame:
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        f"int(id) AS {col_name}"
    )


def _sample_positions(
    spark: SparkSession,
    population_sizes: tuple[int, int],
    replicates: int,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample ``size`` distinct positions in ``[0, population)`` for each replicate and side.

    Deduplicating independent uniform draws and taking the first ``size`` gives a uniform sample.
    """
    samples_df = _create_range_df(
        spark, replicates, "replicate", parallelism(spark)
    ).selectExpr(
        "replicate",
        f"posexplode(array({population_sizes[0]}L, {population_sizes[1]}L)) AS (side, population)",
    )
    draw_indices_sql = (
        f"sequence(1, {_estimate_required_draws(size, min(population_sizes))})"
    )
    draws_sql = f"transform({draw_indices_sql}, i -> pmod(xxhash64(key, i), greatest(population, 1)))"
    validated_sample_sql = (
        f"if(size(picked) = {size}, picked, raise_error('A sample came up short'))"
    )
    return (
        samples_df.selectExpr("*", f"xxhash64({seed}L, replicate, side) AS key")
        .selectExpr("*", f"slice(array_distinct({draws_sql}), 1, {size}) AS picked")
        .selectExpr("replicate", "side", f"explode({validated_sample_sql}) AS position")
    )


def _estimate_required_draws(size: int, population_size: int) -> int:
    """Estimate the draws needed for ``size`` distinct units, with a margin of over nine sigma."""
    collision_probs = [num_sampled / population_size for num_sampled in range(size)]
    expected_duplicates = sum(p / (1 - p) for p in collision_probs)
    variance = sum(p / (1 - p) ** 2 for p in collision_probs)
    return size + math.ceil(expected_duplicates + 9 * math.sqrt(variance)) + 40
