"""Two-sample hypothesis tests, computed for any number of groups at once.

Each group has two samples, a and b. Differences are a minus b. ``p_greater`` is the one-sided
p-value for the alternative a > b, and ``p_less`` for a < b.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.distributions import normal_upper_tail, student_two_sided
from feedgauge.operators.ordering import with_running_aggregate, value_counts
from feedgauge.runtime import materialize
from feedgauge.skew import join_summaries

# Relative tolerance below which differences are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-14


def moments(value_sql: str, suffix: str = "", scale: str | None = None) -> list[Column]:
    """Return ``n``, ``mean`` and sample ``var`` aggregates of a SQL expression, ignoring nulls.

    The variance of constant values is forced to 0, since merging partial aggregates introduces
    rounding error. If the values are differences of larger numbers, pass the magnitude of those
    numbers as ``scale``.
    """
    is_constant = f"max({value_sql}) - min({value_sql}) <= {_FLOAT_TOLERANCE} * abs(max({scale or value_sql}))"
    return [
        F.expr(f"count({value_sql}) AS n{suffix}"),
        F.expr(f"avg({value_sql}) AS mean{suffix}"),
        F.expr(f"var_samp({value_sql}) * if({is_constant}, 0, 1) AS var{suffix}"),
    ]


def two_sample_moments(
    value_sql: str, is_sample_a: str, scale: str | None = None
) -> list[Column]:
    """Return ``moments`` for samples a and b, split by the SQL predicate ``is_sample_a``."""
    return [
        *moments(f"if({is_sample_a}, {value_sql}, NULL)", "_a", scale),
        *moments(f"if({is_sample_a}, NULL, {value_sql})", "_b", scale),
    ]


def with_welch(moments_df: DataFrame) -> DataFrame:
    """Add Welch's unequal-variance t-test results to rows of ``two_sample_moments``.

    Test results are null if either sample has fewer than two values, or if both are constant.
    """
    squared_se_a = "try_divide(var_a, n_a)"
    squared_se_b = "try_divide(var_b, n_b)"
    stats_df = moments_df.selectExpr(
        "*",
        "mean_a - mean_b AS mean_diff",
        f"try_divide(mean_a - mean_b, sqrt({squared_se_a} + {squared_se_b})) AS t",
        f"""try_divide(pow({squared_se_a} + {squared_se_b}, 2),
                       try_divide(pow({squared_se_a}, 2), n_a - 1)
                       + try_divide(pow({squared_se_b}, 2), n_b - 1)) AS df""",
    )
    return stats_df.withColumn("p_two_sided", student_two_sided("t", "df")).selectExpr(
        "*",
        "if(t < 0, p_two_sided / 2, 1 - p_two_sided / 2) AS p_less",
        "if(t > 0, p_two_sided / 2, 1 - p_two_sided / 2) AS p_greater",
    )


def welch_test(
    df: DataFrame, keys: Sequence[str], value_sql: str, is_sample_a: str
) -> DataFrame:
    """Run Welch's t-test on ``value_sql`` per group, with samples split by ``is_sample_a``."""
    return with_welch(
        df.groupBy(*keys).agg(*two_sample_moments(value_sql, is_sample_a))
    )


def welch_between_arms(values_df: DataFrame) -> DataFrame:
    """Run Welch's t-test for each metric and pair of arms ``group_a < group_b``.

    Expects the output of ``unpivot_unit_metrics``.
    """
    moments_df = values_df.groupBy("metric", F.col("exp_group").alias("group")).agg(
        *moments("value")
    )
    sample_cols = [
        f"{name}_{suffix}" for name in ("group", "n", "mean") for suffix in "ab"
    ]
    result_cols = ("t", "df", "p_two_sided", "p_less", "p_greater")
    return with_welch(_arm_pairs(moments_df)).select(
        "metric", *sample_cols, *result_cols
    )


def mann_whitney(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Mann-Whitney U test on one ``(keys, value, count_a, count_b)`` row per value.

    ``u_a`` counts the pairs where a > b, with ties counting as 0.5. P-values use the normal
    approximation with tie and continuity corrections, and are null if all values are equal.
    """
    # Ranks are averaged over ties and centred on 0, so their sum over sample a is U minus its mean.
    # Their squares give the tie-corrected variance without subtracting two large cubic terms.
    rank_sums_df = (
        with_running_aggregate(counts_df, keys, "value", "count_a + count_b")
        .selectExpr(
            "*", "count_a + count_b AS tied", "running - (tied + overall) / 2 AS rank"
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(count_a) AS n_a"),
            F.expr("sum(count_b) AS n_b"),
            F.expr("sum(count_a * rank) AS excess"),
            F.expr("sum(tied * rank * rank) AS rank_squares"),
        )
    )
    pair_count = "double(n_a) * n_b"
    total_count = "double(n_a + n_b)"
    stats_df = rank_sums_df.selectExpr(
        "*",
        f"{pair_count} / 2 + excess AS u_a",
        f"{pair_count} / 2 - excess AS u_b",
        f"sqrt(try_divide({pair_count} * rank_squares, {total_count} * ({total_count} - 1))) AS sd",
    )
    p_values_df = stats_df.withColumns(
        {
            "p_less": normal_upper_tail("try_divide(-excess - 0.5, sd)"),
            "p_greater": normal_upper_tail("try_divide(excess - 0.5, sd)"),
        }
    )
    two_sided_sql = (
        "if(sd > 0, least(1, 2 * p_less, 2 * p_greater), NULL) AS p_two_sided"
    )
    return p_values_df.selectExpr(
        *keys, "n_a", "n_b", "u_a", "u_b", two_sided_sql, "p_less", "p_greater"
    )


def mann_whitney_test(
    values_df: DataFrame, keys: Sequence[str], is_sample_a: str
) -> DataFrame:
    """Run ``mann_whitney`` on ``value`` per group, with samples split by ``is_sample_a``."""
    counts_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(
            F.expr(f"count_if({is_sample_a}) AS count_a"),
            F.expr(f"count_if(NOT ({is_sample_a})) AS count_b"),
        )
    )
    return mann_whitney(counts_df, keys)


def mann_whitney_between_arms(values_df: DataFrame) -> DataFrame:
    """Run ``mann_whitney`` for each metric and pair of arms ``group_a < group_b``.

    Expects the output of ``unpivot_unit_metrics``.
    """
    keys = ["metric", "group_a", "group_b"]
    counts_df = materialize(value_counts(values_df, ["metric", "exp_group"]))
    pairs_df = _arm_pairs(
        counts_df.selectExpr("metric", "exp_group AS group").distinct()
    )
    pair_arms_df = pairs_df.selectExpr(
        "*", "explode(array(group_a, group_b)) AS exp_group"
    )
    pair_counts_df = (
        join_summaries(counts_df, pair_arms_df, ["metric", "exp_group"], "value")
        .groupBy(*keys, "value")
        .agg(
            F.expr("sum(if(exp_group = group_a, weight, 0)) AS count_a"),
            F.expr("sum(if(exp_group = group_b, weight, 0)) AS count_b"),
        )
    )
    return mann_whitney(pair_counts_df, keys)


def with_proportion_test(counts_df: DataFrame) -> DataFrame:
    """Add a pooled two-proportion z-test of ``hits_a / n_a`` against ``hits_b / n_b``."""
    rates_df = counts_df.selectExpr(
        "*",
        "try_divide(hits_a, n_a) AS rate_a",
        "try_divide(hits_b, n_b) AS rate_b",
        "try_divide(hits_a + hits_b, n_a + n_b) AS pooled",
    )
    variance_sql = "pooled * (1 - pooled) * (try_divide(1, n_a) + try_divide(1, n_b))"
    stats_df = rates_df.selectExpr(
        "* EXCEPT (pooled)", f"try_divide(rate_a - rate_b, sqrt({variance_sql})) AS z"
    )
    return stats_df.withColumn("p_value", 2 * normal_upper_tail("abs(z)"))


def with_adjusted_p(tests_df: DataFrame) -> DataFrame:
    """Add ``p_adjusted``, the Benjamini-Hochberg correction over all non-null ``p_value`` rows."""
    scaled_df = with_running_aggregate(
        materialize(tests_df), [], "p_value", "1L"
    ).selectExpr(*tests_df.columns, "p_value * overall / running AS scaled")
    adjusted_df = with_running_aggregate(scaled_df, [], "-p_value", "scaled", "min")
    return adjusted_df.selectExpr(*tests_df.columns, "running AS p_adjusted")


def _arm_pairs(arms_df: DataFrame) -> DataFrame:
    """Self-join a summary with one row per ``metric`` and ``group`` to get all pairs of arms."""
    a_df, b_df = (
        arms_df.withColumnsRenamed(
            {name: name + suffix for name in arms_df.columns if name != "metric"}
        )
        for suffix in ("_a", "_b")
    )
    return a_df.join(b_df, "metric").filter("group_a < group_b")
