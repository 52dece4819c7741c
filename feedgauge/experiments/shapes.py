"""Descriptive statistics for metric distributions: summaries, box plots, histograms, quantiles.

Each function takes a DataFrame with a ``value`` column, such as the output of
``unpivot_unit_metrics``, and the grouping ``keys``. Null values are ignored. Results are exact
unless the function name says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.functions.measures import count_rows, max_columns, sum_columns
from feedgauge.operators.ordering import quantiles, rank_value_counts, value_counts
from feedgauge.skew import join_summaries

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values within this tolerance of an outlier fence or bin edge are treated as equal to it.
_EDGE_TOLERANCE = 1e-9


def describe(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, quartiles and bias-corrected skewness."""
    counts_df = value_counts(values_df, keys)
    means_df = counts_df.groupBy(*keys).agg(
        F.expr("sum(weight * value) / sum(weight) AS mean")
    )
    summary_df = (
        join_summaries(rank_value_counts(counts_df, keys), means_df, keys, "value")
        .groupBy(*keys, "n")
        .agg(
            *max_columns("mean"),
            F.min("value").alias("minimum"),
            *quantiles(QUARTILES),
            F.max("value").alias("maximum"),
            F.expr("sum(weight * pow(value - mean, 2)) / n AS m2"),
            F.expr("sum(weight * pow(value - mean, 3)) / n AS m3"),
        )
    )
    skewness_sql = "sqrt(n * (n - 1D)) / (n - 2) * m3 / pow(m2, 1.5)"
    return summary_df.selectExpr(
        *keys,
        "n",
        "mean",
        "CASE WHEN minimum < maximum THEN sqrt(m2 * n / (n - 1)) WHEN n > 1 THEN 0 END AS sd",
        "minimum",
        *QUARTILES,
        "maximum",
        f"if(n > 2 AND minimum < maximum, round({skewness_sql}, 9), NULL) AS skewness",
    )


def box_summary(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts using the 1.5 * IQR rule."""
    counts_df = value_counts(values_df, keys)
    quartiles_df = (
        rank_value_counts(counts_df, keys)
        .groupBy(*keys, "n")
        .agg(*quantiles(QUARTILES))
    )
    fence_offset_sql = f"(1.5 * (q3 - q1) + {_EDGE_TOLERANCE})"
    flagged_df = join_summaries(counts_df, quartiles_df, keys, "value").selectExpr(
        "*",
        f"value < q1 - {fence_offset_sql} AS is_low",
        f"value > q3 + {fence_offset_sql} AS is_high",
    )
    return flagged_df.groupBy(*keys, "n", *QUARTILES).agg(
        F.expr("min(value) FILTER (WHERE NOT is_low) AS whisker_low"),
        F.expr("max(value) FILTER (WHERE NOT is_high) AS whisker_high"),
        F.expr("sum(if(is_low, weight, 0)) AS low_outliers"),
        F.expr("sum(if(is_high, weight, 0)) AS high_outliers"),
    )


def histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    series_col: str,
    bins: int = 50,
    expected_series: Sequence = (),
) -> DataFrame:
    """Count values in ``bins`` equal-width bins per ``series_col`` value, including empty bins.

    All series in a group, such as the arms of a metric, share bin edges so their distributions
    are comparable. Series in ``expected_series`` are included even if they have no values.
    """
    counts_df = value_counts(values_df, [*keys, series_col])
    ranges_df = _shared_ranges(counts_df, keys, series_col, expected_series)
    bin_index_sql = (
        f"floor(try_divide({bins} * (value - lo), hi - lo) + {_EDGE_TOLERANCE})"
    )
    binned_df = join_summaries(counts_df, ranges_df, keys, "value").withColumn(
        "bin", F.expr(f"int(least(coalesce({bin_index_sql}, 0), {bins - 1}))")
    )
    all_series_df = ranges_df.withColumn(series_col, F.explode("members"))
    all_bins_df = all_series_df.withColumn(
        "bin", F.expr(f"explode(sequence(0, {bins - 1}))")
    )
    grouped = union_by_name([binned_df, all_bins_df]).groupBy(
        *keys, series_col, "lo", "hi", "bin"
    )
    return grouped.agg(*sum_columns("weight")).selectExpr(
        *keys,
        series_col,
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS bin_low",
        f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_high",
        "weight AS count",
    )


def approximate_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in a single pass, with a rank error of at most ``n / accuracy``."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy(*keys)
        .agg(count_rows("n"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
    )
    exploded_df = estimates_df.selectExpr(
        *keys, "n", "inline(arrays_zip(percent, estimate))"
    )
    return exploded_df.select(*keys, "percent", "n", "estimate")


def _shared_ranges(
    counts_df: DataFrame,
    keys: Sequence[str],
    series_col: str,
    expected_series: Sequence,
) -> DataFrame:
    """Return each group's min and max value, with its series collected in ``members``."""
    expected_array = F.lit(list(expected_series)).cast(
        f"array<{dict(counts_df.dtypes)[series_col]}>"
    )
    # Weights are always positive. The filter only stops the optimizer from pruning the count
    # aggregation on this branch, which would prevent reuse of the other branch's shuffle.
    series_ranges_df = (
        counts_df.filter("weight > 0")
        .groupBy(*keys, series_col)
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    )
    return series_ranges_df.groupBy(*keys).agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.array_union(F.collect_list(series_col), expected_array).alias("members"),
    )
