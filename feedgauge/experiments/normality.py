"""Shapiro-Wilk normality test for samples of any size, based on Royston (1992)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.distributions import (
    normal_upper_tail,
    polynomial_sql,
    with_normal_quantile,
)
from feedgauge.operators.ordering import positions, rank_value_counts, value_counts

# Royston's polynomial coefficients, lowest power first. The corrections to the two outermost
# weights are polynomials in 1/sqrt(n). The mean and log standard deviation of the transformed
# statistic are polynomials in n for n <= 11, and in ln(n) for larger samples.
_OUTER_WEIGHT_COEFFS = (0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_INNER_WEIGHT_COEFFS = (0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_SD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_SD_COEFFS = (-0.4803, -0.082676, 0.0030302)

_MIN_SAMPLE_SIZE = 6
_MAX_CALIBRATED_SIZE = 5000


def shapiro_wilk(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the statistic ``w`` and its p-value over each group's non-null ``value`` rows.

    Both are null if a group has fewer than six values or all values are equal. The p-value
    formula is calibrated for samples of up to 5,000 and is flagged as approximate above that.
    """
    results = (
        _compute_w_statistic(_aggregate_score_sums(df, keys), keys)
        .withColumn("z", F.expr(_normalized_statistic_sql()))
        .withColumn("tail", normal_upper_tail("z"))
    )
    return results.selectExpr(
        *keys,
        "n",
        "if(w > 1, 1, w) AS w",
        "CASE WHEN w >= 1 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value",
        f"n > {_MAX_CALIBRATED_SIZE} AS p_is_approximate",
    )


def _aggregate_score_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's sorted values into one row of inputs for the W statistic.

    Weights are proportional to the normal scores except at the two outermost positions on each
    side, so a single pass computes the score sums and the terms needed to correct those four.
    """

    def value_at_sql(position: str, column: str) -> str:
        return f"max(if(position = {position}, {column}, NULL))"

    ordered = positions(rank_value_counts(value_counts(df, keys), keys), keys)
    scored = with_normal_quantile(
        ordered, "score", "(position + 1 - 0.375D) / (n + 0.25D)"
    )
    return scored.groupBy(*keys, "n").agg(
        F.expr("sum(score * value) AS scored_sum"),
        F.expr("sum(score * score) AS score_squares"),
        F.expr("var_pop(value) * n AS value_squares"),
        F.expr(f"{value_at_sql('n - 1', 'score')} AS outer_score"),
        F.expr(f"{value_at_sql('n - 2', 'score')} AS inner_score"),
        F.expr(
            f"{value_at_sql('n - 1', 'value')} - {value_at_sql('0', 'value')} AS outer_span"
        ),
        F.expr(
            f"{value_at_sql('n - 2', 'value')} - {value_at_sql('1', 'value')} AS inner_span"
        ),
    )


def _compute_w_statistic(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    def tail_weight_sql(prefix: str, coeffs: Sequence[float]) -> str:
        return f"{prefix}_score / sqrt(score_squares) + {polynomial_sql(coeffs, '1 / sqrt(n)')}"

    is_testable = f"n >= {_MIN_SAMPLE_SIZE} AND outer_span > 0"
    weights = sums.selectExpr(
        "*",
        f"if({is_testable}, {tail_weight_sql('outer', _OUTER_WEIGHT_COEFFS)}, NULL) AS outer_weight",
        f"if({is_testable}, {tail_weight_sql('inner', _INNER_WEIGHT_COEFFS)}, NULL) AS inner_weight",
    )
    # The middle weights are scaled so that the squares of all weights sum to 1.
    weighted_sum = """
        outer_weight * outer_span + inner_weight * inner_span
        + (scored_sum - outer_score * outer_span - inner_score * inner_span)
        * sqrt(try_divide(1 - 2 * pow(outer_weight, 2) - 2 * pow(inner_weight, 2),
                          score_squares - 2 * pow(outer_score, 2) - 2 * pow(inner_score, 2)))"""
    return weights.selectExpr(
        *keys, "n", f"try_divide(pow({weighted_sum}, 2), value_squares) AS w"
    )


def _normalized_statistic_sql() -> str:
    """Return SQL that converts ``w`` to a z-score, assuming a normal sample of size ``n``."""
    return f"""CASE WHEN n <= 11
        THEN (-ln({polynomial_sql(_SMALL_N_BOUND_COEFFS, "n")} - ln(1 - w)) - {polynomial_sql(_SMALL_N_MEAN_COEFFS, "n")})
             / exp({polynomial_sql(_SMALL_N_LOG_SD_COEFFS, "n")})
        ELSE (ln(1 - w) - {polynomial_sql(_LARGE_N_MEAN_COEFFS, "ln(n)")})
             / exp({polynomial_sql(_LARGE_N_LOG_SD_COEFFS, "ln(n)")}) END"""
