"""Per-user CTR uplift from an additive model of segment effects, fitted out of fold.

A user's uplift is the overall treatment effect plus the deviation from it of each segment they
belong to. Deviations are shrunk towards zero according to their noise relative to the
between-segment variance of their dimension, so an irrelevant dimension contributes very little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.pairs import SIZE_EXPRS, TEST_RESULT_EXPRS
from feedgauge.experiments.significance import welch_test
from feedgauge.experiments.units import Period, units_with_attributes
from feedgauge.frames import unpivot_dimensions
from feedgauge.functions.measures import (
    count_likes,
    count_views,
    safe_divide,
    sum_columns,
)
from feedgauge.functions.periods import filter_before, utc_date
from feedgauge.operators.demographics import age_band
from feedgauge.runtime import broadcast_if_small, materialize

_SEGMENT_DIMENSIONS = {
    "gender": "gender",
    "age_group": "age_group",
    "os": "os",
    "source": "source",
    "city": "city",
    "earlier_views": "floor(log1p(earlier_views))",
    "earlier_ctr": "floor(10 * earlier_ctr)",
}

_FOLD_SEGMENT_KEY = ["fold", "dimension", "segment"]


def predict_uplift(
    feed: DataFrame, control: int, treatment: int, period: Period, num_folds: int = 10
) -> DataFrame:
    """Predict ``uplift`` (treated CTR minus untreated CTR) for each unit with a non-null CTR.

    Users are hashed into folds and scored by a model fitted on the other folds, so a user's own
    outcome never leaks into their prediction. A null attribute value forms its own segment.
    """
    units = _build_units_with_history(feed, (control, treatment), period)
    units = materialize(
        units.withColumn("fold", F.expr(f"int(pmod(xxhash64(user_id), {num_folds}))"))
    )
    unit_cols = ["exp_group", "user_id", "ctr"]
    unit_segments = unpivot_dimensions(
        units, [*unit_cols, "fold"], _SEGMENT_DIMENSIONS, "segment"
    )
    # Hash the segment values so that effect rows stay small regardless of string length.
    unit_segments = unit_segments.withColumn("segment", F.xxhash64("segment"))
    effects = materialize(
        _shrink_segment_effects(
            _compute_out_of_fold_sums(unit_segments, treatment, num_folds)
        )
    )
    scored = unit_segments.join(
        broadcast_if_small(effects, effects.count()), _FOLD_SEGMENT_KEY, "left"
    )
    return scored.groupBy(*unit_cols).agg(
        F.expr(
            "round(coalesce(max(overall), 0) + coalesce(sum(departure), 0), 9) AS uplift"
        )
    )


def uplift_check(predictions: DataFrame, treatment: int) -> DataFrame:
    """Test the observed effect among users with ``high`` (above-mean) and ``low`` predicted uplift."""
    is_high = F.col("uplift") > predictions.agg(F.avg("uplift")).scalar()
    labelled = predictions.withColumn(
        "predicted", F.when(is_high, "high").otherwise("low")
    )
    tests = welch_test(labelled, ["predicted"], "ctr", f"exp_group = {treatment}")
    return tests.selectExpr(
        "predicted", *SIZE_EXPRS, "mean_diff AS observed_effect", *TEST_RESULT_EXPRS
    )


def _build_units_with_history(
    feed: DataFrame, arms: tuple[int, int], period: Period
) -> DataFrame:
    pre_period_metrics = (
        filter_before(feed, utc_date(period[0]))
        .groupBy("user_id")
        .agg(count_likes(), count_views())
        .select(
            "user_id",
            F.expr("views AS earlier_views"),
            safe_divide("likes", "views", "earlier_ctr"),
        )
    )
    return (
        units_with_attributes(feed, period, arms)
        .filter("ctr IS NOT NULL")
        .join(pre_period_metrics, "user_id", "left")
        .withColumn("age_group", age_band(F.lit("youngest"), F.lit("oldest")))
    )


def _compute_out_of_fold_sums(
    unit_segments: DataFrame, treatment: int, num_folds: int
) -> DataFrame:
    """For each fold and segment, sum over the treated (a) and control (b) units of all other folds."""
    is_treated = f"exp_group = {treatment}"
    in_fold_sums = unit_segments.groupBy(*_FOLD_SEGMENT_KEY).agg(
        F.expr(f"count_if({is_treated}) AS n_a"),
        F.expr(f"count_if(NOT {is_treated}) AS n_b"),
        F.expr(f"sum(if({is_treated}, ctr, 0)) AS sum_a"),
        F.expr(f"sum(if({is_treated}, 0, ctr)) AS sum_b"),
        F.expr("sum(ctr * ctr) AS squares"),
    )
    exploded = in_fold_sums.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0, {num_folds - 1}), fold))")
    )
    return exploded.groupBy(*_FOLD_SEGMENT_KEY).agg(
        *sum_columns("n_a", "n_b", "sum_a", "sum_b", "squares")
    )


def _shrink_segment_effects(sums: DataFrame) -> DataFrame:
    """Estimate the ``overall`` effect and each segment's shrunken deviation from it (``departure``)."""
    mean = _pooled_mean_sql("sum_a + sum_b", "n_a + n_b")
    variance = f"{_pooled_mean_sql('squares', 'n_a + n_b')} - pow({mean}, 2)"
    raw_effects = sums.selectExpr(
        *_FOLD_SEGMENT_KEY,
        f"{_pooled_mean_sql('sum_a', 'n_a')} - {_pooled_mean_sql('sum_b', 'n_b')} AS overall",
        "try_divide(sum_a, n_a) - try_divide(sum_b, n_b) AS effect",
        f"try_divide(n_a / (n_a + n_b) * n_b, greatest({variance}, 0)) AS weight",
    )
    # Estimate the between-segment variance of true effects (DerSimonian and Laird, 1986).
    excess_dispersion = (
        f"{_sum_over_segments_sql('weight * pow(effect - overall, 2) - 1')} + 1"
    )
    scale = f"{_sum_over_segments_sql('weight')} - {_pooled_mean_sql('weight * weight', 'weight')}"
    effects_with_snr = raw_effects.selectExpr(
        "*",
        f"greatest(try_divide({excess_dispersion}, {scale}), 0) * weight AS signal_to_noise",
    )
    shrunken_deviation = (
        "(effect - overall) * signal_to_noise / (signal_to_noise + 1) AS departure"
    )
    return effects_with_snr.selectExpr(
        *_FOLD_SEGMENT_KEY, "overall", shrunken_deviation
    )


def _sum_over_segments_sql(expr: str) -> str:
    return f"sum({expr}) OVER (PARTITION BY fold, dimension)"


def _pooled_mean_sql(numerator: str, denominator: str) -> str:
    return f"try_divide({_sum_over_segments_sql(numerator)}, {_sum_over_segments_sql(denominator)})"
