"""Low- and high-CTR user groups, modelled as a two-component binomial mixture fitted by EM."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import count_rows, sum_columns
from feedgauge.models.ctr_prior import IS_BINOMIAL
from feedgauge.operators.ordering import quantiles, rank_value_counts
from feedgauge.runtime import materialize

# Probabilities are clipped this far from 0 and 1 to keep their logarithms finite.
_PROBABILITY_EPSILON = 1e-12

# One EM run is initialized from each pair of these user CTR quantiles.
_INIT_QUANTILES = (0, 0.1, 0.35, 0.65, 0.9, 1)
# A very high-volume account can form its own component, so the top rates by views also seed runs.
_NUM_HEAVIEST_RATES = 3

# EM converges slowly when components overlap, so each pass keeps the best of these step multiples.
_STEP_MULTIPLIERS = (1, 2, 6, 30)


class BinomialMixture(NamedTuple):
    """Mixture parameters: each component's CTR and the mixing weight of the high-CTR component."""

    low_rate: float
    high_rate: float
    high_share: float


def assign_mixture_components(
    units: DataFrame, tolerance: float = 1e-6, max_passes: int = 500
) -> DataFrame:
    """Return each unit with the fitted parameters, its posterior ``p_high`` and component ``camp``.

    EM finds only a local optimum, so the best of several runs is used. One aggregation per pass
    updates all runs, over the exact histogram of (likes, views). A run converges when a pass
    improves mean log-likelihood by less than ``tolerance``. Raises ``RuntimeError`` if any run has
    not converged after ``max_passes``.
    """
    users = materialize(units.filter(IS_BINOMIAL).select("user_id", "likes", "views"))
    histogram = materialize(users.groupBy("likes", "views").agg(count_rows("weight")))
    return _with_posterior(
        users, [_fit_best_mixture(histogram, tolerance, max_passes)]
    ).selectExpr(
        *users.columns,
        *BinomialMixture._fields,
        "p_high",
        "if(p_high > 0.5, 'high', 'low') AS camp",
    )


def _fit_best_mixture(
    histogram: DataFrame, tolerance: float, max_passes: int
) -> BinomialMixture:
    runs = [(-math.inf, [initial]) for initial in _init_mixtures(histogram)]
    best = (-math.inf, BinomialMixture(0.5, 0.5, 0.5))
    passes = 0
    while runs:
        if (passes := passes + 1) > max_passes:
            raise RuntimeError(f"The camps did not converge in {max_passes} passes")
        results = _run_em_step(
            histogram, [candidate for _, candidates in runs for candidate in candidates]
        )
        unconverged_runs = []
        for prev_log_likelihood, candidates in runs:
            log_likelihood, mixture = max(
                (results[candidate][0], candidate) for candidate in candidates
            )
            best = max(best, (log_likelihood, mixture))
            if log_likelihood - prev_log_likelihood >= tolerance:
                unconverged_runs.append(
                    (log_likelihood, _extrapolate_em_step(mixture, results[mixture][1]))
                )
        runs = unconverged_runs
    low, high, share = best[1]
    return best[1] if low <= high else BinomialMixture(high, low, 1 - share)


def _init_mixtures(histogram: DataFrame) -> list[BinomialMixture]:
    """Initialize from pairs of distinct rates. Equal rates are a fallback: EM cannot separate them."""
    rates = histogram.withColumn("value", F.expr("(likes + 0.5D) / (views + 1)"))
    ranks = rank_value_counts(rates.groupBy("value").agg(*sum_columns("weight")), [])
    rate_quantiles = ranks.agg(
        *quantiles({f"q{i}": q for i, q in enumerate(_INIT_QUANTILES)})
    )
    top_by_views = rates.orderBy(F.desc("views"), "likes").take(_NUM_HEAVIEST_RATES)
    values = sorted(
        {*rate_quantiles.first(), *(row.value for row in top_by_views)} - {None}
    )
    pairs = list(combinations(values, 2)) or [(value, value) for value in values]
    return [_clip_mixture((low, high, 0.5)) for low, high in pairs]


def _extrapolate_em_step(
    mixture: BinomialMixture, updated: BinomialMixture
) -> list[BinomialMixture]:
    """Return candidate mixtures by extrapolating the EM step in log-odds space."""
    before, after = (
        np.log(params) - np.log1p(np.negative(params)) for params in (mixture, updated)
    )
    log_odds = (
        before + multiplier * (after - before) for multiplier in _STEP_MULTIPLIERS
    )
    return [_clip_mixture(np.exp(-np.logaddexp(0, -params))) for params in log_odds]


def _run_em_step(
    histogram: DataFrame, mixtures: Sequence[BinomialMixture]
) -> dict[BinomialMixture, tuple[float, BinomialMixture]]:
    """Run one EM pass and return each mixture's mean log-likelihood and updated parameters."""
    expected_counts = _with_posterior(histogram, mixtures).selectExpr(
        "*", "weight * (1 - p_high) AS n_low", "weight * p_high AS n_high"
    )
    estimates = expected_counts.groupBy("trial").agg(
        F.expr("sum(weight * likelihood) / sum(weight)"),
        F.expr(
            "coalesce(try_divide(sum(n_low * likes), sum(n_low * views)), max(low_rate))"
        ),
        F.expr(
            "coalesce(try_divide(sum(n_high * likes), sum(n_high * views)), max(high_rate))"
        ),
        F.expr("sum(n_high) / sum(weight)"),
    )
    return {
        mixtures[index]: (mean, _clip_mixture(updated))
        for index, mean, *updated in estimates.collect()
    }


def _with_posterior(users: DataFrame, mixtures: Sequence[BinomialMixture]) -> DataFrame:
    """Repeat each row per mixture (indexed by ``trial``), adding ``p_high`` and log ``likelihood``."""

    def log_joint_sql(share: str, rate: str) -> str:
        return f"ln({share}) + likes * ln({rate}) + (views - likes) * log1p(-{rate})"

    candidates = F.from_json(F.lit(json.dumps(mixtures)), "array<array<double>>")
    return users.select(
        "*", F.posexplode(candidates).alias("trial", "mixture")
    ).selectExpr(
        "*",
        *(
            f"mixture[{index}] AS {name}"
            for index, name in enumerate(BinomialMixture._fields)
        ),
        f"{log_joint_sql('1 - high_share', 'low_rate')} AS low",
        f"{log_joint_sql('high_share', 'high_rate')} AS high",
        "1 / (1 + exp(low - high)) AS p_high",
        "greatest(low, high) + log1p(exp(-abs(low - high))) AS likelihood",
    )


def _clip_mixture(values: Iterable[float]) -> BinomialMixture:
    return BinomialMixture(
        *(
            min(max(float(value), _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON)
            for value in values
        )
    )
