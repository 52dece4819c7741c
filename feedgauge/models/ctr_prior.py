"""The beta prior of a beta-binomial model, describing how true CTR varies across an arm's users."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Filter for units whose counts are valid under a binomial model.
IS_BINOMIAL = "views > 0 AND likes <= views"

# Search bounds for alpha and beta.
LOWEST, HIGHEST = 0.01, 10_000.0

_COUNTS = ("likes", "misses", "views")


def fit_ctr_prior(units: DataFrame) -> DataFrame:
    """Return the maximum-likelihood ``alpha`` and ``beta`` and their mean log-likelihood per arm.

    The likelihood depends only on the histograms of per-user likes, views without a like, and
    views. Spark aggregates each arm to these histograms, and a single task maximizes over them.
    The histograms stay small: R log rows allow at most sqrt(2R) distinct counts.
    """
    tallies = (
        units.filter(IS_BINOMIAL)
        .withColumn("misses", F.expr("views - likes"))
        .unpivot("exp_group", list(_COUNTS), "kind", "amount")
        .groupBy("exp_group", "amount")
        .agg(*(F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in _COUNTS))
    )
    return tallies.groupBy("exp_group").applyInArrow(
        _fit_arm,
        "exp_group int, n bigint, alpha double, beta double, mean_log_likelihood double",
    )


def _fit_arm(tallies: pa.Table) -> pa.Table:
    amounts = tallies["amount"].to_numpy().astype(float)
    user_counts = np.stack([tallies[kind].to_numpy() for kind in _COUNTS])
    n = int(user_counts[0].sum())

    def log_likelihood(alpha: float, concentration: float) -> float:
        shifts = np.array([[alpha], [concentration - alpha], [concentration]])
        log_gammas = _log_gamma(np.append(amounts, 0) + shifts)
        likes, misses, views = (
            (log_gammas[:, :-1] - log_gammas[:, -1:]) * user_counts
        ).sum(axis=1)
        return (likes + misses - views) / n

    def optimize_alpha(concentration: float) -> float:
        # For a fixed concentration (alpha + beta), the log-likelihood is concave in alpha.
        low = max(LOWEST, concentration - HIGHEST)
        high = min(HIGHEST, concentration - LOWEST)
        return _golden_section_search(
            lambda alpha: log_likelihood(alpha, concentration), low, high
        )

    def profile_likelihood(concentration: float) -> float:
        return log_likelihood(optimize_alpha(concentration), concentration)

    grid = np.geomspace(2 * LOWEST, 2 * HIGHEST, 15)
    best = int(np.argmax([profile_likelihood(concentration) for concentration in grid]))
    concentration = _golden_section_search(
        profile_likelihood, grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    )
    alpha = optimize_alpha(concentration)
    alpha, beta = np.clip([alpha, concentration - alpha], LOWEST, HIGHEST)
    return pa.table(
        {
            "exp_group": tallies["exp_group"][:1],
            "n": [n],
            "alpha": [alpha],
            "beta": [beta],
            "mean_log_likelihood": [log_likelihood(alpha, alpha + beta)],
        }
    )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function by golden-section search on a log scale."""
    inv_phi = (math.sqrt(5) - 1) / 2
    near, far = math.log(low), math.log(high)
    best = far + inv_phi * (near - far)
    best_value = objective(math.exp(best))
    while abs(far - near) > 1e-6:
        probe = near + inv_phi * (far - near)
        if (value := objective(math.exp(probe))) > best_value:
            near, best, best_value = best, probe, value
        else:
            near, far = probe, near
    return math.exp(best)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma, which NumPy lacks, by Stirling's series at x + 8 (accurate to 11 digits)."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    rising_factorial = math.prod(x + i for i in range(8))
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )
