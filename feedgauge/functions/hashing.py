"""Deterministic, hash-based random draws.

Each draw is derived from a hash of its key, so it is stable across partitioning and task retries,
which ``rand`` does not guarantee.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ARMS = 2**31 - 1

# Weights above 20 have a probability under 2^-64, below the resolution of a 64-bit hash.
*_SHARES, _WHOLE = accumulate(
    Fraction(1, math.factorial(weight)) for weight in range(21)
)
# Poisson(1) CDF scaled to the int64 range. A hash's weight is the number of bounds <= the hash.
_WEIGHT_BOUNDS = [int(partial_sum / _WHOLE * 2**64) - 2**63 for partial_sum in _SHARES]
# Only about 0.4% of weights are at or above this threshold.
_RARE_WEIGHT = 5

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def hashed_arm(user_id_col: str, salt: str | Column, num_arms: int) -> Column:
    """Return the MD5 digest of ``<user_id>-<salt>`` as a 128-bit integer modulo ``num_arms``."""
    if not 1 <= num_arms <= _MAX_ARMS:
        raise ValueError(f"arms must be between 1 and {_MAX_ARMS}, not {num_arms}")
    digest = F.md5(F.concat(F.col(user_id_col).cast("string"), F.lit("-"), F.lit(salt)))
    # Apply Horner's rule over four 32-bit words to avoid overflowing a signed 64-bit integer.
    remainder = F.lit(0).cast("bigint")
    for start in range(1, 33, 8):
        word = F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
        remainder = (remainder * 2**32 + word) % num_arms
    return remainder.cast("int")


def poisson_weight(hash_col: str) -> Column:
    """Map a uniform 64-bit integer column to a Poisson(1) draw by inverse transform sampling."""
    when_clauses = " ".join(
        f"WHEN {hash_col} < {bound}L THEN {weight}"
        for weight, bound in enumerate(_WEIGHT_BOUNDS)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(_WEIGHT_BOUNDS)} END")


def poisson_weights(key_hashes: np.ndarray, num_draws: int) -> np.ndarray:
    """Return a row of ``num_draws`` Poisson(1) draws per ``xxhash64(key)`` in ``key_hashes``.

    Draw ``n`` equals the ``poisson_weight`` of ``xxhash64(key, n)``, so it is reproducible in SQL.
    """
    draw_hashes = _xxhash64_range(key_hashes, num_draws)
    weights = np.zeros(draw_hashes.shape, np.int8)
    for bound in _WEIGHT_BOUNDS[:_RARE_WEIGHT]:
        weights += (draw_hashes >= bound).view(np.int8)
    tail_indices = np.flatnonzero(weights == _RARE_WEIGHT)
    weights.put(
        tail_indices,
        np.searchsorted(_WEIGHT_BOUNDS, draw_hashes.take(tail_indices), side="right"),
    )
    return weights


def _xxhash64_range(seeds: np.ndarray, count: int) -> np.ndarray:
    """Compute the signed XXH64 hash of every 32-bit integer in ``range(count)`` for each seed."""

    def rotate_left_23(words: np.ndarray) -> np.ndarray:
        return words << 23 | words >> 41

    prime1, prime2, prime3, _, prime5 = _XXH64_PRIMES
    inputs = np.arange(count, dtype=np.uint64)
    hashes = rotate_left_23(seeds.view(np.uint64) + (prime5 + 4))[
        :, None
    ] ^ rotate_left_23(inputs * prime1)
    hashes *= prime2
    hashes += prime3
    for shift, multiplier in ((33, prime2), (29, prime3)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 32
    return hashes.view(np.int64)
