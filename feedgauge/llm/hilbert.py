"""Hilbert curve indexing (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits_per_dim: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates.

    Consecutive indexes map to adjacent cells. The number of dimensions times ``bits_per_dim`` must
    not exceed 63.
    """
    axes = coords.T.astype(np.int64)
    for level in range(bits_per_dim - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            swap_mask = np.where(level_bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(level_bit, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits_per_dim - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
