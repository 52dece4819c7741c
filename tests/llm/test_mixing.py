import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgauge.llm import queries
from feedgauge.llm.mixing import permute_indexes


def allocate_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(scale * weights.pop(source), 3 * sizes[source])
    return targets


@given(st.integers(1, 3000), st.integers(0, 2**64 - 1))
def test_indexes_are_permuted(size, key):
    permuted = permute_indexes(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 500 or abs(np.corrcoef(permuted, np.arange(size))[0, 1]) < 0.3
