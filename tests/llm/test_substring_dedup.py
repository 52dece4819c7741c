import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgauge.llm import queries
from feedgauge.llm.suffix_automaton import build_automaton, matching_statistics


@given(
    st.lists(st.text("ab", max_size=12), max_size=4),
    st.text("abc", max_size=12),
    st.booleans(),
)
def test_matching_statistics(texts, query, repeated_only):
    def has_match(substring):
        return (
            sum(
                text.startswith(substring, i)
                for text in texts
                for i in range(len(text))
            )
            > repeated_only
        )

    expected = [
        max(
            (end - start for start in range(end) if has_match(query[start:end])),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert matching_statistics(build_automaton(texts), query, repeated_only) == expected
