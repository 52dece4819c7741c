import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgauge.llm import queries
from feedgauge.llm.license_scan import align

NOTICES = {
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "All-Rights-Reserved",
    "Released under the MIT License": "MIT",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}


@given(st.text("abc", max_size=9), st.text("abc", max_size=14))
def test_wide_band_matches_unbanded_alignment_score(template, words):
    scores = {}
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            match_score = scores.get((i - 1, j - 1), 0) + (
                2 if word == template_word else -1
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = max(0, match_score, gap_score)
    assert align(template, words, 0, 20).score == max(scores.values(), default=0)
