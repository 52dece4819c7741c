"""Detect license notices in text, in a single pass without a shuffle.

Winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003) of each text are looked up in an
inverted index of the templates. Where enough hits fall within one diagonal band, the template is
aligned with the text word by word in that band. Case, whitespace and punctuation are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from feedgauge.llm.license_templates import TEMPLATES, Template
from feedgauge.llm.texts import (
    encode_byte_ngrams,
    make_text_udf,
    splitmix64,
    text_bytes,
    sliding_argmin,
)

_WORD = re.compile(r"[^\W_]+")
# Any 12-byte substring common to a text and a template guarantees a shared fingerprint.
_GRAM_BYTES = 8
_WINNOW_GRAMS = 5
_FILTER_SLOTS = 1 << 18
_MATCH_GAIN, _EDIT_COST = 2, 1

_MATCHES_SCHEMA = (
    "array<struct<license: string, start: int, end: int, coverage: double>>"
)

# A fingerprint hit: (text word index, diagonal), where diagonal = text index - template index.
_Seed = tuple[int, int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
    band: int = 16,
) -> DataFrame:
    """Add a ``license_matches`` column, replacing any existing column of that name.

    Each match has a ``license``, ``start`` and ``end`` offsets in code points, and ``coverage``,
    the fraction of template words matched in order. An alignment may drift up to ``band`` words
    from the template. Matches are sorted by position. Overlaps are resolved by highest alignment
    score, then highest coverage, then template order. Null or empty texts have no matches. Rows are
    processed independently, so duplicates and null ids pass through.
    """
    scan = partial(
        _scan_text, _TemplateIndex(templates, min_coverage), min_coverage, band
    )
    return docs.withColumn(
        "license_matches", make_text_udf(scan, _MATCHES_SCHEMA)(text_bytes())
    )


class Alignment(NamedTuple):
    """A local alignment's score, matched word count and word span in the text."""

    score: int
    matched: int
    start: int
    end: int


def align(
    template: Sequence[str],
    words: Sequence[str],
    diagonal: int,
    band: int,
    min_start: int = 0,
) -> Alignment:
    """Return the best banded Smith-Waterman alignment of ``template`` with ``words[min_start:]``.

    Template word i can only align with words within ``band`` of i + ``diagonal``. Ties go to the
    earliest alignment.
    """
    best = Alignment(0, 0, min_start, min_start)
    prev_row = {}
    for i, template_word in enumerate(template):
        row = {}
        for j in range(
            max(min_start, i + diagonal - band),
            min(len(words), i + diagonal + band + 1),
        ):
            empty_cell = (0, 0, j)
            if words[j] == template_word:
                score, matched, start = prev_row.get(j - 1, empty_cell)
                row[j] = (score + _MATCH_GAIN, matched + 1, start)
                if row[j][0] > best.score:
                    best = Alignment(*row[j], j + 1)
            score, matched, start = max(
                prev_row.get(j - 1, empty_cell),
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            )
            if score - _EDIT_COST > row.get(j, empty_cell)[0]:
                row[j] = (score - _EDIT_COST, matched, start)
        prev_row = row
    return best


class _TemplateIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.licenses = [template.license for template in templates]
        self.words = [
            _casefold_words(_WORD.findall(template.text)) for template in templates
        ]
        self.keys = [
            _to_padded_phrase(_casefold_words(_WORD.findall(template.key)))
            for template in templates
        ]
        self.hits_needed = []
        self._postings: dict[int, dict[int, list[int]]] = {}
        self._may_hold = np.zeros(_FILTER_SLOTS, bool)
        for template_id, words in enumerate(self.words):
            hashes, offsets = _compute_fingerprints(words)
            if not len(hashes):
                raise ValueError(
                    f"Too short to fingerprint: {templates[template_id].text!r}"
                )
            for fingerprint, template_pos in zip(
                hashes.tolist(), _offsets_to_word_indexes(words, offsets), strict=True
            ):
                self._postings.setdefault(fingerprint, {}).setdefault(
                    template_id, []
                ).append(template_pos)
            self._may_hold[hashes & (_FILTER_SLOTS - 1)] = True
            # An edit changes fingerprints on both sides, so the hit rate is below word coverage.
            self.hits_needed.append(len(set(hashes.tolist())) * min_coverage / 2)

    def candidates(self, words: list[str]) -> dict[int, list[_Seed]]:
        """Return seeds in text order for each template with enough fingerprints in ``words``."""
        hashes, offsets = _compute_fingerprints(words)
        passes_filter = self._may_hold[hashes & (_FILTER_SLOTS - 1)]
        hits = hashes[passes_filter].tolist()
        hit_counts = Counter(
            chain.from_iterable(
                self._postings.get(fingerprint, ()) for fingerprint in set(hits)
            )
        )
        seeds = defaultdict(list)
        if candidate_ids := {
            template_id
            for template_id in hit_counts
            if hit_counts[template_id] >= self.hits_needed[template_id]
        }:
            for fingerprint, text_pos in zip(
                hits,
                _offsets_to_word_indexes(words, offsets[passes_filter]),
                strict=True,
            ):
                for template_id in candidate_ids.intersection(
                    self._postings.get(fingerprint, ())
                ):
                    seeds[template_id] += [
                        (text_pos, text_pos - template_pos)
                        for template_pos in self._postings[fingerprint][template_id]
                    ]
        return seeds


def _compute_fingerprints(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the winnowed hashes of the concatenated words and their byte offsets."""
    hashes = splitmix64(
        encode_byte_ngrams("".join(words).casefold().encode(), _GRAM_BYTES)
    )
    minima = sliding_argmin(hashes, _WINNOW_GRAMS)
    offsets = minima[np.diff(minima, prepend=-1) > 0]
    return hashes[offsets], offsets


def _offsets_to_word_indexes(words: Sequence[str], offsets: np.ndarray) -> list[int]:
    word_ends = np.cumsum([len(word.casefold().encode()) for word in words])
    return np.searchsorted(word_ends, offsets, "right").tolist()


def _casefold_words(words: Sequence[str]) -> list[str]:
    return [word.casefold() for word in words]


def _to_padded_phrase(words: Sequence[str]) -> str:
    return " ".join(["", *words, ""])


def _scan_text(
    index: _TemplateIndex, min_coverage: float, band: int, data: bytes
) -> list[tuple]:
    text = data.decode(errors="replace")
    words = _WORD.findall(text)
    if not (candidates := index.candidates(words)):
        return []
    words = _casefold_words(words)
    candidate_matches = []
    for template_id, seeds in candidates.items():
        template = index.words[template_id]
        for match in _alignments(
            template, words, seeds, index.hits_needed[template_id], band
        ):
            coverage = match.matched / len(template)
            has_key = index.keys[template_id] in _to_padded_phrase(
                words[match.start : match.end]
            )
            if has_key and coverage >= min_coverage:
                candidate_matches.append((match, coverage, template_id))

    word_spans = [word.span() for word in _WORD.finditer(text)]
    is_covered = np.zeros(len(words), bool)
    matches = []
    for match, coverage, template_id in sorted(
        candidate_matches, key=lambda x: (-x[0].score, -x[1], x[2])
    ):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            span = (word_spans[match.start][0], word_spans[match.end - 1][1])
            matches.append((index.licenses[template_id], *span, coverage))
    return sorted(matches, key=lambda match: match[1])


def _alignments(
    template: list[str],
    words: list[str],
    seeds: list[_Seed],
    min_hits: float,
    band: int,
) -> Iterator[Alignment]:
    """Scan the seeds in order, yielding an alignment wherever at least ``min_hits`` share a band."""
    band = min(band, len(template) // 2)
    positions, diagonals = np.array(seeds).T
    window_ends = np.searchsorted(positions, positions + len(template) + band)
    prev_end = 0
    for seed_index, (position, diagonal) in enumerate(seeds):
        if position < prev_end:
            continue
        in_band = (
            np.abs(diagonals[seed_index : window_ends[seed_index]] - diagonal) <= band
        )
        if np.count_nonzero(in_band) >= min_hits:
            match = align(template, words, diagonal, band, prev_end)
            prev_end = match.end
            yield match
