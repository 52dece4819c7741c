"""Detect and redact credentials using only built-in Spark functions and no shuffle.

Known formats are detected by regex. Unknown formats are detected as strings from a single
character class that contain a high-entropy window and do not match the allow-list.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.texts import text_or_empty


@dataclass(frozen=True)
class SecretFormat:
    """Rule that flags ``pattern`` matches with at least ``min_length`` characters in ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Rule that flags ``alphabet`` runs where any ``window`` reaches ``min_entropy`` bits/char."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        """Regex for candidates: maximal ``alphabet`` runs of at least ``window`` characters."""
        escaped_chars = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.alphabet
        )
        return f"[{escaped_chars}]{{{self.window},}}"


FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{12,}"),
    SecretFormat("hex", "[0-9a-f]{32,}"),
)

# Order matters: a string is evaluated against the first class that contains all its characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# Patterns for high-entropy strings that are known false positives.
ALLOW_LIST = (
    # Numbers, words and paths: no uppercase letter after a lowercase one, no digits inside a word.
    r"^(?!.*(?:[a-z][A-Z]|[A-Za-z][0-9]++[A-Za-z]))",
    # Identifiers in camel case.
    r"^[a-z_]*+(?:[A-Z]{1,5}+[a-z]{2,}+|To|By|Of|In|Id|[_/-])++[0-9]*$",
    # UUIDs.
    r"(?i)(?:^|[/_-])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",
    # Integrity hashes of public files.
    r"^sha(?:1|256|384|512)-",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The allow-list never suppresses a match on a known format."""

    formats: Sequence[SecretFormat] = FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


STANDARD_RULES = SecretRules()


def scan_secrets(docs: DataFrame, rules: SecretRules = STANDARD_RULES) -> DataFrame:
    """Add a ``secrets`` column of detected secrets, replacing any existing column of that name.

    Each secret has ``start`` and ``end`` offsets in code points, a ``kind`` and, for character
    class matches, its peak ``entropy``. Secrets are sorted by start offset, then by rule order.
    Matches of the same kind are leftmost and non-overlapping. Null or empty text has no secrets.
    Rows are processed independently, so duplicate rows and null ids pass through.
    """
    return docs.withColumn("secrets", _detect_secrets(text_or_empty(), rules))


def redact_secrets(
    docs: DataFrame, rules: SecretRules = STANDARD_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, leaving everything else unchanged.

    Overlapping secrets share one mask. Texts without secrets, including nulls, are unchanged.
    """

    def apply_mask(starts: Column, max_ends: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        # A secret that starts inside an earlier one yields a null segment, so it adds no mask.
        segments = F.transform(
            starts,
            lambda start, i: F.when(
                start >= max_ends[i], slice_text(max_ends[i], start)
            ),
        )
        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.array_join(F.concat(segments, F.array(suffix)), mask)

    def redact_text(secrets: Column) -> Column:
        max_ends = _prefix_scan(F.concat(F.array(F.lit(0)), secrets["end"]), F.greatest)
        masked_text = _let(
            [secrets["start"], max_ends, F.split("text", "")], apply_mask
        )
        return F.when(F.size(secrets) > 0, masked_text).otherwise(F.col("text"))

    return docs.withColumn(
        "text", _let([_detect_secrets(text_or_empty(), rules)], redact_text)
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy of any ``window`` consecutive characters, in bits/char.

    Uses a single sliding-window pass. Each step updates two character counts and the running sum
    of count * log2(count), from which the entropy is derived.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = F.lit([current - previous for previous, current in pairwise(terms)])

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        index = state["counts"][symbol] + min(delta, 0)
        counts = F.transform(
            state["counts"],
            lambda count, i: F.when(i == symbol, count + delta).otherwise(count),
        )
        return _window_state(
            counts, state["total"] + delta * term_deltas[index], state["lowest"]
        )

    def find_min_total(symbols: Column) -> Column:
        def advance_window(state: Column, position: Column) -> Column:
            def record_and_evict(current: Column) -> Column:
                min_total = F.least(current["lowest"], current["total"])
                with_min = _window_state(current["counts"], current["total"], min_total)
                after_eviction = update_count(
                    with_min, symbols[position - (window - 1)], -1
                )
                return F.when(position >= window - 1, after_eviction).otherwise(current)

            return _let([update_count(state, symbols[position], 1)], record_and_evict)

        zero_counts = F.array_repeat(F.lit(0), len(alphabet))
        initial = _window_state(zero_counts, F.lit(0.0), F.lit(terms[window]))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, advance_window
        )["lowest"]

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return F.round(math.log2(window) - _let([symbols], find_min_total) / window, 6)


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return F.struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
    )


def _detect_secrets(text: Column, rules: SecretRules) -> Column:
    findings = [
        _detect_by_format(text, rule, order) for order, rule in enumerate(rules.formats)
    ]
    allow_list = list(rules.allow_list)
    for rule in rules.classes:
        findings.append(_detect_by_entropy(text, rule, allow_list, len(findings)))
        allow_list.append(f"^{rule.pattern}$")
    return F.transform(
        F.sort_array(F.concat(*findings)), lambda secret: secret.dropFields("order")
    )


def _detect_by_format(text: Column, rule: SecretFormat, order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(group) >= rule.min_length

    matches = F.filter(_find_regex_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        matches,
        lambda match: _build_secret_struct(match, order, rule.kind, F.lit(None)),
    )


def _detect_by_entropy(
    text: Column, rule: CharacterClass, allow_list: Sequence[str], order: int
) -> Column:
    def score_match(match: Column) -> Column:
        entropy = peak_entropy(match["value"], rule.alphabet, rule.window)
        return _build_secret_struct(match, order, rule.kind, entropy)

    candidates = _find_regex_matches(text, rule.pattern)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    return F.filter(
        F.transform(candidates, score_match), lambda s: s["entropy"] >= rule.min_entropy
    )


def _build_secret_struct(
    match: Column, order: int, kind: str, entropy: Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        (match["start"] + F.length(match["value"])).alias("end"),
        F.lit(order).alias("order"),
        F.lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``start``, the total length of prior matches and gaps."""

    def add_offsets(values: Column) -> Column:
        def compute_end_offsets(gaps: Column) -> Column:
            lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return _prefix_scan(lengths, operator.add)

        def build_match(value: Column, end: Column) -> Column:
            return F.struct(
                value.alias("value"), (end - F.length(value)).alias("start")
            )

        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return F.zip_with(values, _let([gaps], compute_end_offsets), build_match)

    return _let([F.regexp_extract_all(text, F.lit(pattern), 0)], add_offsets)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sum or maximum in log2(n) passes; appending would take n."""

    def combine_at_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        strides = F.expr(f"array{tuple(2**power for power in range(31))}")
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(array)),
            array,
            combine_at_stride,
        )

    return _let([values], scan)


def _let(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value once even if it is used inside a lambda."""
    if not values:
        return body()
    first, *rest = values
    return F.transform(
        F.array(first), lambda x: _let(rest, lambda *args: body(x, *args))
    )[0]
