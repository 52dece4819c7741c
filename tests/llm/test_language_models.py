import math
import zlib
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.text_models import NumberIndex, score_texts
from feedgauge.llm.unigrams import train_unigrams


def iter_bit_contexts(text, depth):
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = format(data[byte_index], "08b")
        for bit_index in range(8):
            yield bits[:bit_index], (
                data[byte_index - depth : byte_index][::-1],
                int(bits[bit_index]),
            )


def weighted(events):
    """Compute the reference context tree weighting (CTW) probability of (context, bit) events."""
    kt_probability = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_probability *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_probability + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_probability
    )


def test_heavily_duplicated_row_does_not_inflate_block_size(spark):
    docs_df = spark.range(20_009).selectExpr(
        "if(id < 8, id, NULL) AS doc_id", "'a b' AS text"
    )
    unigrams, _ = train_unigrams(docs_df.limit(0))
    tokenize = unigrams.keys_of

    def tokenize_with_row_limit(texts):
        if len(texts) > 9:
            raise MemoryError(f"A block holds {len(texts)} rows")
        return tokenize(texts)

    scored_df = score_texts(
        docs_df, [replace(unigrams, keys_of=tokenize_with_row_limit)]
    )
    token_counts = dict(scored_df.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {None: 3 * 20_001} | dict.fromkeys(range(8), 3)


@pytest.mark.parametrize("count", [1, 300_000])
def test_number_index_finds_keys_with_and_without_hash_collisions(count):
    rng = np.random.default_rng(count)
    keys = rng.permutation(np.unique(rng.integers(-(2**62), 2**62, count)))
    expected_positions = rng.integers(len(keys), size=50_000)
    assert (
        NumberIndex(keys).positions(keys[expected_positions]) == expected_positions
    ).all()
