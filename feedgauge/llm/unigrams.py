"""A word unigram model with add-one smoothing: the baseline for stronger language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.text_models import TextModel, count_keys
from feedgauge.runtime import materialize_as_parquet

# Words never contain a space, so it is safe to use as the end-of-text token.
_END_TOKEN = " "


def train_unigrams(docs: DataFrame) -> tuple[TextModel, int]:
    """Train a model for ``score_texts`` on exact token counts; return it and the total count N.

    Tokens are the ASCII-lowercased words plus one end token per text; a null text has only the
    end token. Scoring returns ``n_tokens``, ``n_known`` and ``base_score``, the sum of
    log10((count + 1) / (N + V + 1)) for vocabulary size V. The score is 0 with no training rows.
    """
    counts = materialize_as_parquet(count_keys(docs, _tokenize, "string"))
    total_tokens, vocab_size = counts.agg(
        F.expr("coalesce(sum(count), 0)"), F.count("*")
    ).first()

    def score_tokens(tokens: DataFrame) -> DataFrame:
        return tokens.join(counts, "key", "left").selectExpr(
            *tokens.columns,
            "1L AS n_tokens",
            "bigint(count IS NOT NULL) AS n_known",
            f"log10((coalesce(count, 0) + 1) / {total_tokens + vocab_size + 1}) AS base_score",
        )

    value_types = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double"}
    return TextModel(_tokenize, "string", value_types, score_tokens), total_tokens


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    splits = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(splits.flatten(), "")
    words = splits.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(splits).filter(is_word)
    end_tokens = pa.repeat(pa.scalar(_END_TOKEN, words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.concatenate(
        [text_indices, np.arange(len(texts))]
    )
