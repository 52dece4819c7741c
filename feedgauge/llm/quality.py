"""A quality classifier using a small calibrated network on pooled random-indexing word vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.network import Network, train_network
from feedgauge.llm.texts import make_text_udf, text_bytes
from feedgauge.llm.word_vectors import POOLED_DIMS, embed_text, train_word_vectors
from feedgauge.runtime import broadcast_if_small, materialize_as_parquet


class QualityModel(NamedTuple):
    """A trained classifier with a fixed size of about 8 MB."""

    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all of ``docs`` and a classifier on ``labels (doc_id, quality)``.

    The network is trained on at most ``max_examples`` labelled documents, sampled by id hash.
    Features come from the text only. Null, conflicting and unmatched labels are ignored, and
    duplicate labels count once. If either class is missing after filtering, the model predicts
    a constant score, which is 0.5 when there are no labels.
    """
    word_vectors = train_word_vectors(docs, seed)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(word_vectors)
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sort_key)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )
    features = make_text_udf(
        lambda text: embed_text(vectors_bc.value, text), "array<float>"
    )(text_bytes())
    examples = materialize_as_parquet(
        texts.select("doc_id", "label", features.alias("features"))
    )
    sample = examples.orderBy(sort_key, "features").limit(max_examples).toArrow()
    inputs = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_DIMS)
    )
    return QualityModel(
        word_vectors, train_network(inputs, sample["label"].to_numpy(), seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that each document is high quality.

    Texts are not truncated. Null texts and texts with no words all get the same score. Rows are
    scored independently, so duplicates and null ids are preserved.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring at least ``threshold``, with their columns unchanged."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    vectors_bc = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    def score_batch(texts):
        inputs = np.stack(
            [embed_text(vectors_bc.value, text.as_py()) for text in texts]
        )
        return pa.array(network.probabilities(inputs))

    return F.arrow_udf(score_batch, "double")(text_bytes())
