"""Queries that run the corpus operators with production settings on a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.context_tree import bits_per_byte, train_context_tree
from feedgauge.llm.embedding_dedup import embedding_groups
from feedgauge.llm.license_scan import scan_licenses
from feedgauge.llm.mixing import Mix, cyclic_weights, plan_mix
from feedgauge.llm.neighbours import build_index, search
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.quality import QualityModel, score_quality, train_quality_model
from feedgauge.llm.secret_scan import FORMATS, scan_secrets
from feedgauge.llm.simhash import simhash_groups
from feedgauge.llm.substring_dedup import remove_repeated_spans
from feedgauge.llm.text_models import score_texts
from feedgauge.llm.texts import text_or_empty
from feedgauge.llm.unigrams import train_unigrams

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under context tree and word unigram models.

    Both models are trained on the same six of seven folds.
    """
    docs = read(spark, data_dir)
    held_out = _in_fold(2, of=7)
    unigrams, train_tokens = train_unigrams(docs.filter(~held_out))
    context_tree = train_context_tree(docs.filter(~held_out))
    return score_texts(docs, [unigrams, context_tree]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        bits_per_byte().alias("bits_per_byte"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, maximum coverage, and matches with their spans."""
    return scan_licenses(read(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(license_matches)) AS n_matches",
        "sort_array(array_distinct(license_matches.license)) AS licenses",
        "coalesce(array_max(license_matches.coverage), 0D) AS coverage",
        "license_matches AS matches",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return standard_packing(read(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs = read(spark, data_dir)
    model = standard_quality_model(docs, read(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 35+ words; return word counts and a hash of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_repeated_spans(
        read(spark, data_dir).select("doc_id", "text"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component at cosine similarity >= 0.9."""
    return embedding_groups(read(spark, data_dir, "embeddings"), threshold=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return standard_mix(read(spark, data_dir)).taken()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of known-format findings, plus all secret spans."""
    known_kinds = [rule.kind for rule in FORMATS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def standard_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the held-out third of the labels."""
    return train_quality_model(docs, labels.filter(~_label_is_held_out()))


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized mix with round-robin ``SOURCE_WEIGHTS`` and at most three epochs."""
    return plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), total_share=1.0, max_epochs=3
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces with their token ids and a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _label_is_held_out() -> Column:
    return _in_fold(1, of=3)
