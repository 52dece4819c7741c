"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last return the same columns as their input.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.quality import filter_by_quality_score
from feedgauge.llm.queries import (
    read,
    standard_mix,
    standard_packing,
    standard_quality_model,
)
from feedgauge.llm.secret_scan import redact_secrets
from feedgauge.llm.simhash import drop_near_duplicates
from feedgauge.runtime import make_scratch_path
from feedgauge.session import build_session
from feedgauge.sources.files import Folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality_score(
        docs, standard_quality_model(docs, read(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the text without dropping any documents."""
    return _refresh_n_chars(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row per sampled copy of a document."""
    return _refresh_n_chars(standard_mix(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the chunks with their token ids."""
    return standard_packing(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under its name in ``output``, which defaults to a new shared
    scratch path. Stages write to a staging directory that is renamed on success, so rerunning
    with the same ``output`` resumes an interrupted run after the last completed stage.
    """
    folder = Folder(spark, output or make_scratch_path(spark, "corpus"))
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        if not folder.exists(name):
            staging_dir = f"_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{staging_dir}")
            folder.move(staging_dir, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, since ``text`` may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
