"""CLI for the corpus operators. Each command reads Parquet input and writes a new Parquet table."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedgauge.llm import neighbours
from feedgauge.llm.context_tree import bits_per_byte, train_context_tree
from feedgauge.llm.embedding_dedup import embedding_groups
from feedgauge.llm.license_scan import scan_licenses
from feedgauge.llm.mixing import plan_mix
from feedgauge.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from feedgauge.llm.quality import filter_by_quality_score, train_quality_model
from feedgauge.llm.secret_scan import redact_secrets, scan_secrets
from feedgauge.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from feedgauge.llm.substring_dedup import remove_repeated_spans
from feedgauge.llm.text_models import score_texts
from feedgauge.session import build_session


def filter_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Filter documents with a quality classifier trained on labels (doc_id, quality)."""
    return filter_by_quality_score(docs, train_quality_model(docs, labels), threshold)


def score(docs: DataFrame, training: DataFrame, depth: int = 4) -> DataFrame:
    """Score each document in bits per byte, using a context tree fit on the training documents."""
    scored_df = score_texts(docs, [train_context_tree(training, depth)])
    return scored_df.withColumn("bits_per_byte", bits_per_byte())


def find_licenses(docs: DataFrame, min_coverage: float = 0.6) -> DataFrame:
    """List each license notice with its document, span and coverage."""
    scanned_df = scan_licenses(docs, min_coverage=min_coverage)
    return scanned_df.selectExpr("doc_id", "inline(license_matches)")


def find_secrets(docs: DataFrame) -> DataFrame:
    """List each secret's document, span and kind, but not the secret itself."""
    return scan_secrets(docs).selectExpr("doc_id", "inline(secrets)")


def mask_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each secret with a mask, keeping all documents."""
    return redact_secrets(docs, mask=mask)


def cut_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove long word sequences that occur more than once."""
    return remove_repeated_spans(docs, min_words)


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words, max_distance)


def group_embeddings(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Group vectors whose cosine similarity is at least the threshold."""
    return embedding_groups(embeddings, threshold)


def search(embeddings: DataFrame, queries: DataFrame, nearest: int = 10) -> DataFrame:
    """Find the nearest neighbours of each query vector."""
    return neighbours.search(neighbours.build_index(embeddings), queries, nearest)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample text blocks into shards according to the mixture weights (source, weight)."""
    return plan_mix(docs, weights, share, max_epochs, seed=seed).blocks()


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    pad_id: int = 0,
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Encode the documents with a tokenizer file, and pack them into training sequences."""
    return assemble_sequences(
        pack_documents(docs, tokenizer, end_id, length), pad_id, length
    )


# Each command's parameters become CLI options. DataFrame parameters are passed as Parquet paths.
COMMANDS = (
    filter_quality,
    score,
    find_licenses,
    find_secrets,
    mask_secrets,
    cut_repeats,
    deduplicate,
    group_embeddings,
    search,
    mix,
    pack,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fails if the ``--output`` path already exists."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    spark = build_session(f"corpus-{command.__name__}")
    for name, param_type in inspect.get_annotations(command, eval_str=True).items():
        if param_type is DataFrame and name in options:
            options[name] = spark.read.parquet(options[name])
    command(**options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m feedgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command, eval_str=True).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            param_type = parameter.annotation
            if param_type is DataFrame:
                subparser.add_argument(
                    flag, required=True, metavar="PATH", help="a Parquet table"
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, type=param_type)
            else:
                default = parameter.default
                subparser.add_argument(
                    flag, type=param_type, default=default, help=f"default: {default}"
                )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="the new table"
        )
    return parser
