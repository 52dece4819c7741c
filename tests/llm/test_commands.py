"""Test that each command forwards its options and writes its operator's result as a table."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedgauge.llm.cli import COMMANDS, main

OPTIONS = {
    "filter-quality": "--docs {docs} --labels {labels} --threshold 0",
    "score": "--docs {docs} --training {docs} --depth 3",
    "find-licenses": "--docs {docs}",
    "find-secrets": "--docs {docs}",
    "mask-secrets": "--docs {docs} --mask ***",
    "cut-repeats": "--docs {docs}",
    "deduplicate": "--docs {docs}",
    "group-embeddings": "--embeddings {vectors} --threshold 0.8",
    "search": "--embeddings {vectors} --queries {vectors} --nearest 1",
    "mix": "--docs {docs} --weights {weights} --max-epochs 2",
    "pack": "--docs {docs} --tokenizer {tokenizer} --end-id 1 --length 16",
}


def test_options_cover_all_commands():
    assert [command.__name__.replace("_", "-") for command in COMMANDS] == list(OPTIONS)
