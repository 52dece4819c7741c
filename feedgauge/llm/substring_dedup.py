"""Exact substring deduplication: remove long word sequences that repeat within a corpus.

1. A prefilter finds candidate passages. Identical windows share the same anchor (their minimizer,
   the n-gram with the smallest hash), so only windows with a repeated anchor can be duplicates.
2. The distinct passages are hash-partitioned into reference shards of bounded size, and a suffix
   automaton is built for each shard.
3. Passages are matched against the automata. Their matching statistics give the maximal spans.

The automata are broadcast if their measured size allows. Otherwise each stays in the task that
built it, and passages are routed to shards that share a window hash with them. In both cases
hashes only select candidates; a span is removed only if its words match exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.documents import doc_key, flatten_doc, join_annotations
from feedgauge.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from feedgauge.llm.texts import (
    Span,
    excerpts,
    merge_spans,
    make_text_udf,
    split_batch_by_bytes,
    text_bytes,
    hash_word_ngrams,
    sliding_argmin,
)
from feedgauge.runtime import repartition_across_cores, materialize_as_parquet
from feedgauge.skew import salted_join

# Maximum candidate windows per passage; longer runs are split into multiple passages.
_PASSAGE_WINDOWS = 1024
_MATCHES_SCHEMA = "digest binary, spans array<array<bigint>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 150_000,
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Remove repeated spans from ``text``, keeping every row.

    A word is removed if it is in a window of ``min_words`` words that also occurs elsewhere in the
    input, including in the same text. All occurrences are removed, and duplicate rows count as
    repeats. The remaining text keeps its whitespace, with a newline between segments. Texts
    without repeats, including null and empty ones, are unchanged. Null ids are supported.

    ``n_words``, ``n_removed`` and ``removed_spans`` (``start`` and ``end`` word offsets) refer to
    the original text and replace any existing columns of those names. Each shard holds about
    ``shard_words`` words. The automata are broadcast if they cover at most ``broadcast_words``
    words in total, at about 60 bytes per word.
    """
    occurrences = materialize_as_parquet(_find_candidate_passages(docs, min_words))
    passages = materialize_as_parquet(
        occurrences.groupBy("digest", "words", "text")
        .agg((F.count("*") == 1).alias("single"))
        .withColumn("passage", F.monotonically_increasing_id())
    )
    total_words = passages.agg(F.sum("words")).first()[0] or 0
    passages = passages.withColumn(
        "home", F.pmod(F.xxhash64("digest"), total_words // shard_words + 1)
    )
    match_fn = (
        _match_by_broadcast if total_words <= broadcast_words else _match_by_routing
    )
    matches = (
        match_fn(passages, min_words).groupBy("digest").agg(_collect_spans("spans"))
    )
    doc_matches = salted_join(occurrences.drop("text"), matches, "digest", "doc_key")
    doc_spans_sql = "transform(spans, span -> array(start + span[0], start + span[1]))"
    doc_spans = materialize_as_parquet(
        doc_matches.groupBy("doc_key", "text_key").agg(_collect_spans(doc_spans_sql))
    )

    remove_spans_udf = make_text_udf(
        _remove_spans,
        "text binary, n_words bigint, spans array<struct<start: bigint, end: bigint>>",
    )
    cleaned_docs = join_annotations(docs, doc_spans).withColumn(
        "cut", remove_spans_udf(F.expr("binary(doc.text)"), "spans")
    )
    output_exprs = {
        "text": "coalesce(string(cut.text), doc.text)",
        "n_words": "cut.n_words",
        "n_removed": "aggregate(cut.spans, 0L, (total, span) -> total + span.end - span.start)",
        "removed_spans": "cut.spans",
    }
    return flatten_doc(
        cleaned_docs, {name: F.expr(sql) for name, sql in output_exprs.items()}
    )


def _collect_spans(spans: str) -> Column:
    return F.expr(f"flatten(collect_set({spans})) AS spans")


def _find_candidate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return passages, by document and ``start``, that cover each repeated window exactly once."""
    anchor_runs = docs.select(doc_key(), text_bytes().alias("text")).mapInArrow(
        partial(_find_anchor_runs, min_words),
        "anchor bigint, doc_key bigint, first int, stop int",
    )
    window_spec = Window.partitionBy(
        F.coalesce("anchor", F.xxhash64("doc_key", "first"))
    )
    candidates = (
        anchor_runs.withColumn("known", F.isnull("anchor"))
        .withColumn("sightings", F.count("*").over(window_spec))
        .filter("known OR sightings > 1")
        .groupBy("doc_key")
        .agg(F.collect_set(F.array("first", "stop")).alias("windows"))
    )
    passages_udf = make_text_udf(
        partial(_extract_passages, min_words),
        "array<struct<start: bigint, words: bigint, text: binary>>",
    )
    return (
        join_annotations(
            docs.select("doc_id", "text"), materialize_as_parquet(candidates)
        )
        .filter("windows IS NOT NULL")
        .select(
            "doc_key",
            "text_key",
            F.inline(passages_udf(F.expr("binary(doc.text)"), "windows")),
        )
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _find_anchor_runs(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs ``[first, stop)`` of consecutive windows that share an anchor.

    Each anchor is emitted once per chunk, so a very common passage does not create a hot key.
    Runs whose anchor already repeats within the chunk are also emitted with a null anchor, and
    only once for duplicate rows.
    """
    ngram_size = (min_words + 1) // 2
    columns = ["anchor", "doc_key", "first", "stop"]
    for rows in (
        chunk for batch in batches for chunk in split_batch_by_bytes(batch, 16 << 20)
    ):
        runs = []
        for key, text in zip(rows["doc_key"].to_pylist(), rows["text"], strict=True):
            hashes = hash_word_ngrams(text.as_py().split(), ngram_size)
            anchor_idx = sliding_argmin(hashes, min_words - ngram_size + 1)
            boundaries = np.flatnonzero(
                np.diff(anchor_idx, prepend=-1, append=-1)
            ).astype(np.int32)
            starts, stops = boundaries[:-1], boundaries[1:]
            runs.append(
                (hashes[anchor_idx[starts]], np.full(len(starts), key), starts, stops)
            )
        anchors, keys, starts, stops = map(np.concatenate, zip(*runs, strict=True))
        _, first_idx, inverse_idx, counts = np.unique_all(anchors)
        yield pa.record_batch(
            [anchors[first_idx], keys[first_idx], starts[first_idx], stops[first_idx]],
            columns,
        )

        if (is_repeated := counts[inverse_idx] > 1).any():
            keys = keys[is_repeated]
            starts = starts[is_repeated]
            stops = stops[is_repeated]
            is_boundary = (keys[1:] != keys[:-1]) | (starts[1:] != stops[:-1])
            is_start = np.append(True, is_boundary)
            is_end = np.append(is_boundary, True)
            keys, starts, stops = np.unique(
                [keys[is_start], starts[is_start], stops[is_end]], axis=1
            )
            null_anchors = pa.nulls(len(keys), pa.int64())
            yield pa.record_batch(
                [null_anchors, keys, np.int32(starts), np.int32(stops)], columns
            )


def _extract_passages(
    min_words: int, text: bytes | None, windows: list[Span]
) -> list[tuple]:
    words, passages = (text or b"").split(), []
    for first, stop in merge_spans(windows):
        for start in range(first, stop, _PASSAGE_WINDOWS):
            passage_words = words[
                start : min(start + _PASSAGE_WINDOWS, stop) + min_words - 1
            ]
            if len(passage_words) >= min_words:
                passages.append((start, len(passage_words), b" ".join(passage_words)))
    return passages


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Broadcast all shard automata and match every passage against each one."""

    def serialize_automaton(shard):
        automaton = pickle.dumps(tuple(_build_shard_automaton(shard)))
        return pa.table({"shard": shard["home"][:1], "automaton": [automaton]})

    shards = repartition_across_cores(passages, "home").groupBy("home")
    automata = shards.applyInArrow(
        serialize_automaton, "shard bigint, automaton binary"
    ).collect()
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(dict(automata))

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, automaton in broadcast_automata.value.items():
                yield _find_matching_spans(
                    Automaton(*pickle.loads(automaton)), shard_id, batch, min_words
                )

    return repartition_across_cores(passages, "digest").mapInArrow(
        match_batches, _MATCHES_SCHEMA
    )


def _match_by_routing(passages: DataFrame, min_words: int) -> DataFrame:
    """Match each passage against the automata of its own shard and the shards it is routed to.

    A window that is unique in its own shard only needs one other shard that contains it. It is
    routed to the next such shard by id (or the previous one, if it is in the last), which avoids
    skew from sending every occurrence of a common window to the same shard.
    """

    def get_distinct_windows(shard):
        hashes = [
            hash_word_ngrams(text.split(), min_words)
            for text in shard["text"].to_pylist()
        ]
        row_idx = np.repeat(np.arange(len(hashes)), list(map(len, hashes)))
        windows, first_idx, _, counts = np.unique_all(np.concatenate(hashes))
        is_unique = (counts == 1) & shard["single"].to_numpy()[row_idx[first_idx]]
        passage_ids = pa.array(
            shard["passage"].to_numpy()[row_idx[first_idx]], mask=~is_unique
        )
        shard_ids = pa.repeat(shard["home"][0], len(windows))
        return pa.table(
            {"window": windows, "home": shard_ids, "passage": passage_ids}
        ).take(np.argsort(first_idx))

    def match_shard(shard, routed_passages):
        automaton = _build_shard_automaton(shard)
        shard_id = shard["home"][0].as_py()
        matches = (
            _find_matching_spans(automaton, shard_id, rows, min_words)
            for rows in (shard, routed_passages)
        )
        return pa.Table.from_batches(matches)

    window_spec = Window.partitionBy("window").orderBy("home")
    target_shard = F.coalesce(
        F.lead("home").over(window_spec), F.lag("home").over(window_spec)
    )
    routes = (
        passages.groupBy("home")
        .applyInArrow(
            get_distinct_windows, "window bigint, home bigint, passage bigint"
        )
        .select("passage", target_shard.alias("shard"))
        .dropna()
        .distinct()
    )
    # Alias the columns to avoid ambiguous references between the two sides of the cogroup.
    columns = (
        F.col(name).alias(name)
        for name in ("shard", "digest", "text", "single", "home")
    )
    routed_passages = passages.join(routes, "passage").select(*columns)
    cogrouped = passages.groupBy("home").cogroup(routed_passages.groupBy("shard"))
    return cogrouped.applyInArrow(match_shard, _MATCHES_SCHEMA)


def _build_shard_automaton(shard: pa.Table) -> Automaton:
    return build_automaton(text.split() for text in shard["text"].to_pylist())


def _find_matching_spans(
    automaton: Automaton,
    shard_id: int,
    passages: pa.Table | pa.RecordBatch,
    min_words: int,
) -> pa.RecordBatch:
    """Return each passage's maximal spans that occur in the shard, excluding self-matches."""
    digests, spans = [], []
    for passage in passages.to_pylist():
        require_repeat = passage["single"] and passage["home"] == shard_id
        lengths = np.array(
            matching_statistics(automaton, passage["text"].split(), require_repeat)
        )
        is_maximal = (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
        if len(ends := np.flatnonzero(is_maximal) + 1):
            digests.append(passage["digest"])
            spans.append(
                merge_spans(
                    np.column_stack([ends - lengths[is_maximal], ends]).tolist()
                )
            )
    schema = pa.schema({"digest": pa.binary(), "spans": pa.list_(pa.list_(pa.int64()))})
    return pa.record_batch([digests, spans], schema=schema)


def _remove_spans(text: bytes | None, spans: list[Span] | None) -> tuple:
    """Return the cleaned text (None if unchanged), original word count and merged spans."""
    word_count = len((text or b"").split())
    if not spans:
        return None, word_count, []
    removed_spans = merge_spans(spans)
    retained_spans = np.concatenate(
        [[0], np.ravel(removed_spans), [word_count]]
    ).reshape(-1, 2)
    return b"\n".join(excerpts(text, retained_spans)), word_count, removed_spans
