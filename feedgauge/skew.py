"""Skew-resistant joins and aggregations for data with hot keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import join_null_safe, create_literal_df, union_by_name
from feedgauge.runtime import SHUFFLE_SETTING, broadcast_if_small

# With fewer salts than this, a key's salted groups would often collide in one partition.
_MIN_SALTS = 64

# Grouping this many distinct log rows uses a few hundred megabytes per task.
_ROWS_PER_TASK = 500_000
# Rows are counted in this many hash buckets; an oversized bucket indicates a hot key.
_NUM_BUCKETS = 1024


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``key``, salted by ``salt_by`` to distribute each key across all tasks.

    A ``lookup_df`` row is replicated only for the salts its key uses, so rare keys stay cheap.
    ``df`` is scanned twice and should be cheap to read.
    """
    salted_df = _add_salt(df, salt_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_summaries(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Null-safe join ``df`` to the summaries of a few large groups, such as experiment arms.

    Every summary is replicated for every salt, so ``df`` is scanned once and no count is needed.
    """
    replicated_df = summaries_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {_get_num_salts(df) - 1}))")
    )
    return join_null_safe(_add_salt(df, salt_by), replicated_df, [*keys, "_salt"]).drop(
        "_salt"
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, aggregations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add aggregates per non-null ``key`` to each row, without shuffling a whole key to one task.

    ``aggregations`` maps each new column to ``sum``, ``min`` or ``max`` and an SQL expression.
    """
    salted_df = _add_salt(df, salt_by)
    partials_df = salted_df.groupBy(key, "_salt").agg(
        *(
            F.expr(f"{agg_func}({sql}) AS {name}")
            for name, (agg_func, sql) in aggregations.items()
        )
    )
    totals_df = partials_df.withColumns(
        {
            name: F.expr(f"{agg_func}({name}) OVER (PARTITION BY {key})")
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df, [key, "_salt"]).drop("_salt")


@dataclass(frozen=True)
class RowCounts:
    """Row counts per value of the range-partitioning column ``section`` and per key hash bucket."""

    section: Column
    sections: Counter[int]
    buckets: Counter[int]

    def __add__(self, other: RowCounts) -> RowCounts:
        return RowCounts(
            self.section, self.sections + other.sections, self.buckets + other.buckets
        )


def compute_row_counts(
    df: DataFrame, count_by: Sequence[str], section: Column
) -> RowCounts:
    """Compute, in one pass, the row counts that ``merge_duplicates`` needs for range partitioning.

    ``section`` is a low-cardinality integer column derived from the keys, such as a time slot.
    """
    bucketed_df = df.select(
        section.alias("section"), _hash_bucket(count_by).alias("bucket")
    )
    counts = (
        bucketed_df.groupingSets([["section"], ["bucket"]], "section", "bucket")
        .count()
        .collect()
    )
    section_counts = Counter(
        {value: count for value, bucket, count in counts if bucket is None}
    )
    bucket_counts = Counter(
        {bucket: count for _, bucket, count in counts if bucket is not None}
    )
    return RowCounts(section, section_counts, bucket_counts)


def merge_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    count_by: Sequence[str],
    in_ranges: RowCounts | None = None,
) -> DataFrame:
    """Deduplicate on mostly distinct ``keys``, keeping task size bounded as the input grows.

    ``aggregations`` maps the other columns to ``sum``, ``min`` or ``max``. Map-side aggregation
    would hold each input split in memory and barely reduce it, so the rows are shuffled first.
    Only hot keys are pre-aggregated. They are detected by an eager count on ``count_by``, a subset
    of the keys. If ``in_ranges`` is given, as returned by ``compute_row_counts``, its counts are
    reused and the rows are range-partitioned by section.
    """

    def aggregate_by_keys(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregations.items()
        )
        return input_df.groupBy(*keys, *extra_keys).agg(*agg_exprs).drop(*extra_keys)

    df = df.select(*keys, *aggregations)
    bucket = _hash_bucket(count_by)
    counts = (
        in_ranges.buckets if in_ranges else dict(df.groupBy(bucket).count().collect())
    )
    total = sum(counts.values())
    if hot_buckets := [
        bucket_id
        for bucket_id, count in counts.items()
        if count > total / _NUM_BUCKETS + _ROWS_PER_TASK
    ]:
        df = union_by_name(
            [
                df.filter(~bucket.isin(hot_buckets)),
                aggregate_by_keys(df.filter(bucket.isin(hot_buckets))),
            ]
        )
    tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total // _ROWS_PER_TASK)
    )
    if in_ranges:
        return aggregate_by_keys(
            _assign_range_partitions(df, keys, in_ranges, tasks), "_task"
        )
    return aggregate_by_keys(df.repartition(tasks, *keys))


def _hash_bucket(count_by: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*count_by), F.lit(_NUM_BUCKETS))


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], counts: RowCounts, tasks: int
) -> DataFrame:
    """Range-partition the rows evenly by section, adding the partition id as ``_task``.

    ``repartitionByRange`` would need an extra scan to sample the rows. Within a section, rows are
    positioned by key hash, so duplicates are co-located and a large section spans several tasks.
    """
    sections = sorted(counts.sections)
    sizes = [counts.sections[section] for section in sections]
    schema = dict.fromkeys(("_section", "_size", "_end"), "bigint")
    bounds_df = create_literal_df(
        df.sparkSession, zip(sections, sizes, accumulate(sizes)), schema
    )
    joined_df = df.withColumn("_section", counts.section).join(
        broadcast_if_small(bounds_df, len(sections)), "_section", "left"
    )
    position = F.col("_end") - F.col("_size") + F.pmod(F.xxhash64(*keys), "_size")
    partition_id = F.floor(position / sum(sizes) * tasks).cast("int").alias("_task")
    return joined_df.select(*df.columns, partition_id).repartitionById(tasks, "_task")


def _get_num_salts(df: DataFrame) -> int:
    return max(_MIN_SALTS, int(df.sparkSession.conf.get(SHUFFLE_SETTING)))


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_get_num_salts(df)))
    )
