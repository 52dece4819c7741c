"""Distributed prefix sums over ordered rows, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.runtime import materialize_as_parquet


def with_offsets(
    df: DataFrame, length_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the sum of ``length_col`` over preceding rows in the same ``by`` group.

    Rows are range-partitioned so that a large group spans many tasks, with only one total per
    partition exchanged between them. Range boundaries are sampled, so the partitioned data is
    materialized to keep them stable across task retries. Rows that tie on ``order_by`` get
    consecutive, non-overlapping spans.
    """
    partitioned = df.repartitionByRange(*by, *order_by)
    materialized = materialize_as_parquet(
        partitioned.withColumn("_range", F.spark_partition_id())
    )

    def sum_preceding(window_spec: WindowSpec) -> Column:
        preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(length_col).over(preceding), F.lit(0))

    totals = materialized.groupBy(*by, "_range").agg(
        F.sum(length_col).alias(length_col)
    )
    # Prepend a carry row to each range, holding the total of all preceding ranges.
    carry_rows = totals.withColumns(
        {
            length_col: sum_preceding(Window.partitionBy(*by).orderBy("_range")),
            "_carried": F.lit(True),
        }
    )
    window = Window.partitionBy(*by, "_range").orderBy(
        F.asc_nulls_last("_carried"), *order_by
    )
    offsets = union_by_name([materialized, carry_rows]).withColumn(
        "offset", sum_preceding(window)
    )
    return offsets.filter("_carried IS NULL").select(*df.columns, "offset")
