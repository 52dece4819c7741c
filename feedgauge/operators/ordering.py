"""Exact ranks, running totals and quantiles for groups too large for one task.

A window ordered over a whole group runs in a single task, and Spark's exact ``percentile`` holds
a group's values in one buffer. This module first aggregates equal values into counts, which avoids
skew from a value shared by, say, a third of all users. The distinct values are then bucketed into
narrow ranges that are sorted independently, and only one subtotal per range is carried forward.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.functions.measures import count_rows
from feedgauge.runtime import broadcast_if_small, repartition_across_cores

# Log-scale ranges with a relative width of 0.07% need no extra pass to find boundaries. For counts
# and count ratios from a trillion log rows, a range holds at most a few million distinct values.
_RANGES_PER_DOUBLING = 1024
# Offset that makes the binary exponent of any double positive.
_EXPONENT_OFFSET = 1100

_POSITIONS_PER_CHUNK = 10_000


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    column: str,
    aggregate: str = "sum",
) -> DataFrame:
    """Add the cumulative (``running``) and whole-group (``overall``) aggregates of ``column``.

    Rows are sorted ascending by ``order_by``, a non-null numeric SQL expression, and the cumulative
    value includes ties. ``aggregate`` is ``sum``, ``min`` or ``max``.
    """
    magnitude_bucket = (
        f"floor((log2(abs({order_by})) + {_EXPONENT_OFFSET}) * {_RANGES_PER_DOUBLING})"
    )
    bucketed = df.selectExpr(
        "*",
        f"{order_by} AS _order",
        f"if({order_by} = 0, 0, bigint(sign({order_by})) * {magnitude_bucket}) AS _range",
        f"{column} AS _term",
    )
    agg_expr = F.expr(f"{aggregate}(_term)")
    group_window = Window.partitionBy(*keys).orderBy("_range")
    lower_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each range gets one extra row that sorts first and holds the aggregate of all lower ranges.
    range_prefixes = (
        bucketed.groupBy(*keys, "_range")
        .agg(agg_expr.alias("_term"))
        .withColumns(
            {
                "_term": agg_expr.over(lower_ranges),
                "_overall": agg_expr.over(all_ranges),
            }
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(
        F.asc_nulls_first("_order")
    )
    totals = union_by_name([bucketed, range_prefixes]).withColumns(
        {
            "running": agg_expr.over(range_window),
            "overall": F.max("_overall").over(range_window),
        }
    )
    return totals.filter("_order IS NOT NULL").select(*df.columns, "running", "overall")


def value_counts(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Return each distinct non-null ``value`` per group, with its row count as ``weight``."""
    non_null_rows = df.filter(f"{value} IS NOT NULL")
    return non_null_rows.groupBy(*keys, F.expr(f"double({value}) AS value")).agg(
        count_rows("weight")
    )


def rank_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the row count ``below`` each value and the group size ``n`` to ``value_counts`` output."""
    return with_running_aggregate(counts, keys, "value", "weight").selectExpr(
        *keys, "value", "weight", "running - weight AS below", "overall AS n"
    )


def positions(ranks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``rank_value_counts`` output to one row per original row, with a 0-based ``position``.

    Long runs of equal values are split into chunks so that tasks can explode them in parallel.
    """
    chunks = ranks.selectExpr(
        *keys,
        "value",
        "n",
        "below + weight - 1 AS last",
        f"explode(sequence(below, below + weight - 1, {_POSITIONS_PER_CHUNK}L)) AS first",
    )
    return repartition_across_cores(chunks, *keys, "first").selectExpr(
        *keys,
        "value",
        "n",
        f"explode(sequence(first, least(first + {_POSITIONS_PER_CHUNK - 1}, last))) AS position",
    )


def lookup_values_by_position(
    requested_positions: DataFrame, ranks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Look up the ``value`` at each requested ``position`` in the materialized ``ranks``.

    Uses a guide table (Chen and Asau, 1974): positions are split into about as many blocks as there
    are distinct values, and each value is listed in every block it overlaps. The table does not
    grow with group size, and a random position joins to about two of its rows.
    """
    num_distinct, num_rows = ranks.selectExpr("count(*)", "sum(weight)").first()
    block_size = -(-num_rows // num_distinct) if num_distinct else 1
    position_ranges = ranks.selectExpr(
        *keys, "value", "n", "below AS low", "below + weight - 1 AS high"
    )
    block_ranges = position_ranges.selectExpr(
        "*",
        f"low DIV {block_size} AS below",
        f"high DIV {block_size} - low DIV {block_size} + 1 AS weight",
    )
    guide_table = positions(block_ranges, [*keys, "low", "high"]).selectExpr(
        *keys, "position AS block", "low", "high", "value"
    )
    return (
        requested_positions.selectExpr("*", f"position DIV {block_size} AS block")
        .join(broadcast_if_small(guide_table, 2 * num_distinct), [*keys, "block"])
        .filter("position BETWEEN low AND high")
        .select(*requested_positions.columns, "value")
    )


def quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Return named aggregate expressions for exact, linearly interpolated quantiles.

    Apply them to the output of ``rank_value_counts``.
    """
    columns = []
    for name, probability in probabilities.items():
        position = f"(n - 1) * {float(probability)}D"
        low, high = (
            f"max(if(below <= {round_func}({position}), value, NULL))"
            for round_func in ("floor", "ceil")
        )
        columns.append(
            F.expr(f"{low} + ({high} - {low}) * (max({position}) % 1) AS {name}")
        )
    return columns
