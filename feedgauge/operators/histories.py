"""Historical baselines for slot metrics, taken from the same slot on preceding days.

The ``*_history`` functions unpivot slot metrics to one row per metric monitored for the slot's
service. Each row has a ``value`` and the arrays ``history`` and ``history_slots``, ordered oldest
first with at most one entry per preceding day. The result is the input to ``anomalies.score``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import with_columns_evaluated_once
from feedgauge.functions.measures import sum_columns
from feedgauge.functions.periods import (
    DAY,
    SLOT,
    Moment,
    period_number,
    second_of_day,
    to_seconds,
    utc,
)
from feedgauge.operators.slots import (
    HISTORY_DAYS,
    METRICS,
    SERVICE_METRICS,
    SLOT_COUNTS,
    SLOT_KEY,
    with_service_metrics,
)
from feedgauge.runtime import repartition_across_cores

HISTORY_COLUMNS = ("history", "history_slots")

# Filters on the ``earlier`` array added by ``with_earlier_versions``: one selects the versions that
# were current when the slot ended, the other selects the final versions.
_AGE_DAYS = (
    f"(unix_seconds(slot_start) - unix_seconds(past.slot_start)) DIV {to_seconds(DAY)}"
)
HISTORY_AS_OF_SLOT_END = f"""filter(earlier,
    past -> past.days_late <= {_AGE_DAYS} AND (past.revised_after <= {_AGE_DAYS}) IS NOT TRUE)"""
FINAL_HISTORY = "filter(earlier, past -> past.revised_after IS NULL)"


def build_rolling_history(slots: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return one row per slot and metric, with history built from complete data."""
    return _unpivot_metrics(_with_earlier_days(slots, days))


def build_slot_history(slots: DataFrame, slot_start: Moment) -> DataFrame:
    """Return the metrics and history of a single slot.

    ``slots`` holds the rows for the target slot and for the same slot on preceding days. A slice
    with no data in the target slot is still returned, with null values.
    """
    target_slot = F.lit(utc(slot_start))
    slices = slots.withColumn("is_checked", F.col("slot_start") == target_slot).groupBy(
        "service", "os"
    )
    target_metrics = slices.agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE is_checked) AS {name}")
            for name in METRICS
        ),
        F.expr(
            f"sort_array(collect_list({_history_struct_sql()}) FILTER (WHERE NOT is_checked)) AS earlier"
        ),
    )
    return _unpivot_metrics(target_metrics.withColumn("slot_start", target_slot))


def build_point_in_time_history(
    versions: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each metric from ``build_slot_versions`` and its history as of the slot's end."""
    on_time_versions = with_earlier_versions(versions, days).filter("days_late = 0")
    return _unpivot_metrics(
        with_columns_evaluated_once(
            on_time_versions, {"earlier": HISTORY_AS_OF_SLOT_END}
        )
    )


def days_late() -> Column:
    """Return the number of days until a row becomes visible to the checks for its time of day.

    This is 0 for a row loaded by the end of its slot, 1 for a row loaded within a day of that,
    and so on.
    """
    slot_end = (period_number("time", SLOT) + 1) * (to_seconds(SLOT) * 10**6)
    delay_days = (F.unix_micros("loaded_at") - slot_end) / (to_seconds(DAY) * 10**6)
    return F.greatest(F.ceil(delay_days), F.lit(0)).alias("days_late")


def build_slot_versions(user_slots: DataFrame) -> DataFrame:
    """Build cumulative versions of each slot's metrics as late rows arrive.

    ``user_slots`` is the output of ``aggregate_user_slots``, additionally grouped by ``days_late``.
    A version is valid from ``days_late`` (inclusive) to ``revised_after`` (exclusive) days after
    the slot. The final version covers all rows and has a null ``revised_after``.
    """
    # Event counts are attributed to their arrival day, but each user is counted only on their
    # first arrival. Grouping sets compute both aggregations in a single shuffle.
    user_keys = [*SLOT_KEY, "user_id"]
    arrival_keys = [*SLOT_KEY, "days_late"]
    grouped = user_slots.groupingSets(
        [user_keys, arrival_keys], *user_keys, "days_late"
    )
    subtotals = grouped.agg(
        F.min("days_late").alias("arrival"), *sum_columns(*SLOT_COUNTS)
    )
    arrival_counts = subtotals.groupBy(*SLOT_KEY, "arrival").agg(
        F.count("user_id").alias("users"),
        *(
            F.expr(f"sum(if(user_id IS NULL, {name}, 0)) AS {name}")
            for name in SLOT_COUNTS
        ),
    )
    arrival_window = Window.partitionBy(*SLOT_KEY).orderBy("arrival")
    versions = arrival_counts.select(
        *SLOT_KEY,
        F.col("arrival").alias("days_late"),
        F.lead("arrival").over(arrival_window).alias("revised_after"),
        *(
            F.sum(name).over(arrival_window).alias(name)
            for name in ("users", *SLOT_COUNTS)
        ),
    )
    return with_service_metrics(versions)


def with_earlier_versions(versions: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Add an ``earlier`` array with all versions of the same slot on preceding days.

    ``versions`` is the output of ``build_slot_versions``.
    """
    return _with_earlier_days(versions, days, "days_late", "revised_after")


def _history_struct_sql(*extra_fields: str) -> str:
    fields = [
        "slot_start",
        *(f"double({name}) AS {name}" for name in METRICS),
        *extra_fields,
    ]
    return f"struct({', '.join(fields)})"


def _with_earlier_days(slots: DataFrame, days: int, *extra_fields: str) -> DataFrame:
    partition_keys = ("service", "os", "second_of_day")
    day_window = Window.partitionBy(*partition_keys).orderBy(
        period_number("slot_start", DAY)
    )
    history = F.expr(f"collect_list({_history_struct_sql(*extra_fields)})").over(
        day_window.rangeBetween(-days, -1)
    )
    slots = slots.withColumn("second_of_day", second_of_day("slot_start"))
    return repartition_across_cores(slots, *partition_keys).withColumn(
        "earlier", history
    )


def _unpivot_metrics(slots: DataFrame) -> DataFrame:
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, double({name}) AS value, earlier.{name} AS history)"
        for name in METRICS
    )
    is_monitored = " OR ".join(
        f"service = '{service}' AND metric IN {names}"
        for service, names in SERVICE_METRICS.items()
    )
    unpivoted = slots.selectExpr(
        *SLOT_KEY,
        f"inline(array({metric_structs}))",
        "earlier.slot_start AS history_slots",
    )
    return unpivoted.filter(is_monitored)
