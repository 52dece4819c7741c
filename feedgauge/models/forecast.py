"""Forecast of feed views per 15-minute slot, with weekly seasonality and trend.

A slot's forecast is the expected daily total times the slot's typical share of the day. The total
is the recent level, extrapolated at the recent growth rate, times a day-of-week factor. All three
are medians, which makes them robust to a single outage or campaign.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.functions.measures import IS_VIEW, count_rows, count_views, safe_divide
from feedgauge.functions.periods import (
    DAY,
    SLOT,
    Moment,
    filter_before,
    to_event_date,
    second_of_day,
    to_seconds,
    to_slot_start,
    utc,
    utc_date,
)
from feedgauge.operators.slots import HISTORY_DAYS
from feedgauge.runtime import materialize

# Weekly and intraday seasonality both use the full history. In the intraday profile, a day's
# weight decays exponentially with this half-life.
_HALF_LIFE_DAYS = 56

# Lookback windows for estimating the growth rate and the level.
_GROWTH_DAYS = 28
_LEVEL_DAYS = 14

# A slot's share of the day is smoothed over this many neighbours on each side.
_NEIGHBOURS = 3

# Growth is damped because it rarely lasts, and a launch must not be extrapolated.
_GROWTH_DAMPING = 0.8


def forecast_slot_views(
    feed: DataFrame, first_day: Moment, horizon_days: int = 7
) -> DataFrame:
    """Return actual ``views``, ``baseline`` and ``forecast`` per slot, starting at ``first_day``.

    The baseline is the slot's mean over the preceding 14 days. Both predictions use only rows
    before ``first_day``.
    """
    slots = materialize(_count_views_per_slot(feed, utc_date(first_day), horizon_days))
    return (
        slots.join(_forecast_daily_totals(slots), "day")
        .join(_estimate_intraday_profile(slots), "clock")
        .withColumn("forecast", F.expr("coalesce(expected_total * share, 0)"))
        .select("slot_start", "views", "baseline", "forecast")
    )


def forecast_errors(slots: DataFrame) -> DataFrame:
    """Compute the RMSE, MAE and bias (mean signed error) of the forecast and the baseline."""
    predictions = slots.unpivot(
        "views", ["forecast", "baseline"], "predictor", "predicted"
    )
    return predictions.groupBy("predictor").agg(
        count_rows("slots"),
        F.expr("sqrt(avg(pow(predicted - views, 2))) AS rmse"),
        F.expr("avg(abs(predicted - views)) AS mae"),
        F.expr("avg(predicted - views) AS bias"),
    )


def _count_views_per_slot(
    feed: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Count views per slot, zero-filling empty slots in the baseline window and forecast horizon.

    ``day`` is the offset from ``first_day``, and ``clock`` is the slot's second of the day.
    """
    start = utc(first_day - HISTORY_DAYS * DAY)
    end = utc(first_day + horizon_days * DAY)
    views = filter_before(feed, end).filter(IS_VIEW).select(to_slot_start(), "action")
    epoch_seconds = feed.sparkSession.range(
        int(start.timestamp()), int(end.timestamp()), to_seconds(SLOT), 1
    )
    calendar = epoch_seconds.selectExpr("timestamp_seconds(id) AS slot_start")
    slots = union_by_name([views, calendar]).groupBy("slot_start").agg(count_views())
    return slots.select(
        "*",
        F.datediff(to_event_date("slot_start"), F.lit(first_day)).alias("day"),
        second_of_day("slot_start").alias("clock"),
    )


def _forecast_daily_totals(slots: DataFrame) -> DataFrame:
    """Forecast each day's ``expected_total``. Effects are additive in log views (``size``)."""
    daily_totals = slots.groupBy("day").agg(
        F.expr("if(day < 0, ln(sum(views)), NULL) AS size")
    )
    deltas = daily_totals.selectExpr(
        "*",
        "size - max(size) OVER (ORDER BY day RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
        " AS weekly_change",
        "size - median(size) OVER (PARTITION BY floor(day / 7)) AS above_week",
    )
    growth = (
        f"coalesce(median(if(day >= -{_GROWTH_DAYS}, weekly_change, NULL)) OVER (), 0)"
    )
    weekday_effect = "coalesce(median(above_week) OVER (PARTITION BY pmod(day, 7)), 0)"
    fitted = deltas.selectExpr(
        "*",
        f"{growth} * {_GROWTH_DAMPING} * floor(day / 7) + {weekday_effect} AS explained",
    )
    level = f"median(if(day >= -{_LEVEL_DAYS}, size - explained, NULL)) OVER ()"
    expected_totals = fitted.selectExpr(
        "day", f"exp({level} + explained) AS expected_total"
    )
    return expected_totals.filter("day >= 0")


def _estimate_intraday_profile(slots: DataFrame) -> DataFrame:
    """Estimate the ``share`` of daily views and the ``baseline`` for each time of day."""
    neighbours = (
        slots.filter("day < 0")
        .withColumn("faded", F.expr(f"views * pow(2, day / {_HALF_LIFE_DAYS})"))
        .withColumn("step", F.expr(f"explode(sequence(-{_NEIGHBOURS}, {_NEIGHBOURS}))"))
        .withColumn(
            "clock",
            F.expr(f"pmod(clock + step * {to_seconds(SLOT)}, {to_seconds(DAY)})"),
        )
    )
    profile = neighbours.groupBy("clock").agg(
        F.expr(f"sum(faded * ({_NEIGHBOURS + 1} - abs(step))) AS smoothed"),
        F.expr(
            f"avg(views) FILTER (WHERE step = 0 AND day >= -{HISTORY_DAYS}) AS baseline"
        ),
    )
    return profile.select(
        "clock", "baseline", safe_divide("smoothed", "sum(smoothed) OVER ()", "share")
    )
