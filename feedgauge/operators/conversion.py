"""The view-to-like conversion underlying CTR, and orphan likes with no matching view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import IS_LIKE, IS_VIEW, safe_divide, sum_columns
from feedgauge.functions.periods import to_event_date
from feedgauge.operators.ordering import quantiles, rank_value_counts
from feedgauge.runtime import materialize

_COUNTS = ("views", "likes", "orphan_likes")


def compute_view_like_conversion(feed: DataFrame) -> DataFrame:
    """Compute daily distinct views and likes, orphan likes, liked views and median time to like.

    A like is attributed to the user's latest view of the post at or before it, with no lookback
    limit, and is an orphan if there is no such view. A liked view counts on the view date, even
    if the like occurred on a later date.
    """
    exploded = _aggregate_user_post_days(feed).selectExpr(
        "*", "posexplode_outer(waits) AS (nth, value)"
    )
    counts = materialize(
        exploded.groupBy("event_date", "value").agg(
            *(F.expr(f"sum(if(nth > 0, 0, {name})) AS {name}") for name in _COUNTS),
            F.count("value").alias("weight"),
        )
    )
    delay_counts = counts.filter("weight > 0").select("event_date", "value", "weight")
    delays_by_day = rank_value_counts(delay_counts, ["event_date"]).groupBy(
        "event_date"
    )
    return (
        counts.groupBy("event_date")
        .agg(*sum_columns(*_COUNTS), F.sum("weight").alias("liked_views"))
        .select("*", safe_divide("liked_views", "views", "conversion"))
        .join(
            delays_by_day.agg(*quantiles({"median_seconds": 0.5})), "event_date", "left"
        )
    )


def _aggregate_user_post_days(feed: DataFrame) -> DataFrame:
    """Compute counts and view-to-like delays in seconds (``waits``) per user, post and day.

    Each event is encoded as twice its timestamp, plus one for a like, so a view sorts before a
    like with the same timestamp. A view is then liked if and only if the next event is a like.
    Events are matched within each day; only a day's first event and first view are looked up
    across days.
    """
    encoded_event = F.expr(f"unix_micros(time) * 2 + int({IS_LIKE})")
    user_post_window = "OVER (PARTITION BY user_id, post_id ORDER BY event_date)"
    next_event = "coalesce(get(events, i + 1), next_opening)"
    delay_seconds = (
        f"if((e & 1) < ({next_event} & 1), ({next_event} - e - 1) / 2e6, NULL)"
    )
    return (
        feed.filter(f"post_id IS NOT NULL AND ({IS_VIEW} OR {IS_LIKE})")
        .groupBy("user_id", "post_id", to_event_date())
        .agg(F.sort_array(F.collect_set(encoded_event)).alias("events"))
        .selectExpr(
            "*",
            f"lead(events[0]) {user_post_window} AS next_opening",
            f"min(array_min(filter(events, e -> (e & 1) = 0))) {user_post_window} AS first_view",
        )
        .selectExpr(
            "event_date",
            "size(filter(events, e -> (e & 1) = 0)) AS views",
            "size(filter(events, e -> (e & 1) = 1)) AS likes",
            "size(filter(events, e -> first_view IS NULL OR e < first_view)) AS orphan_likes",
            f"array_compact(transform(events, (e, i) -> {delay_seconds})) AS waits",
        )
    )
