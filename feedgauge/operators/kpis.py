"""Daily and intraday KPIs, and the time series used to chart them.

Days and slots without events produce no row. Windows run over data pre-aggregated to one row per
user and period, or per period, so their size is bounded by the date range rather than log volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import unpivot_metrics, union_by_name
from feedgauge.functions.measures import (
    IS_VIEW,
    count_likes,
    count_rows,
    count_users,
    count_views,
    ctr,
    safe_divide,
    sum_columns,
)
from feedgauge.functions.periods import (
    SLOT,
    Moment,
    to_event_date,
    to_slot_start,
    utc_date,
    filter_time_ranges,
)
from feedgauge.runtime import broadcast_if_small, materialize


def compute_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute daily active users, views, likes, CTR, and likes and views per user."""
    daily_counts = feed.groupBy(to_event_date()).agg(
        count_users("dau"), count_views(), count_likes()
    )
    return daily_counts.select(
        "*",
        ctr(),
        safe_divide("likes", "dau", "likes_per_user"),
        safe_divide("views", "dau", "views_per_user"),
    )


def compute_message_kpis(messages: DataFrame) -> DataFrame:
    """Compute daily senders, messages, and messages per sender. Only senders count as active."""
    daily_counts = messages.groupBy(to_event_date()).agg(
        count_users("dau"), count_rows("messages")
    )
    return daily_counts.select("*", safe_divide("messages", "dau", "messages_per_user"))


def build_metric_series(
    kpis_by_service: Mapping[str, DataFrame], label_pattern: str = "dd-MM"
) -> DataFrame:
    """Unpivot daily KPI tables into one labelled chart series per service and metric."""
    series = union_by_name(
        unpivot_metrics(daily_kpis, ["event_date"]).withColumn(
            "service", F.lit(service)
        )
        for service, daily_kpis in kpis_by_service.items()
    )
    label = F.date_format("event_date", label_pattern).alias("label")
    return series.select("service", "event_date", "metric", label, "value")


def compute_period_changes(series: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week comparisons from ``build_metric_series`` output."""
    day_window = Window.partitionBy("service", "metric").orderBy(
        F.unix_date("event_date")
    )
    with_prior_values = series.drop("label").select(
        "*",
        F.max("value").over(day_window.rangeBetween(-1, -1)).alias("day_before"),
        F.max("value").over(day_window.rangeBetween(-7, -7)).alias("week_before"),
    )
    return with_prior_values.select(
        "*",
        safe_divide("value", "day_before", "day_ratio"),
        safe_divide("value", "week_before", "week_ratio"),
    )


def with_digest(daily_kpis: DataFrame) -> DataFrame:
    """Add the report text to the latest day of ``compute_feed_kpis`` output; other days get null."""
    digest_text = F.format_string(
        "Feed report for %s\nActive users: %d\nViews: %d\nLikes: %d\nCTR: %s",
        F.expr("string(event_date)"),
        "dau",
        "views",
        "likes",
        F.expr("if(ctr IS NULL, 'no views', format_string('%.3f', bround(ctr, 3)))"),
    )
    return daily_kpis.withColumn(
        "digest", F.when(F.expr("event_date = max(event_date) OVER ()"), digest_text)
    )


def lifetime_kpis(feed: DataFrame) -> DataFrame:
    """Compute daily feed KPIs and their cumulative totals since launch."""
    daily_kpis = _compute_cumulative_activity(
        feed, to_event_date(), "event_date"
    ).withColumnRenamed("users", "dau")
    return daily_kpis.select(
        "*", safe_divide("total_likes", "total_views", "total_ctr")
    )


def compute_intraday_activity(
    feed: DataFrame, as_of: Moment, slot: timedelta = SLOT
) -> DataFrame:
    """Compute feed metrics and cumulative distinct users per slot, from midnight to ``as_of``."""
    intraday_events = filter_time_ranges(feed, [(utc_date(as_of), as_of)])
    return _compute_cumulative_activity(
        intraday_events, to_slot_start(slot=slot), "slot_start"
    ).selectExpr(
        "slot_start", "users", "views", "likes", "ctr", "total_users AS users_so_far"
    )


def kpi_slices(
    feed: DataFrame, dimensions: Sequence[str] = ("gender", "os", "source")
) -> DataFrame:
    """Compute daily feed KPIs for every subset of dashboard dimensions, named in ``sliced_by``."""
    user_counts = feed.groupBy(to_event_date(), "user_id", *dimensions).agg(
        count_views(), count_likes()
    )
    # A user with a single combination of dimension values in a day falls in exactly one slice per
    # grouping set, so these users are pre-aggregated before the cube expands the rows. Only the
    # few users with several combinations keep their id for a distinct count.
    multi_slice_user_id = F.expr(
        "if(count(*) OVER (PARTITION BY event_date, user_id) > 1, user_id, NULL)"
    )
    pre_aggregated = (
        user_counts.withColumn("mover", multi_slice_user_id)
        .groupBy("event_date", *dimensions, "mover")
        .agg(
            F.expr("count_if(mover IS NULL) AS settled"), *sum_columns("views", "likes")
        )
    )
    grouping_sets = [
        [
            "event_date",
            *(name for bit, name in enumerate(dimensions) if mask >> bit & 1),
        ]
        for mask in range(2 ** len(dimensions))
    ]
    labels_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    slices = pre_aggregated.groupingSets(grouping_sets, "event_date", *dimensions).agg(
        F.expr(
            f"coalesce(nullif(concat_ws('+', {labels_sql}), ''), 'all') AS sliced_by"
        ),
        F.expr("sum(settled) + count(DISTINCT mover) AS dau"),
        *sum_columns("views", "likes"),
    )
    return slices.select(
        "event_date", "sliced_by", *dimensions, "dau", "views", "likes", ctr()
    )


def get_top_posts(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most viewed posts, with their distinct ``viewers`` and CTR.

    Counting distinct viewers for every post would shuffle about one row per view. Instead, posts
    are ranked on plain counts first, and a second scan counts viewers for the top posts only.
    """
    post_day_keys = ["event_date", "post_id"]
    post_events = feed.filter("post_id IS NOT NULL").select(
        to_event_date(), "post_id", "user_id", "action"
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("views"), F.desc("likes"), "post_id"
    )
    top_posts = materialize(
        post_events.groupBy(*post_day_keys)
        .agg(count_views(), count_likes())
        .filter("views > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    viewer_counts = (
        post_events.filter(IS_VIEW)
        .join(broadcast_if_small(top_posts, top_posts.count()), post_day_keys)
        .groupBy("event_date", "place", "post_id", "views", "likes")
        .agg(count_users("viewers"))
    )
    return viewer_counts.select("*", ctr())


def _compute_cumulative_activity(
    feed: DataFrame, period: Column, period_name: str
) -> DataFrame:
    """Compute per-period metrics and their running totals.

    Cumulative distinct users are derived by counting each user in their first active period.
    """
    user_counts = feed.groupBy("user_id", period).agg(count_views(), count_likes())
    period_counts = (
        user_counts.withColumn(
            "is_first",
            F.expr(f"{period_name} = min({period_name}) OVER (PARTITION BY user_id)"),
        )
        .groupBy(period_name)
        .agg(
            count_rows("users"),
            F.expr("count_if(is_first) AS new_users"),
            *sum_columns("views", "likes"),
        )
    )
    return period_counts.select("*", ctr()).selectExpr(
        "*",
        f"sum(new_users) OVER (ORDER BY {period_name}) AS total_users",
        f"sum(views) OVER (ORDER BY {period_name}) AS total_views",
        f"sum(likes) OVER (ORDER BY {period_name}) AS total_likes",
    )
