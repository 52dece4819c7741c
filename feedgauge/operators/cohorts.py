"""Cohort retention and weekly growth accounting.

Every log row counts as activity, and weeks are identified by their Monday. Logs are first
deduplicated to one row per user and period, so per-user window partitions are bounded by the
number of periods, even for bots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.measures import count_rows, safe_divide
from feedgauge.functions.periods import (
    DAY,
    Moment,
    filter_before,
    date_range,
    to_event_date,
    get_week_start,
    utc_date,
    to_week_start,
)
from feedgauge.runtime import materialize


def get_user_weeks(events: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, week_start)`` pairs."""
    return events.select("user_id", to_week_start()).distinct()


def deduplicate_weekly_visits(
    events: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events by user, week and ``attributes``, preserving weekly metrics."""
    visits = events.groupBy("user_id", to_week_start(), *attributes)
    return visits.agg(F.min("time").alias("time")).drop("week_start")


def compute_cohort_retention(
    events: DataFrame, as_of: Moment, horizon_days: int | None = None
) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by first active week.

    ``week_offset`` counts calendar weeks, while ``period_index`` numbers the cohort's rows; they
    differ after a week with no activity. The horizon filters out old cohorts rather than old
    events, so existing users are never misclassified as new.
    """
    visits = get_user_weeks(filter_before(events, as_of)).selectExpr(
        "min(week_start) OVER (PARTITION BY user_id) AS date_start",
        "week_start AS date_visit",
    )
    if horizon_days is not None:
        visits = visits.filter(
            F.col("date_start") >= F.lit(utc_date(as_of) - horizon_days * DAY)
        )
    cohort_window = "PARTITION BY date_start ORDER BY date_visit"
    cohort_counts = visits.groupBy("date_start", "date_visit").agg(count_rows("users"))
    return cohort_counts.selectExpr(
        "date_start",
        "date_visit",
        f"row_number() OVER ({cohort_window}) - 1 AS period_index",
        "int(datediff(date_visit, date_start) DIV 7) AS week_offset",
        "users",
        f"users / first(users) OVER ({cohort_window}) AS retention",
    )


def list_horizon_weeks(as_of: Moment, horizon_days: int) -> list[date]:
    """List the weeks, as Mondays, in which cohorts within the horizon can start or be active."""
    as_of_date = utc_date(as_of)
    return [
        day
        for day in date_range(as_of_date - horizon_days * DAY, as_of_date)
        if day == get_week_start(day)
    ]


def pivot_retention(
    retention: DataFrame, weeks: Sequence[date] | None = None
) -> DataFrame:
    """Pivot ``compute_cohort_retention`` output into a heat map, with null for inactive weeks.

    There is one column per Monday in ``weeks``, defaulting to every week with a visit.
    """
    if weeks is None:
        retention = materialize(retention)
    pivot_values = None if weeks is None else [f"w_{week:%Y_%m_%d}" for week in weeks]
    cohort_weeks = retention.selectExpr(
        "*",
        "max(users) OVER (PARTITION BY date_start) AS cohort_size",
        "concat('w_', date_format(date_visit, 'yyyy_MM_dd')) AS week",
    )
    return (
        cohort_weeks.groupBy("date_start", "cohort_size")
        .pivot("week", pivot_values)
        .max("retention")
    )


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Compute daily retention by first active date and first-touch source."""
    visits = feed.groupBy("user_id", to_event_date(), "source").agg(
        F.min("time").alias("time")
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "time", F.asc_nulls_last("source")
    )
    cohort_visits = visits.select(
        F.first("event_date").over(user_window).alias("first_date"),
        F.first("source").over(user_window).alias("source"),
        F.datediff("event_date", F.first("event_date").over(user_window)).alias(
            "day_offset"
        ),
        F.lag("event_date")
        .over(user_window)
        .eqNullSafe(F.col("event_date"))
        .alias("same_day"),
    )
    return (
        cohort_visits.filter("NOT same_day")
        .groupBy("first_date", "source", "day_offset")
        .agg(count_rows("users"))
        .withColumn(
            "cohort_size", F.expr("max(users) OVER (PARTITION BY first_date, source)")
        )
        .select("*", safe_divide("users", "cohort_size", "retention"))
    )


def audience_flow(events: DataFrame, as_of: Moment) -> DataFrame:
    """Count weekly ``new``, ``retained`` and ``gone`` (churned) users, with churn as a negative.

    ``new`` means inactive in the previous week, so it includes reactivated users; use
    ``compute_growth_accounting`` to separate them. Churn is overstated for an incomplete week.
    """
    weekly_counts = _count_weekly_users(filter_before(events, as_of)).filter(
        F.col("week_start") <= F.lit(get_week_start(as_of))
    )
    status_counts = weekly_counts.selectExpr(
        "week_start",
        "active_users - retained_users AS new",
        "retained_users AS retained",
        "gone_users AS gone",
    )
    return format_audience_flow(
        status_counts.unpivot("week_start", None, "status", "users")
    )


def format_audience_flow(status_counts: DataFrame) -> DataFrame:
    """Format the ``users`` count per week and ``status`` for the audience flow chart."""
    return status_counts.filter("users > 0").selectExpr(
        "week_start AS this_week",
        "week_start - 7 AS previous_week",
        "status",
        "if(status = 'gone', -users, users) AS num_users",
    )


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Compute weekly first-time, retained, reactivated and churned users, and the quick ratio."""
    weekly_counts = materialize(_count_weekly_users(events))
    week_spine = weekly_counts.filter("active_users > 0").selectExpr(
        "explode(sequence(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS week_start"
    )
    quick_ratio = safe_divide(
        "first_time_users + returned_users", "gone_users", "quick_ratio"
    )
    return (
        week_spine.join(weekly_counts, "week_start", "left")
        .fillna(0)
        .select("*", quick_ratio)
    )


def summarize_active_weeks(events: DataFrame) -> DataFrame:
    """Summarize each user's active weeks, longest streak and reactivation count.

    Also flag whether the user was active in the log's last week.
    """
    # Gaps and islands: the week minus its row number (in weeks) is constant within a streak.
    streak_id = F.expr(
        "week_start - 7 * row_number() OVER (PARTITION BY user_id ORDER BY week_start)"
    )
    streaks = (
        get_user_weeks(events)
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(F.collect_list("week_start").alias("weeks"))
    )
    users = streaks.groupBy("user_id").agg(
        F.expr("sort_array(flatten(collect_list(weeks))) AS weeks_visited"),
        F.expr("max(size(weeks)) AS longest_streak"),
        F.expr("int(count(*) - 1) AS comebacks"),
    )
    users = materialize(users)
    last_visit = F.array_max("weeks_visited")
    last_week = users.agg(F.max(last_visit)).scalar()
    return users.withColumn("active_in_last_week", last_visit == last_week)


def _count_weekly_users(events: DataFrame) -> DataFrame:
    """Count users by status for each week with activity and the week after it."""
    previous_active_week = F.expr(
        "lag(week_start) OVER (PARTITION BY user_id ORDER BY week_start)"
    )
    visits = get_user_weeks(events).withColumn(
        "pause", F.datediff("week_start", previous_active_week)
    )
    # Emit each visit for its own week and the next, when the user is either retained or churned.
    expanded_visits = visits.selectExpr(
        "pause",
        "stack(2, week_start, true, week_start + 7, false) AS (week_start, is_active)",
    )
    return expanded_visits.groupBy("week_start").agg(
        F.expr("count_if(is_active) AS active_users"),
        F.expr("count_if(is_active AND pause IS NULL) AS first_time_users"),
        F.expr("count_if(is_active AND pause = 7) AS retained_users"),
        F.expr("count_if(is_active AND pause > 7) AS returned_users"),
        F.expr(
            "count_if(NOT is_active) - count_if(is_active AND pause = 7) AS gone_users"
        ),
    )
