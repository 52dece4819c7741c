"""The activity cube: six daily measures summed by gender, by age and by OS.

A user's activity is counted in full for each of their profiles, so cube totals exceed log totals
when attributes change; ``overcount_audit`` measures the difference. The ``users_*`` measures count
sender-recipient pairs, not distinct users.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import unpivot_dimensions
from feedgauge.functions.measures import (
    IS_FEED,
    count_likes,
    count_rows,
    count_views,
    safe_divide,
    sum_columns,
)
from feedgauge.functions.parsing import parse_strict_date
from feedgauge.functions.periods import (
    Moment,
    filter_before,
    to_event_date,
    to_seconds,
    filter_trailing_days,
)
from feedgauge.operators.activity import USER_DAY_KEY, user_activity
from feedgauge.operators.events import union_service_logs
from feedgauge.operators.profiles import ATTRIBUTES, get_distinct_profiles
from feedgauge.sources.schemas import CUBE_MEASURES

CUBE_KEY = ("event_date", "dimension", "dimension_value")

# Delay after midnight before the daily job processes the previous day.
DAILY_RUN_DELAY = timedelta(hours=12)

# Placeholder dimension value for null attributes and users without a profile.
UNKNOWN = "0"

# A double represents every integer up to this value exactly.
_LARGEST_EXACT_FLOAT = 2**53


def attach_profiles(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join each user-day to all of the user's profiles, with null attributes if unmatched."""
    joined = activity.join(profiles.select("user_id", *ATTRIBUTES), "user_id", "left")
    return joined.select(*USER_DAY_KEY, *ATTRIBUTES, *CUBE_MEASURES)


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the cube's base table: one row per day, user and profile, with nulls filled."""
    enriched_activity = attach_profiles(
        user_activity(feed, messages), get_distinct_profiles(feed, messages)
    )
    return enriched_activity.fillna(
        {"gender": int(UNKNOWN), "age": int(UNKNOWN), "os": UNKNOWN}
    )


def build_dimension_cube(
    enriched_activity: DataFrame, fill_value: str = UNKNOWN
) -> DataFrame:
    """Sum the daily measures by each profile attribute separately, in a single aggregation."""
    unpivoted = unpivot_dimensions(
        enriched_activity, ["event_date", *CUBE_MEASURES], ATTRIBUTES
    )
    return (
        unpivoted.fillna(fill_value, "dimension_value")
        .groupBy(*CUBE_KEY)
        .agg(*sum_columns(*CUBE_MEASURES))
    )


def build_previous_day_cube(
    feed: DataFrame,
    messages: DataFrame,
    run_time: Moment,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Build the cube for the day before ``run_time``.

    ``profiles`` defaults to all profiles seen before ``run_time``.
    """
    if profiles is None:
        profiles = get_distinct_profiles(
            filter_before(feed, run_time), filter_before(messages, run_time)
        )
    activity = user_activity(
        filter_trailing_days(feed, run_time, 1),
        filter_trailing_days(messages, run_time, 1),
    )
    return build_dimension_cube(attach_profiles(activity, profiles))


def first_effective_day(run_delay: timedelta = DAILY_RUN_DELAY) -> Column:
    """Return the first event date whose daily run occurs after a profile's ``first_seen``."""
    return to_event_date(
        f"timestamp_seconds(unix_seconds(first_seen) - {to_seconds(run_delay)})"
    )


def compute_profile_validity_periods(
    first_seen_profiles: DataFrame, run_delay: timedelta = DAILY_RUN_DELAY
) -> DataFrame:
    """Compute the dates whose daily runs would use each profile from ``get_first_seen_profiles``.

    Each period runs from ``from_day`` (inclusive) to ``until_day`` (exclusive). Only profiles from
    the message log expire, on the day the user's first feed profile takes effect.
    """
    first_feed_day = f"min(if({IS_FEED}, from_day, NULL)) OVER (PARTITION BY user_id)"
    return first_seen_profiles.withColumn(
        "from_day", first_effective_day(run_delay)
    ).selectExpr(
        "user_id",
        *ATTRIBUTES,
        "from_day",
        f"if({IS_FEED}, NULL, {first_feed_day}) AS until_day",
    )


def build_historical_cube(
    activity: DataFrame, validity_periods: DataFrame
) -> DataFrame:
    """Build the cube for multiple days, using a point-in-time join to reproduce each daily run."""
    is_effective = (
        "event_date >= from_day AND (until_day IS NULL OR event_date < until_day)"
    )
    profile_periods = validity_periods.withColumnRenamed("user_id", "owner")
    return build_dimension_cube(
        activity.join(
            profile_periods, F.expr(f"user_id = owner AND {is_effective}"), "left"
        )
    )


def overcount_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare log and cube totals per day and measure, and count users with multiple profiles."""
    measures = ["views", "likes", "messages_sent"]
    activity_counts = (
        union_service_logs(feed, messages)
        .groupBy(to_event_date(), "user_id")
        .agg(
            count_views(), count_likes(), F.count("receiver_id").alias("messages_sent")
        )
    )
    profile_counts = (
        get_distinct_profiles(feed, messages)
        .groupBy("user_id")
        .agg(count_rows("profiles"))
    )
    audit = (
        activity_counts.join(profile_counts, "user_id")
        .unpivot(["event_date", "profiles"], measures, "measure", "n")
        .filter("n > 0")
        .groupBy("event_date", "measure")
        .agg(
            F.expr("sum(n) AS log_total"),
            F.expr("sum(n * profiles) AS cube_total"),
            F.expr("count_if(profiles > 1) AS affected_users"),
        )
    )
    return audit.select("*", safe_divide("cube_total", "log_total", "inflation"))


def validate_legacy_cube(legacy_cube: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each row's first validation failure, or null if it is valid."""
    has_valid_measures = " AND ".join(
        f"{name} BETWEEN 0 AND {_LARGEST_EXACT_FLOAT} AND {name} = rint({name})"
        for name in CUBE_MEASURES
    )
    failure_reason = (
        F.when(parse_strict_date(F.col("event_date")).isNull(), "bad_date")
        .when(F.expr(f"(dimension IN {ATTRIBUTES}) IS NOT TRUE"), "bad_dimension")
        .when(F.expr(f"({has_valid_measures}) IS NOT TRUE"), "bad_measure")
    )
    return legacy_cube.withColumn("problem", failure_reason)


def deduplicate_legacy_cube(valid_rows: DataFrame) -> DataFrame:
    """Cast a legacy cube's columns and deduplicate by key, counting the ``loads`` of each key.

    When a day was appended twice, the second load included more late-arriving data, so the row
    with the greatest measures is kept. Numeric dimension values like ``20.0`` are normalized
    to ``20``.
    """
    typed = valid_rows.selectExpr(
        "try_cast(event_date AS date) AS event_date",
        "dimension",
        r"if(dimension = 'os', dimension_value, regexp_replace(dimension_value, r'\.0\z', ''))"
        " AS dimension_value",
        *(f"try_cast({name} AS bigint) AS {name}" for name in CUBE_MEASURES),
    )
    deduplicated = typed.groupBy(*CUBE_KEY).agg(
        F.max(F.struct(*CUBE_MEASURES)).alias("measures"), count_rows("loads")
    )
    return deduplicated.select(*CUBE_KEY, "measures.*", "loads")


def incomplete_days(cube: DataFrame) -> DataFrame:
    """Find days that need reloading, flagged as ``missing`` or ``totals_differ``.

    All three dimensions cover the same users, so their totals match on a complete day.
    """
    dimension_totals = cube.groupBy("event_date", "dimension").agg(
        *sum_columns(*CUBE_MEASURES)
    )
    totals_match = " AND ".join(f"min({name}) = max({name})" for name in CUBE_MEASURES)
    loaded_days = dimension_totals.groupBy("event_date").agg(
        F.expr(f"count(*) = {len(ATTRIBUTES)} AND {totals_match} AS whole")
    )
    # An unpartitioned window is safe here because there is only one row per day.
    loaded_days = loaded_days.withColumn(
        "next_stored", F.expr("lead(event_date) OVER (ORDER BY event_date)")
    )
    date_spine = loaded_days.selectExpr(
        "event_date AS stored",
        "whole",
        "explode(sequence(event_date, coalesce(next_stored - 1, event_date))) AS event_date",
    )
    return date_spine.filter("event_date > stored OR NOT whole").selectExpr(
        "event_date", "if(event_date > stored, 'missing', 'totals_differ') AS problem"
    )
