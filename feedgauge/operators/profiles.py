"""User profiles derived from the denormalized attributes on each event.

There is no user table. The feed is the preferred source, so messages are used only for users with
no feed events. A user whose attributes changed has multiple profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.frames import join_null_safe, probably_among
from feedgauge.functions.measures import IS_FEED, count_rows
from feedgauge.functions.periods import to_event_date, to_slot_start
from feedgauge.operators.events import union_service_logs
from feedgauge.runtime import materialize

ATTRIBUTES = ("gender", "age", "os")
FIRST_SEEN_KEY = ("user_id", *ATTRIBUTES, "service")

_ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
_PROFILE_STRUCT = f"struct({_ATTRIBUTE_LIST})"


def get_first_seen_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each distinct profile per user and service, with its ``first_seen`` timestamp."""
    events = union_service_logs(feed, messages)
    return merge_first_seen_profiles(events.withColumnRenamed("time", "first_seen"))


def merge_first_seen_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profile records, keeping the earliest ``first_seen`` for each."""
    return profiles.groupBy(*FIRST_SEEN_KEY).agg(
        F.min("first_seen").alias("first_seen")
    )


def find_new_or_earlier_profiles(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``incoming`` profiles that are not in ``existing`` or have an earlier ``first_seen``."""
    existing = merge_first_seen_profiles(existing).withColumnRenamed(
        "first_seen", "known_since"
    )
    joined = join_null_safe(
        merge_first_seen_profiles(incoming), existing, FIRST_SEEN_KEY, "left"
    )
    return joined.filter("known_since IS NULL OR first_seen < known_since").drop(
        "known_since"
    )


def resolve_profiles(profiles: DataFrame) -> DataFrame:
    """Filter deduplicated profiles to each user's preferred source log, returned as ``origin``."""
    return _prefer_feed(profiles).selectExpr(
        "user_id", *ATTRIBUTES, "service AS origin"
    )


def get_distinct_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return every distinct profile per user, with its source log as ``origin``."""
    return resolve_profiles(get_first_seen_profiles(feed, messages))


def latest_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's latest profile and their number of distinct ``profiles``.

    Ties are broken by latest load time, then by greatest attribute values, so the result does not
    depend on row order.
    """
    grouped = union_service_logs(feed, messages).groupBy(*FIRST_SEEN_KEY)
    # Pack both timestamps into one number, because max over a struct would make Spark sort the
    # whole log. 10^20 exceeds the difference between any two timestamps in microseconds.
    recency_sql = (
        "CAST(unix_micros(time) AS decimal(19)) * 1e20BD + unix_micros(loaded_at)"
    )
    profiles = grouped.agg(
        F.max("time").alias("time"), F.expr(f"max({recency_sql}) AS recency")
    )
    latest = (
        _prefer_feed(profiles)
        .groupBy("user_id", "service")
        .agg(
            F.expr(f"max(struct(recency, {_ATTRIBUTE_LIST}, time)) AS row"),
            count_rows("profiles"),
        )
    )
    return latest.selectExpr(
        "user_id",
        *(f"row.{name}" for name in ATTRIBUTES),
        "service AS origin",
        "row.time AS profile_time",
        "profiles",
    )


def build_profile_history(events: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 profile versions with contiguous, non-overlapping validity periods.

    If a user has conflicting profiles at one timestamp, the greatest is kept. Changes are detected
    within each 15-minute slot and then merged across slots, so even a single day of a bot whose
    profile changes constantly is sorted by many tasks.
    """
    runs = materialize(_runs_within_slots(_find_candidate_changes(events)))
    user_window = Window.partitionBy("user_id").orderBy("slot_start")
    earlier_slots = user_window.rowsBetween(Window.unboundedPreceding, -1)
    later_slots = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("slot_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A slot's first run does not start a new version if it matches the user's previous profile.
    is_continuation = (
        F.lag("closing_profile").over(user_window).eqNullSafe(F.col("profile"))
    )
    slots = (
        runs.filter("run = 1")
        .withColumn("continues", is_continuation)
        .select(
            "user_id",
            "slot_start",
            "continues",
            F.expr("sum(runs - int(continues))")
            .over(earlier_slots)
            .alias("earlier_versions"),
            F.expr("min(if(continues, next_time, time))")
            .over(later_slots)
            .alias("next_change"),
        )
    )
    versions = runs.join(slots, ["user_id", "slot_start"]).filter(
        "run > 1 OR NOT continues"
    )
    return versions.selectExpr(
        "user_id",
        "int(coalesce(earlier_versions, 0) + run - int(continues)) AS version",
        "profile.*",
        "time AS valid_from",
        "coalesce(next_time, next_change) AS valid_to",
    )


def _prefer_feed(profiles: DataFrame) -> DataFrame:
    has_feed_profile = F.expr(f"bool_or({IS_FEED}) OVER (PARTITION BY user_id)")
    return profiles.withColumn("in_feed", has_feed_profile).filter(
        f"{IS_FEED} OR NOT in_feed"
    )


def _find_candidate_changes(events: DataFrame) -> DataFrame:
    """Return the timestamps at which a profile may have changed, with the profile at each.

    Nearly every user-day has a single profile, so its first timestamp is sufficient. Only user-days
    with several profiles need row-level inspection; false positives in that filter are harmless.
    """
    user_day_keys = ["user_id", "event_date"]
    profile_events = events.select("user_id", to_event_date(), "time", *ATTRIBUTES)
    daily_profiles = materialize(
        profile_events.groupBy(*user_day_keys, *ATTRIBUTES)
        .agg(F.min("time").alias("time"))
        .withColumn(
            "mixed", F.expr("count(*) OVER (PARTITION BY user_id, event_date) > 1")
        )
    )
    multi_profile_rows = (
        probably_among(
            profile_events, daily_profiles.filter("mixed").select(*user_day_keys)
        )
        .groupBy(*user_day_keys, "time")
        .agg(F.expr(f"max({_PROFILE_STRUCT}) AS profile"))
    )
    single_profile_rows = daily_profiles.filter("NOT mixed").selectExpr(
        *user_day_keys, "time", f"{_PROFILE_STRUCT} AS profile"
    )
    return single_profile_rows.unionByName(multi_profile_rows)


def _runs_within_slots(observations: DataFrame) -> DataFrame:
    """Return one numbered row per run of consecutive identical profiles within a user's slot."""
    slot_profiles = observations.select("user_id", to_slot_start(), "time", "profile")
    slot_window = Window.partitionBy("user_id", "slot_start").orderBy("time")
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = slot_profiles.withColumn(
        "previous", F.lag("profile").over(slot_window)
    )
    return with_previous.filter("NOT previous <=> profile").select(
        *slot_profiles.columns,
        F.row_number().over(slot_window).alias("run"),
        F.lead("time").over(slot_window).alias("next_time"),
        F.count("*").over(full_slot_window).alias("runs"),
        F.last("profile").over(full_slot_window).alias("closing_profile"),
    )
