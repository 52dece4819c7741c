"""Daily and lifetime activity aggregates per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import union_by_name
from feedgauge.functions.measures import (
    count_likes,
    count_messages,
    count_rows,
    count_views,
    sum_columns,
)
from feedgauge.functions.periods import to_event_date
from feedgauge.sources.schemas import CUBE_MEASURES

USER_DAY_KEY = ("event_date", "user_id")
MESSAGE_MEASURES = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)


def aggregate_feed_activity(feed: DataFrame) -> DataFrame:
    """Count views and likes per day and user."""
    return feed.groupBy(to_event_date(), "user_id").agg(count_views(), count_likes())


def aggregate_daily_contacts(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per day, sender and recipient."""
    return messages.groupBy(to_event_date(), "user_id", "receiver_id").agg(
        count_rows("messages")
    )


def aggregate_contact_activity(contacts: DataFrame) -> DataFrame:
    """Count messages and distinct contacts, sent and received, per day and user.

    ``contacts`` is the output of ``aggregate_daily_contacts``. A self-addressed message counts as
    both sent and received. A message with a null recipient is excluded from all measures but
    still produces a row for its sender.
    """
    return (
        _explode_contact_roles(contacts)
        .groupBy(*USER_DAY_KEY)
        .agg(*sum_columns(*MESSAGE_MEASURES))
    )


def aggregate_message_activity(messages: DataFrame) -> DataFrame:
    """Compute ``aggregate_contact_activity`` directly from the message log."""
    return aggregate_contact_activity(aggregate_daily_contacts(messages))


def combine_activity(feed_activity: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute the six daily cube measures for each user who was active or received a message."""
    combined = union_by_name([feed_activity, _explode_contact_roles(contacts)])
    return combined.groupBy(*USER_DAY_KEY).agg(*sum_columns(*CUBE_MEASURES))


def user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``combine_activity`` directly from the feed and message logs."""
    return combine_activity(
        aggregate_feed_activity(feed), aggregate_daily_contacts(messages)
    )


def compute_user_totals(events: DataFrame) -> DataFrame:
    """Compute each user's first and last event times, active dates, views, likes and messages.

    Events are pre-aggregated by user and day, so each user's group has at most one row per day.
    """
    daily_totals = events.groupBy("user_id", to_event_date()).agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        count_views(),
        count_likes(),
        count_messages(),
    )
    return daily_totals.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.expr("sort_array(collect_list(event_date)) AS active_dates"),
        *sum_columns("views", "likes", "messages"),
    )


def merge_user_totals(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge two ``compute_user_totals`` results computed from disjoint sets of events."""
    return (
        existing_totals.alias("known")
        .join(new_totals.alias("fresh"), "user_id", "full")
        .selectExpr(
            "user_id",
            "least(known.first_seen, fresh.first_seen) AS first_seen",
            "greatest(known.last_seen, fresh.last_seen) AS last_seen",
            "sort_array(array_union(coalesce(known.active_dates, array()),"
            " coalesce(fresh.active_dates, array()))) AS active_dates",
            *(
                f"coalesce(known.{name}, 0) + coalesce(fresh.{name}, 0) AS {name}"
                for name in ("views", "likes", "messages")
            ),
        )
    )


def _explode_contact_roles(contacts: DataFrame) -> DataFrame:
    # Emitting a sender row and a recipient row per contact turns the distinct counts into sums.
    # Sums are partially aggregated before the shuffle, even when a recipient is a hot key.
    roles = contacts.selectExpr(
        "event_date",
        "if(receiver_id IS NULL, 0, messages) AS delivered",
        "if(receiver_id IS NULL, 0, 1) AS contacts",
        "stack(2, true, user_id, false, receiver_id) AS (is_sender, user_id)",
    )
    return roles.filter("user_id IS NOT NULL").selectExpr(
        *USER_DAY_KEY,
        "if(is_sender, delivered, 0) AS messages_sent",
        "if(is_sender, contacts, 0) AS users_sent",
        "if(is_sender, 0, delivered) AS messages_received",
        "if(is_sender, 0, contacts) AS users_received",
    )
