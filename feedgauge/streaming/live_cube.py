"""Streaming alternatives to the daily loads of the cube and its per-user message measures.

Distinct contacts and changing profiles cannot be maintained as running sums. These jobs store
each batch's partial aggregates in a journal and recompute the affected days, using the same
operators as the batch jobs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.frames import probably_among, union_by_name
from feedgauge.functions import measures
from feedgauge.functions.measures import IS_FEED, IS_MESSAGE, MESSAGE
from feedgauge.functions.periods import DAY, to_event_date, to_seconds
from feedgauge.operators import activity, cube
from feedgauge.operators.profiles import (
    ATTRIBUTES,
    FIRST_SEEN_KEY,
    merge_first_seen_profiles,
    find_new_or_earlier_profiles,
)
from feedgauge.runtime import cached, write_with_metrics
from feedgauge.sources.schemas import CUBE, PROFILE_OBSERVATIONS
from feedgauge.sources.tables import Table
from feedgauge.streaming.job import StreamJob, collect_event_dates
from feedgauge.streaming.sinks import Journal, make_batch_writer

_CONTACTS_SCHEMA = dict.fromkeys(("user_id", "receiver_id", "messages"), "bigint")
_OBSERVATIONS_SCHEMA = {**PROFILE_OBSERVATIONS, "batch_id": "bigint"}


class MessageActivity(StreamJob):
    """Counts messages and distinct contacts, sent and received, per day and user."""

    services = (MESSAGE,)
    columns = ("user_id", "receiver_id", "time")
    schema = {
        "event_date": "date",
        **dict.fromkeys(("user_id", *activity.MESSAGE_MEASURES), "bigint"),
    }

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._journal = Journal(spark, f"{job_dir}/journal", _CONTACTS_SCHEMA)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self._journal.record(
            activity.aggregate_daily_contacts(batch_df), batch_id
        )
        contacts_df = _aggregate_contacts(self._journal.read(days))
        self.target.replace_partitions(activity.aggregate_contact_activity(contacts_df))


class DailyCube(StreamJob):
    """Maintains the cube for every day, using profiles as of that day's daily run.

    A batch rewrites the days it contains, plus the active days of users whose profiles it changed.
    """

    columns = ("user_id", "receiver_id", "time", "action", *ATTRIBUTES)
    schema = CUBE
    summary = True

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        journal_schema = {
            **_OBSERVATIONS_SCHEMA,
            **_CONTACTS_SCHEMA,
            "views": "bigint",
            "likes": "bigint",
        }
        self._journal = Journal(spark, f"{job_dir}/journal", journal_schema)
        self._sightings = Table(
            spark, f"{job_dir}/sightings", _OBSERVATIONS_SCHEMA, ("batch_id",)
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        partials_df = batch_df.groupBy(
            to_event_date(), *FIRST_SEEN_KEY, "receiver_id"
        ).agg(
            measures.count_views(),
            measures.count_likes(),
            measures.count_messages(),
            F.min("time").alias("first_seen"),
        )
        days = self._journal.record(partials_df, batch_id)
        # Cache the batch's users: three steps need them, and they are far fewer than its journal rows.
        with cached(
            _get_user_observations(self._journal.batch(batch_id))
        ) as batch_users_df:
            min_effective_day = self._note_new_profiles(
                batch_users_df.filter("service IS NOT NULL"), batch_id
            )
            journal_df = self._journal.read(
                days + self._reprofiled_days(batch_id, days, min_effective_day)
            )
            user_days_df = activity.combine_activity(
                journal_df.filter(IS_FEED).select(
                    *activity.USER_DAY_KEY, "views", "likes"
                ),
                _aggregate_contacts(journal_df.filter(IS_MESSAGE)),
            )
            participants_df = union_by_name(
                [
                    batch_users_df,
                    _explode_participants(
                        journal_df.filter(F.col("batch_id") != batch_id)
                    ),
                ]
            )
            observations_df = probably_among(
                self._sightings.read(), participants_df.select("user_id")
            )
            periods_df = cube.compute_profile_validity_periods(
                merge_first_seen_profiles(observations_df)
            )
            self.target.replace_partitions(
                cube.build_historical_cube(user_days_df, periods_df)
            )

    def _note_new_profiles(self, observations_df: DataFrame, batch_id: int) -> date:
        """Store the observations that are new or that give a profile an earlier effective date.

        Returns their earliest effective date, or ``date.max`` if there are none.
        """
        # Round observations first visible to the same daily run to the same timestamp.
        epoch_day = F.unix_date(cube.first_effective_day()).cast("bigint")
        rounded_time = F.timestamp_seconds(
            epoch_day * to_seconds(DAY) + to_seconds(cube.DAILY_RUN_DELAY)
        )
        observations_df = observations_df.withColumn("first_seen", rounded_time)
        existing_df = self._sightings.read().filter(F.col("batch_id") < batch_id)
        new_profiles_df = find_new_or_earlier_profiles(
            observations_df,
            probably_among(existing_df, observations_df.select("user_id")),
        )
        min_effective_day = F.min(cube.first_effective_day()).alias("first")
        return (
            write_with_metrics(
                new_profiles_df,
                make_batch_writer(self._sightings, batch_id),
                min_effective_day,
            )["first"]
            or date.max
        )

    def _reprofiled_days(
        self, batch_id: int, batch_days: list[date], min_effective_day: date
    ) -> list[date]:
        """Return the days outside ``batch_days`` on which a user was active under a new profile."""
        candidate_days = [
            day
            for day in self._journal.days()
            if day >= min_effective_day and day not in batch_days
        ]
        if not candidate_days:
            return []
        from_day = cube.first_effective_day().alias("from_day")
        new_profiles_df = self._sightings.read([batch_id]).select("user_id", from_day)
        active_df = probably_among(
            _explode_participants(self._journal.read(candidate_days)),
            new_profiles_df.select("user_id"),
        )
        return collect_event_dates(
            active_df.distinct()
            .join(new_profiles_df, "user_id")
            .filter("event_date >= from_day")
        )


def _get_user_observations(partials_df: DataFrame) -> DataFrame:
    """Return each actor's earliest observations, plus a row with only ``user_id`` per recipient."""
    observation_cols = (*ATTRIBUTES, "service", "first_seen")
    participants_df = partials_df.selectExpr(
        *observation_cols,
        "stack(2, true, user_id, false, receiver_id) AS (is_actor, user_id)",
    )
    actor_exprs = (f"if(is_actor, {name}, NULL) AS {name}" for name in observation_cols)
    return merge_first_seen_profiles(
        participants_df.selectExpr("user_id", *actor_exprs)
    )


def _explode_participants(partials_df: DataFrame) -> DataFrame:
    return partials_df.selectExpr(
        "event_date", "explode(array(user_id, receiver_id)) AS user_id"
    )


def _aggregate_contacts(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*activity.USER_DAY_KEY, "receiver_id").agg(
        *measures.sum_columns("messages")
    )
