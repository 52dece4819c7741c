"""Streaming jobs match the batch results regardless of arrival order or point of failure."""

import json
import random
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from feedgauge.functions.periods import utc
from feedgauge.queries import (
    experiments_sql,
    inputs,
    monitoring_sql,
    streams_sql,
    warehouse_sql,
)
from feedgauge.session import STREAM_SETTINGS
from feedgauge.sources.logs import LOG_SCHEMAS
from feedgauge.sources.tables import Table
from feedgauge.streaming import archive, closing_slots, live_cube, live_metrics
from feedgauge.streaming.experiment_monitor import ExperimentMonitor
from feedgauge.streaming.replay import replay, replay_in_place
from tests import odd_tables
from tests.support import (
    Stop,
    make_feed_row,
    assert_rows_equal,
    rows,
    run_sql,
    make_message_row,
    session_settings,
    run_cases_concurrently,
    stop_after,
)

JOBS = {
    "feed_slots": (live_metrics.FeedSlots, monitoring_sql.FEED_SLOT_METRICS),
    "daily_kpis": (live_metrics.DailyKpis, streams_sql.DAILY_KPIS),
    "shared_audience": (live_metrics.SharedAudience, streams_sql.SHARED_AUDIENCE),
    "message_activity": (
        live_cube.MessageActivity,
        warehouse_sql.USER_MESSAGE_ACTIVITY,
    ),
    "cube": (live_cube.DailyCube, warehouse_sql.CUBE_ALL_DAYS),
    "closed_slots": (closing_slots.ClosedSlots, streams_sql.CLOSED_SLOTS),
    "alerts": (closing_slots.SlotAlerts, streams_sql.LIVE_ALERTS),
    "archive": (
        archive.FeedArchive,
        f"SELECT * EXCLUDE (loaded_at) FROM ({streams_sql.DISTINCT_FEED_EVENTS})",
    ),
    "monitor": (
        partial(ExperimentMonitor, pairs=inputs.RANKER_PAIRS, period=inputs.AB_WEEK),
        experiments_sql.LINEARIZED_TEST,
    ),
}


class StreamSourceHarness:
    """Writes test events to streaming source directories and runs jobs against them."""

    def __init__(self, base_dir):
        self.folders = {service: base_dir / service for service in LOG_SCHEMAS}
        self.deliveries = 0

    def deliver(self, *events):
        self.deliveries += 1
        for service, source_dir in self.folders.items():
            service_events = [
                event for event in events if ("action" in event) == (service == "feed")
            ]
            odd_tables.write_parquet(
                source_dir / f"{self.deliveries}.parquet",
                service_events,
                LOG_SCHEMAS[service],
            )

    def drain(self, job):
        job.follow(
            {name: str(source_dir) for name, source_dir in self.folders.items()}
        ).awaitTermination()
        return job.read()


@pytest.fixture
def inbox(tmp_path):
    return StreamSourceHarness(tmp_path)


def run_with_a_repeated_batch(spark, parent, name):
    """Stream the edge-case logs in three batches, failing and restarting before the second commits."""
    make_job, base_dir = JOBS[name][0], parent / name
    tables = odd_tables.build_tables()
    inbox = StreamSourceHarness(base_dir)
    events = tables["feed_actions"] + tables["message_actions"]
    random.Random(0).shuffle(events)
    job = make_job(spark, str(base_dir / "job"))
    if job.needs_load_order:
        events.sort(key=lambda event: event["loaded_at"])
    inbox.deliver(*events[:1100])
    inbox.drain(job)
    inbox.deliver(*events[1100:2200])
    with stop_after(job, "publish"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inbox.drain(job)
    inbox.deliver(*events[2200:])
    job = make_job(spark, str(base_dir / "job"))
    inbox.drain(job)
    job.finish()
    return job.read().toArrow()


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("interrupted")
    return run_cases_concurrently(
        partial(run_with_a_repeated_batch, spark, base_dir), JOBS
    )


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batch_retry_and_arrival_order(
    interrupted_runs, datasets, name
):
    expected = run_sql(JOBS[name][1], datasets["odd"])
    assert_rows_equal(
        interrupted_runs[name].result().select(expected.column_names), expected
    )


@pytest.mark.parametrize("writes", [1, 2])
def test_interrupted_upsert_is_applied_exactly_once(spark, inbox, tmp_path, writes):
    def make_job():
        return live_metrics.FeedSlots(spark, str(tmp_path / "job"))

    inbox.deliver(
        make_feed_row(1, "2023-01-02 10:00"), make_feed_row(1, "2023-01-02 11:00")
    )
    inbox.drain(make_job())
    inbox.deliver(
        make_feed_row(1, "2023-01-02 11:01"), make_feed_row(2, "2023-01-02 11:02")
    )
    with stop_after(Table, "replace_partitions", writes), pytest.raises(
        StreamingQueryException
    ):
        inbox.drain(make_job())
    if writes == 2:
        # A failure during the partition overwrite leaves only part of the day's data.
        target = make_job().target
        target.replace_partitions(target.read().filter("views > 1"))
    assert rows(inbox.drain(make_job()), "users", "views") == [(1, 1), (2, 3)]


def test_watermark_bounds_state_and_drops_only_older_rows(spark, inbox, tmp_path):
    job = live_metrics.DailyKpis(
        spark, str(tmp_path / "job"), forget_after=timedelta(days=2)
    )
    inbox.deliver(
        make_feed_row(1, "2023-01-01"),
        make_feed_row(1, "2023-01-08"),
        make_feed_row(1, "2023-01-10 23:00"),
    )
    inbox.drain(job)
    inbox.deliver(
        make_feed_row(2, "2023-01-01"),
        make_feed_row(2, "2023-01-08 23:01"),
        make_feed_row(1, "2023-01-08 23:01"),
    )
    daily_kpis = rows(inbox.drain(job), "event_date", "feed_dau", "views")
    assert [(day.day, *counts) for day, *counts in daily_kpis] == [
        (1, 1, 1),
        (8, 2, 3),
        (10, 1, 1),
    ]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "job" / "checkpoint")
    )
    assert min(rows(state_df, "key.slot_start")) == (utc("2023-01-08"),)


def test_state_partitions_are_capped_at_local_core_count(spark, inbox, tmp_path):
    inbox.deliver(make_feed_row(1, "2023-01-02"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        inbox.drain(live_metrics.FeedSlots(spark, str(tmp_path / "job")))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    metadata_df = spark.read.format("state-metadata").load(
        str(tmp_path / "job" / "checkpoint")
    )
    assert rows(metadata_df, "numPartitions") == [
        (spark.sparkContext.defaultParallelism,)
    ]


def test_late_profile_updates_cube_for_later_days(spark, inbox, tmp_path):
    job = live_cube.DailyCube(spark, str(tmp_path / "job"))
    later_day_filter = (
        "dimension = 'os' AND event_date = '2023-01-09' AND messages_sent = 1"
    )
    inbox.deliver(make_message_row(1, 2, "2023-01-09", os="from messages"))
    assert rows(inbox.drain(job).filter(later_day_filter), "dimension_value") == [
        ("from messages",)
    ]
    inbox.deliver(make_feed_row(1, "2023-01-02", os="from the feed"))
    assert rows(inbox.drain(job).filter(later_day_filter), "dimension_value") == [
        ("from the feed",)
    ]


def test_slot_closes_once_both_logs_are_loaded_past_grace_period(
    spark, inbox, tmp_path
):
    job = closing_slots.ClosedSlots(spark, str(tmp_path / "job"))

    def process_events(*events):
        inbox.deliver(*events)
        return rows(inbox.drain(job), "slot_start", "views")

    clock_skewed_event = make_feed_row(
        3, "2023-01-02 15:00", loaded_at="2023-01-02 10:05"
    )
    later_message = make_message_row(1, 2, "2023-01-02 12:00")
    assert (
        process_events(
            make_feed_row(1, "2023-01-02 10:00"), clock_skewed_event, later_message
        )
        == []
    )
    on_time_event = make_feed_row(2, "2023-01-02 10:01", loaded_at="2023-01-02 10:30")
    late_event = make_feed_row(4, "2023-01-02 10:02", loaded_at="2023-01-02 10:30:01")
    expected = [(utc("2023-01-02 10:00"), 2)]
    assert (
        process_events(on_time_event, late_event, make_feed_row(1, "2023-01-02 10:31"))
        == expected
    )
    out_of_order_event = make_feed_row(5, "2023-01-02 10:03")
    assert process_events(out_of_order_event) == expected
    assert rows(job.late_rows.read(), "user_id") == [(4,), (5,)]


def test_quarter_hour_batches_emit_alerts_at_each_slot_end(
    spark, datasets, inbox, tmp_path
):
    tables = odd_tables.build_tables()
    events = tables["feed_actions"] + tables["message_actions"]
    job = closing_slots.SlotAlerts(spark, str(tmp_path / "job"))
    slot_ends = [
        utc(f"2023-02-22 {time_of_day}") for time_of_day in ("11:30", "11:45", "12:00")
    ]
    for start, end in pairwise([utc("2022-01-01"), *slot_ends]):
        inbox.deliver(*(event for event in events if start < event["loaded_at"] <= end))
        inbox.drain(job)
        job.close_before(end)
    query = f"SELECT * FROM ({streams_sql.LIVE_ALERTS}) WHERE slot_start < '2023-02-22 12:00'"
    expected = run_sql(query, datasets["odd"])
    assert_rows_equal(job.read().select(expected.column_names), expected)
    assert max(rows(job.read(), "slot_start")) >= (slot_ends[0],)


def test_monitor_publishes_after_every_batch(spark, inbox, tmp_path):
    job = ExperimentMonitor(spark, str(tmp_path / "job"), [(1, 2)], inputs.AB_WEEK)
    assert rows(job.read(), "n_control", "control_ctr") == [(0, None)]
    for action in ("view", "like"):
        inbox.deliver(make_feed_row(1, "2023-01-02", action))
        inbox.drain(job)
    assert rows(job.target.read(), "batch_id", "n_control", "control_ctr") == [
        (0, 1, 0),
        (1, 1, 1),
    ]


def test_slots_are_emitted_once_watermark_passes_slot_end(spark, inbox, tmp_path):
    job = closing_slots.WatermarkedSlots(
        spark, str(tmp_path / "job"), timedelta(minutes=10)
    )

    def process_events(*events):
        inbox.deliver(*events)
        return rows(inbox.drain(job), "users", "views", "likes")

    assert (
        process_events(
            make_feed_row(1, "2023-01-02 10:00"), make_feed_row(1, "2023-01-02 10:24")
        )
        == []
    )
    delayed_events = [
        make_feed_row(1, "2023-01-02 10:14"),
        make_feed_row(2, "2023-01-02 10:14", "like"),
    ]
    assert process_events(*delayed_events, make_feed_row(1, "2023-01-02 10:26")) == [
        (2, 2, 1)
    ]


def test_multi_file_log_is_replayed_without_copying(spark, inbox, tmp_path):
    for user in range(4):
        inbox.deliver(make_feed_row(user % 3, "2023-01-02"))
    job = live_metrics.FeedSlots(spark, str(tmp_path / "job"))
    replayed_df = replay_in_place(
        job, {"feed": str(inbox.folders["feed"])}, files_per_batch=2
    )
    assert rows(replayed_df, "users", "views") == [(3, 4)]
    assert not (tmp_path / "job" / "inbox").exists()
    assert (tmp_path / "job" / "checkpoint" / "commits" / "1").exists()


def test_interrupted_replay_resumes(spark, inbox, tmp_path):
    inbox.deliver(
        *(make_feed_row(1, f"2023-01-02 10:0{minute}") for minute in range(6))
    )
    locations = {"feed": str(inbox.folders["feed"])}
    job = live_metrics.FeedSlots(spark, str(tmp_path / "job"))
    with stop_after(job, "transform", calls=2), pytest.raises(Stop):
        replay(job, locations, 2)
    assert rows(job.read(), "views") == [(3,)]
    assert rows(
        replay(live_metrics.FeedSlots(spark, job.folder), locations, 2), "views"
    ) == [(6,)]


def test_replay_follows_load_order_regardless_of_file_count(spark, inbox, tmp_path):
    for hour in (13, 12, 11, 10):
        inbox.deliver(make_feed_row(1, "2023-01-02", loaded_at=f"2023-01-02 {hour}:00"))
    job = archive.FeedArchive(spark, str(tmp_path / "job"))
    replayed_df = replay(job, {"feed": str(inbox.folders["feed"])}, 2)
    assert rows(replayed_df, "loaded_at") == [(utc("2023-01-02 10:00"),)]
    with pytest.raises(ValueError, match="load order"):
        replay_in_place(
            closing_slots.ClosedSlots(spark, str(tmp_path / "other")), {}, 1
        )


def test_unconfigured_session_uses_rocksdb_state_store(spark, inbox, tmp_path):
    unconfigured_session = spark.newSession()
    for name in STREAM_SETTINGS:
        unconfigured_session.conf.unset(name)
    inbox.deliver(make_feed_row(1, "2023-01-02"))
    inbox.drain(live_metrics.FeedSlots(unconfigured_session, str(tmp_path / "job")))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert all(
        unconfigured_session.conf.get(name, None) is None for name in STREAM_SETTINGS
    )


@pytest.mark.parametrize("column", ["action", "user_id", "time"])
def test_stream_fails_when_later_file_is_missing_a_column(
    spark, inbox, tmp_path, column
):
    job = live_metrics.FeedSlots(spark, str(tmp_path / "job"))
    inbox.deliver(make_feed_row(1, "2023-01-02", action=None))
    inbox.drain(job)
    schema = {
        name: data_type
        for name, data_type in LOG_SCHEMAS["feed"].items()
        if name != column
    }
    odd_tables.write_parquet(
        inbox.folders["feed"] / "cut.parquet", [make_feed_row(2, "2023-01-02")], schema
    )
    with pytest.raises(StreamingQueryException, match=f"lacks the column {column}"):
        inbox.drain(job)
    assert rows(job.read(), "users") == [(1,)]


def test_late_row_rewrites_only_cube_partitions_for_its_user(spark, inbox, tmp_path):
    job = live_cube.DailyCube(spark, str(tmp_path / "job"))

    def process_and_get_rewritten_days(*events):
        existing_files = set(tmp_path.glob("job/target/*/*.parquet"))
        inbox.deliver(*events)
        inbox.drain(job)
        new_files = set(tmp_path.glob("job/target/*/*.parquet")) - existing_files
        return sorted(path.parent.name[-2:] for path in new_files)

    history = [make_feed_row(1, f"2023-01-0{day} 18:00") for day in range(1, 9)]
    assert (
        len(
            process_and_get_rewritten_days(
                *history, make_message_row(1, 3, "2023-01-06")
            )
        )
        == 8
    )
    assert process_and_get_rewritten_days(
        make_feed_row(2, "2023-01-01 13:00"), make_feed_row(1, "2023-01-01 13:00")
    ) == ["01"]
    assert process_and_get_rewritten_days(make_feed_row(3, "2023-01-02")) == [
        "02",
        "06",
    ]


def test_monitor_processes_only_units_in_current_batch(spark, inbox, tmp_path):
    job = ExperimentMonitor(spark, str(tmp_path / "job"), [(1, 2)], inputs.AB_WEEK)
    batch_sizes = []
    job.publish = lambda batch_df, batch_id: batch_sizes.append(len(batch_df.collect()))
    for users in (range(50), [7]):
        inbox.deliver(*(make_feed_row(user, "2023-01-02") for user in users))
        inbox.drain(job)
    assert batch_sizes == [100, 2]


def test_small_batch_reads_only_matching_time_ranges_from_archive(
    spark, inbox, tmp_path, capsys
):
    job = archive.FeedArchive(spark, str(tmp_path / "job"))
    inbox.deliver(
        *(make_feed_row(hour, f"2023-01-02 {hour:02d}:05") for hour in range(24))
    )
    archived_df = inbox.drain(job)
    matched_df = job.archived_near(archived_df.filter("user_id IN (3, 20)"))
    assert rows(matched_df, "user_id") == [(3,), (20,)]
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(time" in capsys.readouterr().out
    for path in archived_df.inputFiles():
        users = spark.read.parquet(path).select("user_id").collect()
        assert users == sorted(users)


def test_watermarks_are_per_service_and_closed_slots_do_not_reopen(
    spark, inbox, tmp_path
):
    def make_job():
        return closing_slots.WatermarkedSlots(spark, str(tmp_path / "job"))

    inbox.deliver(
        make_feed_row(1, "2023-01-02"),
        make_feed_row(1, "2023-01-02 00:30"),
        make_message_row(1, 2, "2023-01-02"),
    )
    with stop_after(Table, "insert_new"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inbox.drain(make_job())
    inbox.deliver(
        make_feed_row(2, "2023-01-02"),
        make_message_row(2, 1, "2023-01-02"),
        make_message_row(1, 2, "2023-01-03"),
    )
    assert rows(inbox.drain(make_job()), "service", "users") == [
        ("feed", 1),
        ("message", 2),
    ]


def test_user_is_counted_once_when_batches_share_a_timestamp(spark, inbox, tmp_path):
    def make_job():
        return live_metrics.FeedSlots(spark, str(tmp_path / "job"))

    def fail_publish(batch_df, batch_id):
        raise Stop

    inbox.deliver(make_feed_row(1, "2023-01-02"))
    inbox.drain(make_job())
    inbox.deliver(make_feed_row(1, "2023-01-02"), make_feed_row(2, "2023-01-02"))
    failing_job = make_job()
    failing_job.publish = fail_publish
    with pytest.raises(StreamingQueryException, match="Stop"):
        inbox.drain(failing_job)

    # Edit the checkpoint so the pending batch has the same timestamp as the first batch.
    offsets_dir = tmp_path / "job/checkpoint/offsets"
    first_log, second_log = ((offsets_dir / name).read_text() for name in "01")
    timestamps = [
        str(json.loads(log.splitlines()[1])["batchTimestampMs"])
        for log in (second_log, first_log)
    ]
    (offsets_dir / "1").write_text(second_log.replace(*timestamps))
    (offsets_dir / ".1.crc").unlink()
    assert rows(inbox.drain(make_job()), "users", "views") == [(2, 3)]
