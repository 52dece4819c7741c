"""Test the data the streaming cube reads when processing a micro-batch."""

from feedgauge.operators.events import union_service_logs
from feedgauge.streaming.live_cube import DailyCube
from tests.support import (
    make_feed_row,
    make_feed_df,
    make_messages_df,
    rows,
    make_message_row,
    task_metrics,
)


def publish(job, batch_id, feed=(), messages=()):
    events = union_service_logs(
        make_feed_df(job.spark, feed), make_messages_df(job.spark, messages)
    )
    job.publish(events, batch_id)


def test_batch_is_read_from_journal_at_most_three_times(spark, tmp_path):
    job = DailyCube(spark, str(tmp_path / "job"))
    publish(job, 0, [make_feed_row(0, "2023-01-01")])
    pairs = [(sender, receiver) for sender in range(40) for receiver in range(40)]
    feed = [make_feed_row(1, "2023-01-02")]
    messages = [make_message_row(*pair, "2023-01-02") for pair in pairs]
    with task_metrics(spark, tmp_path / "events") as tasks:
        publish(job, 1, feed, messages)
    # One scan for the batch's users, and at most one for each service's activity.
    assert sum(task["read"] for task in tasks) < 3.2 * len(pairs)
    by_os = job.read().filter("dimension = 'os'")
    assert rows(by_os, "views", "users_sent") == [(1, 0), (1, len(pairs))]


def test_preserves_profiles_for_recipients_and_earlier_batches(spark, tmp_path):
    job = DailyCube(spark, str(tmp_path / "job"))
    null_profile = dict.fromkeys(("gender", "age", "os"))
    publish(
        job,
        0,
        [
            make_feed_row(1, "2023-01-01", os="a"),
            make_feed_row(2, "2023-01-02", os="b"),
        ],
    )
    publish(job, 1)
    messages = [
        make_message_row(3, receiver, "2023-01-02", **null_profile)
        for receiver in (1, 1, 4, None)
    ]
    publish(job, 2, messages=messages)
    publish(job, 3, messages=[make_message_row(4, None, "2023-01-01", os="c")])
    day_df = job.read().filter("dimension = 'os' AND event_date = '2023-01-02'")
    assert rows(
        day_df, "dimension_value", "views", "messages_sent", "messages_received"
    ) == [("0", 0, 3, 0), ("a", 0, 0, 2), ("b", 1, 0, 0), ("c", 0, 0, 1)]
