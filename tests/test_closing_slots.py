"""Tests for the read cost and watermark advancement of ``ClosedSlots``."""

from feedgauge.functions.periods import utc
from feedgauge.operators.events import union_service_logs
from feedgauge.streaming.closing_slots import ClosedSlots
from tests.support import (
    make_feed_row,
    make_large_feed_df,
    make_feed_df,
    make_messages_df,
    rows,
    make_message_row,
    task_metrics,
)


def test_batch_is_not_reread_from_journal(spark, tmp_path):
    job = ClosedSlots(spark, str(tmp_path / "job"))
    with task_metrics(spark, tmp_path / "events") as tasks:
        job.publish(
            union_service_logs(
                make_large_feed_df(spark, 9000), make_messages_df(spark)
            ),
            0,
        )
    # The batch is read once for the journal and once for the table of late rows.
    assert sum(task["read"] for task in tasks) <= 2 * 9000
    job.finish()
    assert sum(views for (views,) in rows(job.read(), "views")) == 9000


def test_empty_and_late_only_batches_do_not_close_slots(spark, tmp_path):
    job = ClosedSlots(spark, str(tmp_path / "job"))

    def publish_and_read(batch_id, feed=(), messages=()):
        job.publish(
            union_service_logs(
                make_feed_df(spark, feed), make_messages_df(spark, messages)
            ),
            batch_id,
        )
        return rows(job.read(), "os", "slot_start", "users", "views")

    duplicate_views = [make_feed_row(1, "1969-12-31 23:50", os=None)] * 2
    late_messages = [
        make_message_row(1, None, "1969-12-31 23:50", loaded_at="1970-01-02")
    ] * 2
    assert publish_and_read(0) == []
    assert (
        publish_and_read(
            1, [*duplicate_views, make_feed_row(1, "1970-01-01 01:00", action=None)]
        )
        == []
    )
    assert publish_and_read(2, messages=late_messages) == []
    expected = [(None, utc("1969-12-31 23:45"), 1, 2)]
    assert (
        publish_and_read(3, messages=[make_message_row(1, None, "1970-01-01 01:00")])
        == expected
    )
    assert rows(job.late_rows.read(), "batch_id", "receiver_id") == [(2, None)] * 2
