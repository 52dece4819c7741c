"""Tests for the I/O and shuffle cost of ingesting a batch into the archive."""

import pytest

from feedgauge import skew
from feedgauge.functions.periods import utc
from feedgauge.streaming.archive import FeedArchive
from tests.support import (
    make_feed_row,
    assert_rows_equal,
    make_large_feed_df,
    make_feed_df,
    rows,
    session_settings,
    task_metrics,
)


def test_batch_is_shuffled_once(spark, tmp_path):
    job = FeedArchive(spark, str(tmp_path / "job"))
    feed_df = make_large_feed_df(spark, 40_000)
    job.publish(feed_df.filter("post_id < 10000"), 0)
    redelivered_df = feed_df.filter("post_id BETWEEN 9900 AND 10100").selectExpr(
        "* EXCEPT (loaded_at)", "loaded_at + INTERVAL 1 HOUR AS loaded_at"
    )
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        task_metrics(spark, tmp_path / "events") as tasks,
    ):
        job.publish(redelivered_df.unionByName(feed_df.filter("post_id >= 10000")), 1)
    assert sum(task["sent"] for task in tasks) < 1.3 * 30_000
    assert_rows_equal(job.read().select(feed_df.columns), feed_df)


def test_batch_is_read_at_most_three_times(spark, tmp_path):
    job = FeedArchive(spark, str(tmp_path / "job"))
    feed_df = make_large_feed_df(spark, 20_000)
    job.publish(feed_df.filter("post_id < 100"), 0)
    existing_files = set(job.read().inputFiles())
    with task_metrics(spark, tmp_path / "events") as tasks:
        job.publish(feed_df, 1)
    assert sum(task["read"] for task in tasks) < 3.1 * 20_000
    assert_rows_equal(job.read().select(feed_df.columns), feed_df)
    # Each task writes one time range, and only one range spans midnight.
    assert (
        len(set(job.read().inputFiles()) - existing_files)
        <= spark.sparkContext.defaultParallelism + 1
    )


@pytest.mark.parametrize("post", ["post_id", "1L"], ids=["one instant", "one row"])
def test_identical_timestamps_do_not_skew_range_partitions(
    spark, tmp_path, monkeypatch, post
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 1500)
    job = FeedArchive(spark, str(tmp_path / "job"))
    feed_df = make_large_feed_df(spark, 15_000)
    template_df = feed_df.filter("post_id = 1").drop("post_id")
    skewed_df = template_df.crossJoin(feed_df.selectExpr(f"{post} AS post_id"))
    with task_metrics(spark, tmp_path / "events") as tasks:
        job.publish(skewed_df, 0)
        job.publish(feed_df.filter("post_id < 1000"), 1)
    assert max(task["received"] for task in tasks if task["written"]) < 1.2 * 1500
    expected_df = feed_df.filter("post_id < 1000").unionByName(skewed_df).distinct()
    assert_rows_equal(job.read().select(feed_df.columns), expected_df)


def test_deduplication_is_null_safe_and_empty_batches_add_no_rows(spark, tmp_path):
    job = FeedArchive(spark, str(tmp_path / "job"))
    null_fields = dict.fromkeys(
        ("post_id", "action", "gender", "age", "os", "source", "exp_group")
    )

    def make_row(city, loaded_at):
        return make_feed_row(
            1, "1969-12-31 23:59", loaded_at=loaded_at, city=city, **null_fields
        )

    batches = [
        [],
        [make_row(None, "2023-01-03"), make_row(None, "2023-01-02")],
        [],
        [
            make_row(None, "2023-01-01"),
            make_row("", "2023-01-04"),
            make_row("", "2023-01-04"),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        job.publish(make_feed_df(spark, batch), batch_id)
    expected = [(None, utc("2023-01-02")), ("", utc("2023-01-04"))]
    assert rows(job.read(), "city", "loaded_at") == expected
