"""Test that the quality audit's task sizes stay bounded on large or heavily duplicated logs."""

from feedgauge import skew
from feedgauge.operators.quality import compute_log_quality
from tests.support import make_large_feed_df, make_messages_df, rows, task_metrics


def run_audit(spark, feed, event_log_dir):
    with task_metrics(spark, event_log_dir) as tasks:
        daily_counts = rows(
            compute_log_quality(feed, make_messages_df(spark)),
            "total_rows",
            "resent_rows",
        )
    return [sum(column) for column in zip(*daily_counts)], tasks


def test_peak_task_memory_does_not_grow_with_log_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 20_000, raising=False)
    memory_peaks = []
    for num_rows in (200_000, 1_000_000):
        counts, tasks = run_audit(
            spark, make_large_feed_df(spark, num_rows), tmp_path / str(num_rows)
        )
        assert counts == [num_rows, 0]
        memory_peaks.append(max(task["memory"] for task in tasks))
    assert memory_peaks[1] < 1.2 * memory_peaks[0]


def test_duplicate_rows_are_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 20_000, raising=False)
    feed = make_large_feed_df(spark, 1000)
    duplicates = feed.filter("post_id = 1").crossJoin(spark.range(100_000)).drop("id")
    counts, tasks = run_audit(spark, feed.union(duplicates), tmp_path / "events")
    assert counts == [101_000, 100_000]
    assert max(task["received"] for task in tasks) < 2000
