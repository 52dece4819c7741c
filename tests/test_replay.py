"""Test the memory usage of splitting a log into micro-batches for replay."""

from feedgauge.functions.measures import FEED
from feedgauge.sources.schemas import FEED_ACTIONS
from feedgauge.streaming.job import StreamJob
from feedgauge.streaming.replay import replay
from tests.support import make_large_feed_df, rows, task_metrics


class PostRecordingJob(StreamJob):
    """Streaming job that records each batch's post IDs without writing any output."""

    services = (FEED,)
    schema = FEED_ACTIONS

    def __init__(self, spark, job_dir):
        super().__init__(spark, job_dir)
        self.batches = []

    def publish(self, batch_df, batch_id):
        self.batches.append(rows(batch_df, "post_id"))


def test_replay_splits_log_into_batches_without_buffering_rows(spark, tmp_path):
    make_large_feed_df(spark, 9000).orderBy("user_id").write.parquet(
        str(tmp_path / "feed")
    )
    job = PostRecordingJob(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    with task_metrics(spark, tmp_path / "events") as tasks:
        replay(job, {FEED: str(tmp_path / "feed")})
    assert {task["memory"] for task in tasks if task["written"]} == {0}
    assert len(job.batches) == 3
    assert [post_id for batch in job.batches for (post_id,) in batch] == list(
        range(9000)
    )
    assert spark.conf.getAll == original_conf
