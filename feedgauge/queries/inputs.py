"""Input readers, output locations, dates and experiment arms shared by the standard queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgauge.frames import Schema
from feedgauge.functions.measures import FEED, MESSAGE
from feedgauge.operators.events import union_service_logs
from feedgauge.plans.sections import ReportFolder
from feedgauge.runtime import run_concurrently, make_scratch_path
from feedgauge.sources.logs import read_log, read_table

# Scheduled job run times on the reporting day, in UTC.
APP_REPORT_TIME = "2023-02-22 10:59:00"
FEED_REPORT_TIME = "2023-02-22 11:00:00"
NOON = "2023-02-22 12:00:00"
YESTERDAY = "2023-02-21"

# The A/A week (no treatment in any arm) and the two arms compared.
AA_WEEK = ("2022-12-25", "2022-12-31")
AA_ARMS = (2, 3)

# The A/B week (new rankers in arms 2 and 3), the follow-up week, and the (control,
# treatment) pairs. Single-pair analyses use MAIN_PAIR.
AB_WEEK = ("2023-01-01", "2023-01-07")
FOLLOW_UP_WEEK = ("2023-01-08", "2023-01-14")
MAIN_PAIR = (1, 2)
RANKER_PAIRS = ((0, 3), MAIN_PAIR)


def table(
    spark: SparkSession, data_dir: str, table_name: str, schema: Schema
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet", schema)


def get_log_paths(data_dir: str) -> dict[str, str]:
    """Return the log path for each service."""
    return {
        FEED: f"{data_dir}/feed_actions.parquet",
        MESSAGE: f"{data_dir}/message_actions.parquet",
    }


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log."""
    return read_log(spark, get_log_paths(data_dir)[FEED], FEED)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return read_log(spark, get_log_paths(data_dir)[MESSAGE], MESSAGE)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs concurrently and return them in that order."""
    read_tasks = (partial(reader, spark, data_dir) for reader in (feed, messages))
    return tuple(run_concurrently(spark, *read_tasks))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the feed and message logs."""
    return union_service_logs(*read_logs(spark, data_dir))


def create_report_folder(spark: SparkSession, report_name: str) -> ReportFolder:
    """Return a new scratch folder for a report's sections."""
    return ReportFolder(make_scratch_path(spark, report_name), "standard")
