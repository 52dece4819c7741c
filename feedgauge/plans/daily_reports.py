"""Daily feed and app reports. Each writes its tables, then posts to ``<output_path>/outbox``."""

from __future__ import annotations

from functools import partial
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.frames import create_literal_df
from feedgauge.functions.measures import FEED, MESSAGE
from feedgauge.functions.periods import (
    Moment,
    filter_before,
    filter_trailing_days,
    utc_date,
)
from feedgauge.operators import cohorts, demographics, kpis
from feedgauge.plans.sections import ReportFolder, Sections
from feedgauge.runtime import materialize, run_concurrently
from feedgauge.sources.csv_files import read_csv, write_csv
from feedgauge.sources.files import Folder
from feedgauge.sources.outbox import REPORT_SCHEMA, report_outbox

FEED_REPORT_DAYS = 7
APP_REPORT_DAYS = 31
FEED_COHORT_HORIZON_DAYS = 70

_SERIES_ORDER = ("service", "metric", "event_date")

_APP_SECTIONS = {
    "kpi_series": f"Key figures of the feed and the messenger over the last {APP_REPORT_DAYS} days",
    "feed_retention": "Weekly retention of recent feed cohorts",
    "feed_heat_map": "Recent feed cohorts by calendar week",
    "message_retention": "Weekly retention of message senders",
    "message_heat_map": "Cohorts of message senders by calendar week",
    "audience_flow": "New, retained and gone feed users by week",
    "demographics": "Feed users by age and gender, and by OS and source",
    "user_slices": "Feed users by gender, OS and age, as CSV",
}


def write_feed_report(feed: DataFrame, run_time: Moment, output_path: str) -> DataFrame:
    """Write the last week's chart series, post the latest day's digest, and return daily KPIs."""
    spark = feed.sparkSession
    report_date = utc_date(run_time)
    folder = ReportFolder(Folder(spark, output_path).uri, str(report_date))
    feed_kpis = kpis.compute_feed_kpis(
        filter_trailing_days(feed, run_time, FEED_REPORT_DAYS)
    )
    headline_kpis = feed_kpis.select("event_date", "dau", "views", "likes", "ctr")
    daily_kpis = materialize(kpis.with_digest(headline_kpis).orderBy("event_date"))
    folder.write(
        "feed_series", _sort_chart_series(kpis.build_metric_series({FEED: daily_kpis}))
    )
    digest = daily_kpis.filter("digest IS NOT NULL").select(
        F.lit("feed").alias("report"),
        F.lit("digest").alias("section"),
        F.col("digest").alias("message"),
        F.lit(folder.location("feed_series")).alias("attachment"),
        F.lit(report_date).alias("report_date"),
    )
    report_outbox(spark, f"{output_path}/outbox").post(digest, [report_date])
    return daily_kpis


def write_app_report(
    feed: DataFrame, messages: DataFrame, run_time: Moment, output_path: str
) -> Sections:
    """Write and return the KPI, retention, heat map, audience flow and demographics sections."""
    spark = feed.sparkSession
    report_date = utc_date(run_time)
    folder = ReportFolder(Folder(spark, output_path).uri, str(report_date))

    def write_kpi_series() -> Sections:
        daily_kpis = {
            FEED: kpis.compute_feed_kpis(
                filter_trailing_days(feed, run_time, APP_REPORT_DAYS)
            ),
            MESSAGE: kpis.compute_message_kpis(
                filter_trailing_days(messages, run_time, APP_REPORT_DAYS)
            ),
        }
        series = _sort_chart_series(kpis.build_metric_series(daily_kpis))
        return {"kpi_series": folder.write("kpi_series", series)}

    def write_retention(
        service: str, log: DataFrame, horizon_days: int | None = None
    ) -> Sections:
        retention_section = f"{service}_retention"
        heat_map_section = f"{service}_heat_map"
        retention = folder.write(
            retention_section,
            cohorts.compute_cohort_retention(log, run_time, horizon_days),
        )
        weeks = (
            None
            if horizon_days is None
            else cohorts.list_horizon_weeks(run_time, horizon_days)
        )
        heat_map = folder.write(
            heat_map_section, cohorts.pivot_retention(retention, weeks)
        )
        return {retention_section: retention, heat_map_section: heat_map}

    def write_audience_sections(visits: DataFrame) -> Sections:
        profiles = demographics.get_user_demographics(visits)
        charts = {
            "audience_flow": cohorts.audience_flow(visits, run_time),
            "demographics": demographics.crosstab_profiles(profiles),
        }
        slices = export_user_slices(profiles, run_time, output_path)
        return {**folder.write_all(charts), "user_slices": slices}

    def write_feed_history_sections() -> Sections:
        # Materialize so that retention, audience flow and demographics share one full feed scan.
        visits = materialize(
            cohorts.deduplicate_weekly_visits(
                filter_before(feed, run_time), demographics.DEMOGRAPHIC_COLUMNS
            )
        )
        write_feed_retention = partial(
            write_retention, FEED, visits, FEED_COHORT_HORIZON_DAYS
        )
        return or_(
            *run_concurrently(
                spark, write_feed_retention, partial(write_audience_sections, visits)
            )
        )

    results = run_concurrently(
        spark,
        write_kpi_series,
        partial(write_retention, MESSAGE, messages),
        write_feed_history_sections,
    )
    notifications = [
        (
            "app",
            section,
            f"App report of {report_date}: {title}.",
            folder.location(section),
            report_date,
        )
        for section, title in _APP_SECTIONS.items()
    ]
    report_outbox(spark, f"{output_path}/outbox").post(
        create_literal_df(spark, notifications, REPORT_SCHEMA), [report_date]
    )
    return {name: df for sections in results for name, df in sections.items()}


def export_user_slices(
    profiles: DataFrame, run_time: Moment, output_path: str
) -> DataFrame:
    """Write slice counts of ``get_user_demographics`` as one CSV attachment and read it back."""
    path = f"{output_path}/user_slices"
    edition = str(utc_date(run_time))
    slices = demographics.count_profiles_by_dimension(profiles)
    write_csv(
        slices.repartition(1).sortWithinPartitions("dimension", "slice"), path, edition
    )
    return read_csv(profiles.sparkSession, path, edition, dict(slices.dtypes))


def _sort_chart_series(series: DataFrame) -> DataFrame:
    # Report series have one row per day and metric, so they easily fit in a single partition.
    return series.repartition(1).sortWithinPartitions(*_SERIES_ORDER)
