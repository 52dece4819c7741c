"""Product analytics queries: reports, dashboards, retention, active users and demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.measures import FEED, MESSAGE
from feedgauge.functions.periods import filter_before
from feedgauge.operators import (
    audience,
    circles,
    cohorts,
    conversion,
    demographics,
    influence,
    kpis,
    sessions,
    sketches,
)
from feedgauge.plans import audience_sketches, daily_reports
from feedgauge.plans.daily_reports import FEED_COHORT_HORIZON_DAYS
from feedgauge.queries import inputs
from feedgauge.queries.inputs import APP_REPORT_TIME
from feedgauge.runtime import make_scratch_path


def feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed report and return the last seven days of KPIs, with the digest on the latest day."""
    output_path = make_scratch_path(spark, "feed-report")
    return daily_reports.write_feed_report(
        inputs.feed(spark, data_dir), inputs.FEED_REPORT_TIME, output_path
    )


def app_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the app-wide report and return its 31-day KPI series."""
    logs = inputs.read_logs(spark, data_dir)
    output_path = make_scratch_path(spark, "app-report")
    return daily_reports.write_app_report(*logs, APP_REPORT_TIME, output_path)[
        "kpi_series"
    ]


def feed_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six daily feed KPIs over the full history."""
    return kpis.compute_feed_kpis(inputs.feed(spark, data_dir))


def message_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three daily messenger KPIs over the full history."""
    return kpis.compute_message_kpis(inputs.messages(spark, data_dir))


def lifetime_feed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs and cumulative totals since launch."""
    return kpis.lifetime_kpis(inputs.feed(spark, data_dir))


def today_feed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed activity into 15-minute slots up to noon on the report date."""
    return kpis.compute_intraday_activity(inputs.feed(spark, data_dir), inputs.NOON)


def active_audience_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users of both services, the feed only and the messenger only."""
    return audience.compute_daily_audience(*inputs.read_logs(spark, data_dir))


def service_overlap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lifetime users by segment: feed only, messenger only, both or recipient only."""
    return audience.compute_service_overlap(*inputs.read_logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and MAU for each service and for the whole app."""
    return audience.rolling_active_users(*inputs.read_logs(spark, data_dir))


def rolling_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling and lifetime user counts from stored daily sketches."""
    target_path = make_scratch_path(spark, "user-sketches")
    audience_sketches.store_daily_sketches(
        *inputs.read_logs(spark, data_dir), target_path
    )
    return audience_sketches.read_rolling_users(spark, target_path)


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with roughly 1% or more of a service's weekly rows."""
    return sketches.find_heavy_hitters(inputs.read_events(spark, data_dir))


def feed_kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs for every combination of the gender, OS and source dimensions."""
    return kpis.kpi_slices(inputs.feed(spark, data_dir))


def kpi_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day and week-over-week changes for each headline KPI."""
    feed, messages = inputs.read_logs(spark, data_dir)
    kpis_by_service = {
        FEED: kpis.compute_feed_kpis(feed).select(
            "event_date", "dau", "views", "likes", "ctr"
        ),
        MESSAGE: kpis.compute_message_kpis(messages).select(
            "event_date", "dau", "messages"
        ),
    }
    return kpis.compute_period_changes(kpis.build_metric_series(kpis_by_service))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts per day."""
    return kpis.get_top_posts(inputs.feed(spark, data_dir))


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize feed events per user, splitting on inactivity gaps longer than 30 minutes."""
    return sessions.sessionize_feed(inputs.feed(spark, data_dir))


def feed_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for feed cohorts that started in the last 70 days."""
    feed = inputs.feed(spark, data_dir)
    return cohorts.compute_cohort_retention(
        feed, APP_REPORT_TIME, FEED_COHORT_HORIZON_DAYS
    )


def message_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for all sender cohorts."""
    return cohorts.compute_cohort_retention(
        inputs.messages(spark, data_dir), APP_REPORT_TIME
    )


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the retention of recent feed cohorts by calendar week for the report's heatmap."""
    weeks = cohorts.list_horizon_weeks(APP_REPORT_TIME, FEED_COHORT_HORIZON_DAYS)
    return cohorts.pivot_retention(feed_cohort_retention(spark, data_dir), weeks)


def message_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the retention of all sender cohorts into one column per calendar week with activity."""
    return cohorts.pivot_retention(message_cohort_retention(spark, data_dir))


def view_like_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily view-to-like conversion rate and count likes with no matching view."""
    return conversion.compute_view_like_conversion(inputs.feed(spark, data_dir))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention by cohort start date and acquisition source."""
    return cohorts.retention_by_source(inputs.feed(spark, data_dir))


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and churned feed users per week."""
    return cohorts.audience_flow(inputs.feed(spark, data_dir), APP_REPORT_TIME)


def audience_flow_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new, retained and churned feed users per week from sketches."""
    return sketches.estimate_audience_flow(
        inputs.feed(spark, data_dir), APP_REPORT_TIME
    )


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly app growth into first-time, reactivated and churned users."""
    return cohorts.compute_growth_accounting(inputs.read_events(spark, data_dir))


def user_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's active weeks, longest streak and reactivation count."""
    return cohorts.summarize_active_weeks(inputs.feed(spark, data_dir))


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed profiles with a gender label and an age group."""
    return demographics.get_user_demographics(
        filter_before(inputs.feed(spark, data_dir), APP_REPORT_TIME)
    )


def demographic_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate feed profiles by age group and gender, and by OS and source."""
    return demographics.crosstab_profiles(user_demographics(spark, data_dir))


def user_slices_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export feed profile counts by gender, OS and age group to the report CSV and read it back."""
    profiles = user_demographics(spark, data_dir)
    output_path = make_scratch_path(spark, "slices")
    return daily_reports.export_user_slices(profiles, APP_REPORT_TIME, output_path)


def message_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messenger users into connected components of the mutual-contact graph."""
    return circles.find_mutual_contact_components(inputs.messages(spark, data_dir))


def message_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each messenger user's PageRank on the sender-to-receiver graph."""
    return influence.compute_pagerank(inputs.messages(spark, data_dir))
