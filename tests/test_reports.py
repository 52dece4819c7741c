"""Test cohort metrics against hand-computed values, and daily reports with all their outputs."""

from datetime import date

import pytest

from feedgauge.operators import cohorts
from feedgauge.plans import daily_reports
from feedgauge.plans.sections import ReportFolder
from feedgauge.queries import inputs, product, product_sql
from feedgauge.sources.files import Folder
from feedgauge.sources.outbox import report_outbox
from tests.support import (
    Stop,
    make_feed_row,
    assert_matches_sql,
    assert_rows_equal,
    make_feed_df,
    get_single_row,
    to_records,
    rows,
    run_sql,
    stop_after,
)

WEEKS = [date(2023, 1, 2), date(2023, 1, 9), date(2023, 1, 16)]


@pytest.fixture
def visits(spark):
    """Return a feed with user 1 active every week, user 2 in weeks 1 and 3, and user 3 in week 2.

    User 3 also has an event exactly at the tests' cutoff time, which should be excluded.
    """
    times_by_user = {
        1: ["02 00:00", "09 00:00", "16 00:00"],
        2: ["08 23:59", "17 08:00"],
        3: ["15 23:59"],
    }
    cutoff_row = make_feed_row(3, "2023-01-18 12:00")
    return make_feed_df(
        spark,
        [
            cutoff_row,
            *(
                make_feed_row(user_id, f"2023-01-{time}")
                for user_id in times_by_user
                for time in times_by_user[user_id]
            ),
        ],
    )


def test_retention_is_active_fraction_of_cohort(visits):
    retention = cohorts.compute_cohort_retention(visits, "2023-01-18 12:00")
    assert rows(retention, "date_start", "week_offset", "retention") == [
        (WEEKS[0], 0, 1.0),
        (WEEKS[0], 1, 0.5),
        (WEEKS[0], 2, 1.0),
        (WEEKS[1], 0, 1.0),
    ]


def test_users_first_seen_before_horizon_are_not_counted_as_new(visits):
    retention = cohorts.compute_cohort_retention(
        visits, "2023-01-18 12:00", horizon_days=9
    )
    assert rows(retention, "date_start", "users") == [(WEEKS[1], 1)]


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_message_retention_matrix_matches_cohort_retention(spark, datasets, dataset):
    matrix = to_records(product.message_retention_matrix(spark, datasets[dataset]))
    actual = {
        (row["date_start"], column): retention
        for row in matrix
        for column, retention in row.items()
        if column.startswith("w_") and retention is not None
    }
    expected_cells = to_records(
        run_sql(product_sql.MESSAGE_RETENTION, datasets[dataset])
    )
    assert actual == {
        (cell["date_start"], f"w_{cell['date_visit']:%Y_%m_%d}"): cell["retention"]
        for cell in expected_cells
    }


def test_audience_flow_counts_reactivated_users_as_new_and_ends_at_current_week(visits):
    flow = cohorts.audience_flow(visits, "2023-01-18 12:00")
    weekly_status_counts = [("gone", -1), ("new", 1), ("retained", 1)]
    assert rows(flow, "this_week", "status", "num_users") == [
        (WEEKS[0], "new", 2),
        *(
            (week, *status_count)
            for week in WEEKS[1:]
            for status_count in weekly_status_counts
        ),
    ]


def test_feed_report_covers_last_seven_days(spark, datasets):
    reference_sql = f"""SELECT event_date, dau, views, likes, ctr FROM ({product_sql.FEED_DAILY_KPIS})
                    WHERE event_date BETWEEN '2023-02-15' AND '2023-02-21'"""
    for name in ("sample", "odd", "empty"):
        report = product.feed_daily_report(spark, datasets[name])
        assert_matches_sql(report.drop("digest"), reference_sql, datasets[name])


def test_digest_summarizes_latest_day_and_is_posted_once(spark, tmp_path):
    latest_day_rows = [
        *(make_feed_row(1, "2023-01-03") for _ in range(16)),
        make_feed_row(2, "2023-01-03", "like"),
    ]
    feed = make_feed_df(
        spark,
        [
            make_feed_row(1, "2023-01-02"),
            *latest_day_rows,
            make_feed_row(1, "2023-01-05"),
        ],
    )
    for run_time in ("2023-01-05 11:00", "2023-01-05 11:05"):
        report = daily_reports.write_feed_report(feed, run_time, str(tmp_path))
    digest = (
        "Feed report for 2023-01-03\nActive users: 2\nViews: 16\nLikes: 1\nCTR: 0.062"
    )
    assert rows(report, "event_date", "digest") == [
        (WEEKS[0], None),
        (date(2023, 1, 3), digest),
    ]
    outbox_row = get_single_row(report_outbox(spark, str(tmp_path / "outbox")).read())
    assert outbox_row["message"] == digest
    series = (
        spark.read.parquet(outbox_row["attachment"]).select("metric", "label").collect()
    )
    metrics = ("ctr", "dau", "likes", "views")
    assert series == [
        (metric, label) for metric in metrics for label in ("02-01", "03-01")
    ]


def test_digest_is_generated_for_day_without_views(spark, tmp_path):
    feed = make_feed_df(spark, [make_feed_row(1, "2023-01-02", "like")])
    report_row = get_single_row(
        daily_reports.write_feed_report(feed, "2023-01-03", str(tmp_path))
    )
    assert report_row["digest"].endswith("CTR: no views")


def test_app_report_retry_produces_each_section_and_message_exactly_once(
    spark, datasets, tmp_path
):
    def run_report():
        logs = inputs.read_logs(spark, datasets["odd"])
        return daily_reports.write_app_report(
            *logs, inputs.APP_REPORT_TIME, str(tmp_path)
        )

    with stop_after(ReportFolder, "write"), pytest.raises(Stop):
        run_report()
    outbox = report_outbox(spark, str(tmp_path / "outbox"))
    assert outbox.read().isEmpty()
    run_report()
    sections = run_report()
    sql_by_section = {
        "kpi_series": product_sql.APP_KPI_SERIES,
        "feed_retention": product_sql.FEED_RETENTION,
        "feed_heat_map": product_sql.RETENTION_MATRIX,
        "message_retention": product_sql.MESSAGE_RETENTION,
        "audience_flow": product_sql.AUDIENCE_FLOW,
        "demographics": product_sql.DEMOGRAPHIC_CROSS_COUNTS,
        "user_slices": product_sql.USER_SLICES,
    }
    for name, reference_sql in sql_by_section.items():
        assert_matches_sql(sections[name], reference_sql, datasets["odd"])
    message_matrix = product.message_retention_matrix(spark, datasets["odd"])
    assert_rows_equal(sections["message_heat_map"], message_matrix)
    outbox_rows = rows(outbox.read(), "section", "attachment")
    assert [section for section, _ in outbox_rows] == sorted(
        [*sql_by_section, "message_heat_map"]
    )
    assert all(Folder(spark, attachment).exists() for _, attachment in outbox_rows)
