"""Tests for IQR fences, alert statuses and the alert outbox."""

import pytest

from feedgauge.functions.periods import DAY, utc
from feedgauge.plans.alert_checks import check_last_slot, post_past_alerts
from feedgauge.queries import inputs, monitoring, monitoring_sql
from feedgauge.sources.outbox import alert_outbox
from tests.support import (
    make_feed_row,
    assert_matches_sql,
    make_feed_df,
    make_messages_df,
    get_single_row,
    rows,
)

MIDNIGHT = "2023-01-16 00:00"
LAST_SLOT = utc("2023-01-15 23:45")


def views(os, historical_counts, latest_count):
    """Build the given number of view events in each day's last slot, ending on 15 January."""
    counts = enumerate([latest_count, *reversed(historical_counts)])
    return [
        make_feed_row(1, LAST_SLOT - days_ago * DAY, os=os)
        for days_ago, count in counts
        for _ in range(count)
    ]


@pytest.fixture
def logs(spark):
    feed = [
        *views("above", range(1, 15), 21),
        *views("inside", [500, *range(1, 15)], 20),
        *views("on the fence", [2, 4], 5),
        *views("constant", [3, 3, 3], 2),
        *views("silent", [3, 0, 3], 0),
        *views(None, [], 1),
    ]
    return make_feed_df(spark, feed), make_messages_df(spark)


def test_alerts_only_on_values_strictly_outside_14_day_fences(logs, tmp_path):
    scored_df = check_last_slot(*logs, MIDNIGHT, str(tmp_path)).filter(
        "metric = 'views'"
    )
    assert rows(
        scored_df, "os", "history_n", "lower_fence", "upper_fence", "status"
    ) == [
        (None, 0, None, None, "no_history"),
        ("above", 14, -5.5, 20.5, "alert"),
        ("constant", 3, 3.0, 3.0, "alert"),
        ("inside", 14, -5.5, 20.5, "ok"),
        ("on the fence", 2, 1.0, 5.0, "ok"),
        ("silent", 2, 3.0, 3.0, "no_data"),
    ]


def test_larger_coefficient_raises_fewer_alerts(logs, tmp_path):
    scored_df = check_last_slot(*logs, MIDNIGHT, str(tmp_path), coef=3)
    assert rows(scored_df.filter("status = 'alert'"), "os") == [("constant",)]


def test_silence_as_zero_alerts_on_empty_slots(logs, tmp_path):
    scored_df = check_last_slot(*logs, MIDNIGHT, str(tmp_path), silence_as_zero=True)
    statuses = dict(rows(scored_df.filter("os = 'silent'"), "metric", "status"))
    assert statuses == {
        "users": "alert",
        "views": "alert",
        "likes": "ok",
        "ctr": "no_data",
    }


def test_catch_up_posts_alerts_for_missed_slots(spark, datasets, tmp_path):
    logs = inputs.read_logs(spark, datasets["odd"])
    missed_interval = ("2023-02-20 11:30", "2023-02-22 11:50")
    posted_df = post_past_alerts(*logs, str(tmp_path), between=missed_interval).drop(
        "message", "event_date"
    )
    statement = f"""SELECT * FROM ({monitoring_sql.ALERTS_WITH_TIME_SERIES})
                    WHERE slot_start BETWEEN '2023-02-20 11:30' AND '2023-02-22 11:30'"""
    assert not posted_df.isEmpty()
    assert_matches_sql(posted_df, statement, datasets["odd"])


def test_retry_does_not_duplicate_alerts(spark, logs, tmp_path):
    for run_time in (MIDNIGHT, "2023-01-16 00:05"):
        check_last_slot(*logs, run_time, str(tmp_path))
    posted_df = alert_outbox(spark, str(tmp_path)).read()
    assert rows(posted_df, "os") == [("above",), ("constant",)]
    alert = get_single_row(posted_df.filter("os = 'above'"))
    assert alert["message"] == (
        'Alert: feed views on OS "above" is 21 in the slot from 2023-01-15 23:45 UTC,'
        " outside the usual -5.5 to 20.5."
    )
    values = enumerate([*range(1, 15), 21], start=1)
    assert alert["series"] == [
        {"label": f"{day:02}.01", "value": value} for day, value in values
    ]


def test_outbox_deduplicates_past_and_live_alerts(logs, tmp_path):
    check_last_slot(*logs, MIDNIGHT, str(tmp_path))
    key_cols = ("service", "os", "slot_start", "metric")
    first_run = rows(post_past_alerts(*logs, str(tmp_path)), *key_cols)
    assert (
        rows(post_past_alerts(*logs, str(tmp_path)), *key_cols)
        == first_run
        == sorted(set(first_run))
    )


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_posted_alerts_include_time_series(spark, datasets, dataset):
    posted_df = monitoring.alert_outbox_messages(spark, datasets[dataset])
    assert_matches_sql(
        posted_df.drop("message"),
        monitoring_sql.ALERTS_WITH_TIME_SERIES,
        datasets[dataset],
    )
    contains_metric_and_os = (
        "contains(message, metric) AND contains(message, coalesce(os, 'null'))"
    )
    assert posted_df.filter(f"({contains_metric_and_os}) IS NOT TRUE").isEmpty()
