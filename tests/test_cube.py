"""Tests for cube aggregation against hand-computed values, job reruns and crash recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from feedgauge.frames import create_literal_df
from feedgauge.functions.periods import filter_before, utc
from feedgauge.operators import cube, profiles
from feedgauge.plans import cube_loads
from feedgauge.plans.profile_store import refresh_profiles
from feedgauge.queries import inputs
from feedgauge.sources.schemas import CUBE_MEASURES, LEGACY_CUBE
from feedgauge.sources.tables import Table
from tests.support import (
    Stop,
    make_feed_row,
    assert_rows_equal,
    make_feed_df,
    make_messages_df,
    rows,
    make_message_row,
    stop_after,
)

DAY, RUN = "2023-01-02 10:00", "2023-01-03 12:00"


@pytest.fixture
def week(spark):
    """Return logs with rows on every day from 1 to 7 January except the 4th."""
    days = [f"2023-01-0{day}" for day in (1, 2, 3, 5, 6, 7)]
    return make_feed_df(
        spark, [make_feed_row(1, day) for day in days]
    ), make_messages_df(spark, [make_message_row(2, 1, days[1])])


def test_cube_aggregates_same_events_by_each_dimension(spark):
    female_profile = {"gender": 0, "age": 30, "os": "Android"}
    feed_df = make_feed_df(
        spark,
        [
            make_feed_row(1, DAY),
            make_feed_row(1, DAY),
            make_feed_row(1, DAY, "like"),
            make_feed_row(2, DAY, **female_profile),
        ],
    )
    messages = [
        make_message_row(1, 2, DAY),
        make_message_row(1, 2, DAY),
        make_message_row(1, 9, DAY),
        make_message_row(3, 1, DAY, age=30, os="Android"),
    ]
    result_df = cube.build_previous_day_cube(
        feed_df, make_messages_df(spark, messages), RUN
    )
    assert rows(result_df, "dimension", "dimension_value", *CUBE_MEASURES) == [
        ("age", "0", 0, 0, 1, 0, 1, 0),
        ("age", "20", 2, 1, 1, 3, 1, 2),
        ("age", "30", 1, 0, 2, 1, 1, 1),
        ("gender", "0", 1, 0, 3, 0, 2, 0),
        ("gender", "1", 2, 1, 1, 4, 1, 3),
        ("os", "0", 0, 0, 1, 0, 1, 0),
        ("os", "Android", 1, 0, 2, 1, 1, 1),
        ("os", "iOS", 2, 1, 1, 3, 1, 2),
    ]


def test_latest_profiles_prevent_double_counting(spark):
    logs = make_feed_df(
        spark, [make_feed_row(1, "2023-01-01", os="Android"), make_feed_row(1, DAY)]
    ), make_messages_df(spark)

    def get_views_by_os(profiles_df=None):
        cube_df = cube.build_previous_day_cube(*logs, RUN, profiles_df).filter(
            "dimension = 'os'"
        )
        return rows(cube_df, "dimension_value", "views")

    assert get_views_by_os() == [("Android", 1), ("iOS", 1)]
    assert get_views_by_os(profiles.latest_profiles(*logs)) == [("iOS", 1)]


def test_incremental_profile_refresh_matches_full_recompute(spark, datasets, tmp_path):
    def read_loaded_between(start, end):
        is_in_range = F.col("loaded_at").between(utc(start), utc(end))
        return [
            log.filter(is_in_range) for log in inputs.read_logs(spark, datasets["odd"])
        ]

    runs = [
        ("2022-01-01", "2023-01-05"),
        ("2023-01-04", "2023-02-22"),
        ("2023-02-21", "2023-02-22"),
    ]
    for min_loaded_at, run_time in runs:
        stored_df = refresh_profiles(
            *read_loaded_between(min_loaded_at, run_time), run_time, str(tmp_path)
        )
        history = (
            filter_before(log, run_time)
            for log in read_loaded_between("2022-01-01", run_time)
        )
        assert_rows_equal(stored_df, profiles.get_distinct_profiles(*history))


def test_daily_load_overwrites_only_its_partition_unless_appending(week, tmp_path):
    def load_and_get_days(run_time, **options):
        stored_df = cube_loads.load_daily_cube(
            *week, run_time, str(tmp_path / "cube"), **options
        )
        return [
            day.day
            for (day,) in rows(stored_df.filter("dimension = 'os'"), "event_date")
        ]

    assert load_and_get_days("2023-01-02 12:00") == [1]
    assert load_and_get_days("2023-01-03 12:00") == [1, 2]
    assert load_and_get_days("2023-01-03 12:00") == [1, 2]
    assert load_and_get_days("2023-01-03 12:00", append=True) == [1, 2, 2]


def test_backfill_resumes_after_crash_and_repairs_incomplete_partition(
    spark, week, tmp_path
):
    def backfill(name, **options):
        target = str(tmp_path / name)
        return cube_loads.backfill_cube(
            *week, "2023-01-01", "2023-01-07", target, **options
        )

    backfill("uninterrupted")
    table = cube_loads.get_cube_table(spark, str(tmp_path / "resumed"))
    assert [day.day for day in backfill("resumed", days_per_step=4, max_steps=1)] == [
        5,
        6,
        7,
    ]
    with stop_after(Table, "replace_partitions"), pytest.raises(Stop):
        backfill("resumed", days_per_step=2)
    table.replace_partitions(table.read([date(2023, 1, 2)]).filter("dimension = 'os'"))
    assert [day.day for day in backfill("resumed", max_steps=0)] == [2, 5, 6, 7]
    assert backfill("resumed") == []
    assert_rows_equal(
        table.read(),
        cube_loads.get_cube_table(spark, str(tmp_path / "uninterrupted")).read(),
    )
    assert backfill("resumed", max_steps=0) == []


def test_refresh_stale_days_is_idempotent(spark, week, tmp_path):
    legacy_rows = [
        (day, "os", "old", *[1.0] * 6)
        for day in ("2023-01-01", "2023-01-01", "2023-01-06")
    ]
    legacy_df = create_literal_df(spark, legacy_rows, LEGACY_CUBE)
    target = str(tmp_path / "cube")
    for _ in range(2):
        cube_loads.import_legacy_cube(legacy_df, target)
        result_df = cube_loads.refresh_stale_days(*week, "2023-01-05", target)
        assert result_df.dtypes == legacy_df.dtypes
        assert rows(
            result_df.filter("dimension = 'os'"), "event_date", "dimension_value"
        ) == [
            ("2023-01-01", "old"),
            ("2023-01-01", "old"),
            ("2023-01-06", "iOS"),
            ("2023-01-07", "iOS"),
        ]


def test_migration_quarantines_invalid_rows_and_reports_incomplete_days(
    spark, tmp_path
):
    def make_day_rows(event_date, views_by_dimension):
        return [
            (event_date, name, "1", views, *[0.0] * 5)
            for name, views in views_by_dimension.items()
        ]

    consistent_views = {"gender": 1.0, "age": 1.0, "os": 1.0}
    legacy_rows = [
        *make_day_rows("2023-01-01", consistent_views),
        *make_day_rows("2023-01-03", consistent_views | {"os": 2.0}),
        *make_day_rows(
            "2023-01-04", consistent_views | {"os": float("nan"), "city": 1.0}
        ),
        *make_day_rows("2023-01-32", {"os": 1.0}),
    ]
    cube_loads.migrate_legacy_cube(
        create_literal_df(spark, legacy_rows, LEGACY_CUBE), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine_df, "problem") == [
        ("bad_date",),
        ("bad_dimension",),
        ("bad_measure",),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "incomplete_days")), "event_date", "problem"
    ) == [
        (date(2023, 1, 2), "missing"),
        (date(2023, 1, 3), "totals_differ"),
        (date(2023, 1, 4), "totals_differ"),
    ]
