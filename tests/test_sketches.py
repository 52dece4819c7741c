"""Test that sketch estimates match exact results within their stated error bounds."""

import pytest
from pytest import approx

from feedgauge.functions.periods import filter_between_dates
from feedgauge.operators import cohorts, sketches
from feedgauge.plans import audience_sketches
from feedgauge.queries import inputs, product, product_sql, streams, streams_sql
from tests.support import assert_rows_equal, to_records, rows, run_sql

DATASETS = ["large", "odd", "empty"]


def index_by_key(result, key_columns, value_column):
    return {
        tuple(row[column] for column in key_columns): row[value_column]
        for row in to_records(result)
    }


def approx_count(exact):
    return approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize("dataset", DATASETS)
def test_rolling_users_from_stored_sketches(spark, datasets, dataset):
    estimated = product.rolling_users_approx(spark, datasets[dataset]).toArrow()
    exact = run_sql(product_sql.ROLLING_AND_LIFETIME_USERS, datasets[dataset])
    key_columns = ("service", "event_date")
    for metric in ("dau", "wau", "mau", "total_users"):
        assert index_by_key(estimated, key_columns, metric) == approx_count(
            index_by_key(exact, key_columns, metric)
        )


def test_incremental_sketch_loads_match_full_load(spark, datasets, tmp_path):
    logs = inputs.read_logs(spark, datasets["odd"])
    loads = {"once": [("01", "06")], "stepwise": [("01", "04"), ("03", "06")]}
    for name, day_ranges in loads.items():
        for start_day, end_day in day_ranges:
            batch_logs = (
                filter_between_dates(
                    log_df, f"2023-01-{start_day}", f"2023-01-{end_day}"
                )
                for log_df in logs
            )
            audience_sketches.store_daily_sketches(*batch_logs, str(tmp_path / name))
    assert_rows_equal(
        *(
            audience_sketches.read_rolling_users(spark, str(tmp_path / name))
            for name in loads
        )
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_estimated_audience_flow(spark, datasets, dataset):
    key_columns = ("this_week", "previous_week", "status")
    estimated = index_by_key(
        product.audience_flow_approx(spark, datasets[dataset]), key_columns, "num_users"
    )
    assert estimated == approx_count(
        index_by_key(
            run_sql(product_sql.AUDIENCE_FLOW, datasets[dataset]),
            key_columns,
            "num_users",
        )
    )


def test_low_churn_is_detected_when_users_exceed_sketch_capacity(spark):
    user_id_ranges = {
        "02": (0, 600_000),
        "09": (300_000, 900_000),
        "16": (300_003, 900_000),
    }
    query = " UNION ALL ".join(
        f"SELECT id AS user_id, TIMESTAMP '2023-01-{day} 12:00:00Z' AS time FROM range{id_range}"
        for day, id_range in user_id_ranges.items()
    )
    log_df = spark.sql(query)
    key_columns = ("this_week", "status")
    estimated = index_by_key(
        sketches.estimate_audience_flow(log_df, "2023-01-25"), key_columns, "num_users"
    )
    exact = index_by_key(
        cohorts.audience_flow(log_df, "2023-01-25"), key_columns, "num_users"
    )
    assert -3 in exact.values()
    assert estimated == approx_count(exact) and estimated != exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitter_estimates_are_within_error_bounds(spark, datasets, dataset):
    key_columns = ("service", "week_start", "user_id", "total_rows")
    estimated = index_by_key(
        product.heavy_users_approx(spark, datasets[dataset]),
        key_columns,
        "rows_estimate",
    )
    exact = index_by_key(
        run_sql(product_sql.WEEKLY_USER_ROW_COUNTS, datasets[dataset]),
        key_columns,
        "user_rows",
    )
    assert {key for key, count in exact.items() if count >= 0.01 * key[-1]} <= set(
        estimated
    )
    for key, estimate in estimated.items():
        assert exact[key] >= 0.005 * key[-1] >= abs(estimate - exact[key])


def test_heavy_hitters_are_found_when_users_far_exceed_counters(spark):
    events_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS user_id",
        "TIMESTAMP '2023-01-03' AS time",
        "'feed' AS service",
    )
    assert rows(sketches.find_heavy_hitters(events_df), "user_id", "rows_estimate") == [
        (-1, approx(4000, abs=1000))
    ]


@pytest.mark.parametrize("dataset", ["large", "odd"])
def test_streaming_daily_user_estimates(spark, datasets, dataset):
    key_columns = ("event_date", "os", "actions")
    estimated = index_by_key(
        streams.stream_daily_users_approx(spark, datasets[dataset]),
        key_columns,
        "users_estimate",
    )
    assert estimated == approx_count(
        index_by_key(
            run_sql(streams_sql.DAILY_USERS_PER_OS, datasets[dataset]),
            key_columns,
            "users",
        )
    )
