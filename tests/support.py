"""Helpers to build small logs and to compare results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedgauge.frames import Schema, create_literal_df
from feedgauge.functions.periods import utc
from feedgauge.sources.schemas import EXPERIMENT_UNITS, FEED_ACTIONS, MESSAGE_ACTIONS

_DEFAULT_PROFILE = {"gender": 1, "age": 20, "os": "iOS"}


def make_feed_row(user_id, time, action="view", loaded_at=None, **attributes) -> dict:
    """Build a feed row. ``loaded_at`` defaults to the event time."""
    row = {
        "user_id": user_id,
        "post_id": 1,
        "time": utc(time),
        "action": action,
        **_DEFAULT_PROFILE,
    }
    row |= {
        "source": "ads",
        "city": "A",
        "exp_group": 1,
        "loaded_at": utc(loaded_at or time),
    }
    return row | attributes


def make_message_row(user_id, receiver_id, time, loaded_at=None, **attributes) -> dict:
    """Build a message row. ``loaded_at`` defaults to the event time."""
    row = {
        "user_id": user_id,
        "receiver_id": receiver_id,
        "time": utc(time),
        **_DEFAULT_PROFILE,
    }
    return row | {"loaded_at": utc(loaded_at or time)} | attributes


def make_df(spark: SparkSession, records: Iterable[dict], schema: Schema) -> DataFrame:
    return create_literal_df(
        spark, ([record[name] for name in schema] for record in records), schema
    )


def make_feed_df(spark: SparkSession, records: Iterable[dict] = ()) -> DataFrame:
    return make_df(spark, records, FEED_ACTIONS)


def make_messages_df(spark: SparkSession, records: Iterable[dict] = ()) -> DataFrame:
    return make_df(spark, records, MESSAGE_ACTIONS)


def make_large_feed_df(spark: SparkSession, num_rows: int) -> DataFrame:
    """Build a single-partition feed of events five seconds apart, with sequential post IDs."""
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id % 100 AS user_id",
        "id AS post_id",
        "timestamp_seconds(1672617600 + 5 * id) AS time",
        "'view' AS action",
        *(f"1 AS {name}" for name in ("gender", "age", "exp_group")),
        *(f"if(id % 2 = 0, 'a', NULL) AS {name}" for name in ("os", "source", "city")),
        "time AS loaded_at",
    )


def make_units_df(
    spark: SparkSession, arms: dict[int, Iterable[tuple[int, int]]]
) -> DataFrame:
    """Build a DataFrame of experiment units from each arm's ``(likes, views)`` pairs."""
    unit_counts = [
        (arm, int(likes), int(views))
        for arm, counts in arms.items()
        for likes, views in counts
    ]
    units = [
        (arm, user_id, likes, views, likes / views if views else None)
        for user_id, (arm, likes, views) in enumerate(unit_counts)
    ]
    return create_literal_df(spark, units, EXPERIMENT_UNITS)


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_after(owner, method: str, calls: int = 1) -> Iterator[None]:
    """Patch a method to raise ``Stop`` once it has completed ``calls`` times."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) >= calls:
            raise Stop
        return result

    with patch.object(owner, method, wrapper):
        yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with per-task metrics on exit.

    Metrics are parsed from a Spark event log written to ``folder``, which must not exist yet.
    """
    folder.mkdir()
    context, tasks = spark.sparkContext._jsc.sc(), []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        context.applicationAttemptId(),
        spark._jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            tasks.append(
                {
                    "memory": metrics["Peak Execution Memory"],
                    "read": metrics["Input Metrics"]["Records Read"],
                    "sent": metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    "received": metrics["Shuffle Read Metrics"]["Total Records Read"],
                    "written": metrics["Output Metrics"]["Records Written"],
                }
            )


def run_cases_concurrently(run_case: Callable, cases: Iterable) -> dict[object, Future]:
    """Run the cases in a thread pool, since a single case leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(records, key=_sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    tuples = [tuple(row.values()) for row in to_records(df.select(*(columns or "*")))]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_single_row(result: DataFrame | pa.Table) -> dict:
    (row,) = to_records(result)
    return row


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = to_records(actual)
    expected_rows = to_records(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"\n  found {left}\n wanted {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB statement's result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    return utc(value) if isinstance(value, datetime) else value


def _sort_key(row: dict) -> tuple:
    exact_key = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | None)
    ]
    rounded_key = [
        f"{value + 0:.6e}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]
    return exact_key, rounded_key


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        # Results rounded to 9 decimals can differ by 1e-9 when a tie rounds differently.
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.01e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
