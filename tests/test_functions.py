"""Test date functions, distribution tails and hashing against independent reference values."""

import hashlib
import math
from datetime import date, datetime, timedelta, timezone
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.frames import create_literal_df
from feedgauge.functions import distributions, hashing, periods
from feedgauge.functions.periods import utc
from tests.support import make_feed_row, make_feed_df, get_single_row, to_records, rows

UTC_DATETIMES = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(UTC_DATETIMES, min_size=1, max_size=40))
def test_days_weeks_and_slots_use_utc_calendar(spark, timestamps):
    times_df = create_literal_df(
        spark, [(timestamp,) for timestamp in timestamps], {"time": "timestamp"}
    )
    text_col = periods.format_utc_minute("time").alias("text")
    result_df = times_df.select(
        "time",
        periods.to_event_date(),
        periods.to_week_start(),
        periods.to_slot_start(),
        text_col,
    )
    for row in to_records(result_df):
        time = row["time"]
        assert row["event_date"] == time.date()
        assert row["week_start"] == time.date() - timedelta(days=time.weekday())
        slot = time.replace(minute=time.minute // 15 * 15, second=0, microsecond=0)
        assert row["slot_start"] == slot
        assert row["text"] == f"{time:%Y-%m-%d %H:%M}"


@pytest.mark.parametrize(
    ("now", "slot"),
    [
        ("2023-02-22 12:00", "2023-02-22 11:45"),
        ("2023-02-22 12:14:59", "2023-02-22 11:45"),
        ("2023-02-22 00:00", "2023-02-21 23:45"),
        ("2023-02-22 03:05+03:00", "2023-02-21 23:45"),
    ],
)
def test_last_closed_slot_is_derived_from_current_time(now, slot):
    assert periods.last_closed_slot(now) == utc(slot)


def test_period_filters_use_half_open_intervals(spark):
    times = [
        "2023-01-01 23:59:59.9",
        "2023-01-02",
        "2023-01-03 23:59:59.9",
        "2023-01-04",
    ]
    feed = make_feed_df(
        spark, [make_feed_row(user_id, time) for user_id, time in enumerate(times)]
    )

    def get_user_ids(df):
        return [user_id for (user_id,) in rows(df, "user_id")]

    assert get_user_ids(
        periods.filter_between_dates(feed, "2023-01-02", "2023-01-03")
    ) == [1, 2]
    assert (
        get_user_ids(periods.filter_between_dates(feed, "2023-01-03", "2023-01-01"))
        == []
    )
    assert get_user_ids(periods.filter_trailing_days(feed, "2023-01-04 11:00", 2)) == [
        1,
        2,
    ]
    assert get_user_ids(
        periods.filter_on_days(feed, [date(2023, 1, 4), date(2023, 1, 1)])
    ) == [0, 3]
    assert get_user_ids(periods.filter_before(feed, "2023-01-02")) == [0]
    assert get_user_ids(periods.filter_same_slot(feed, "2023-01-04", days=2)) == [1, 3]


def evaluate(spark, column):
    return get_single_row(spark.range(1).select(column.alias("value")))["value"]


@pytest.mark.parametrize("t", [0.0, 0.3, -1.9, 2.1, 40.0])
def test_student_tails_match_closed_forms(spark, t):
    cauchy_tail = 1 - 2 * math.atan(abs(t)) / math.pi
    assert evaluate(
        spark, distributions.student_two_sided(f"{t}D", "1")
    ) == pytest.approx(cauchy_tail)
    two_dof_tail = 1 - abs(t) / math.sqrt(2 + t * t)
    assert evaluate(
        spark, distributions.student_two_sided(f"{t}D", "2")
    ) == pytest.approx(two_dof_tail)


@pytest.mark.parametrize("t", [0.001, 1.0, 3.0, 8.0])
def test_student_tails_converge_to_normal_for_large_degrees_of_freedom(spark, t):
    actual = evaluate(spark, distributions.student_two_sided(f"{t}D", "1e9"))
    assert actual == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-5, abs=0)


def test_normal_and_chi_square_functions(spark):
    for z in (-2.0, 0.0, 1.5, 30.0):
        tail = evaluate(spark, distributions.normal_upper_tail(f"{z}D"))
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-10, abs=0)
    for probability in (1e-9, 0.3, 0.975):
        quantile = (
            distributions.with_normal_quantile(spark.range(1), "z", f"{probability}D")
            .first()
            .z
        )
        assert quantile == pytest.approx(NormalDist().inv_cdf(probability))
    tail = evaluate(spark, distributions.chi_square_upper_tail("6", "2"))
    assert tail == pytest.approx(math.exp(-3))
    assert evaluate(spark, distributions.normal_upper_tail("double(NULL)")) is None


def test_normal_quantiles_are_accurate_from_centre_to_extreme_tails(spark):
    tails = [10.0**-power for power in range(3, 16)]
    probabilities = [
        *(step / 200 for step in range(1, 200)),
        *tails,
        *(1 - p for p in tails),
        1e-300,
    ]
    df = create_literal_df(
        spark, [(p,) for p in [*probabilities, 0.0, 1.0, None]], {"p": "double"}
    )
    actual = dict(distributions.with_normal_quantile(df, "z", "p").collect())
    assert [actual.pop(p) for p in (0.0, 1.0, None)] == [None] * 3
    assert actual == pytest.approx(
        {p: NormalDist().inv_cdf(p) for p in probabilities}, rel=1e-14, abs=0
    )


@pytest.mark.parametrize("arms", [1, 5, 2**31 - 1])
def test_hashed_arm_uses_full_md5_digest(spark, arms):
    user_ids = [-(2**63), -1, *range(9), 2**63 - 1]
    users = create_literal_df(
        spark, [(user_id,) for user_id in user_ids], {"user_id": "bigint"}
    )
    actual = rows(
        users.withColumn("arm", hashing.hashed_arm("user_id", "it's é", arms))
    )
    digests = {
        user_id: hashlib.md5(f"{user_id}-it's é".encode()).digest()
        for user_id in user_ids
    }
    assert actual == [
        (user_id, int.from_bytes(digest) % arms) for user_id, digest in digests.items()
    ]


def test_hashed_arm_rejects_invalid_arm_count():
    with pytest.raises(ValueError, match="between 1 and"):
        hashing.hashed_arm("user_id", "salt", 0)


def test_hashed_weights_follow_poisson_distribution(spark):
    draws = spark.range(500_000).withColumn("uniform", F.xxhash64("id"))
    counts = dict(
        rows(draws.groupBy(hashing.poisson_weight("uniform").alias("weight")).count())
    )
    for weight in range(7):
        expected = 500_000 / math.e / math.factorial(weight)
        assert counts[weight] == pytest.approx(expected, abs=4 * math.sqrt(expected))
