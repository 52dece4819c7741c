"""Check ranks, descriptive statistics and hypothesis tests against known and brute-force values."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pytest import approx

from feedgauge.experiments import linearization, shapes, significance
from feedgauge.experiments.normality import shapiro_wilk
from feedgauge.frames import create_literal_df
from feedgauge.operators import ordering
from feedgauge.queries import experiments, experiments_sql
from tests.support import get_single_row, to_records, rows, run_sql, make_units_df

A = [0.1, 0.2, 0.2, 0.3, 0.4]
B = [0.2, 0.4, 0.5, 0.5, 0.6, 0.9]
ARM_KEY = ["exp_group"]


def make_values_df(spark, *samples):
    values = [
        (arm, "m", float(value))
        for arm, sample in enumerate(samples)
        for value in sample
    ]
    return create_literal_df(
        spark, values, {"exp_group": "int", "metric": "string", "value": "double"}
    )


def make_edge_case_sample(seed, size=600):
    """Generate a sample with mixed signs and magnitudes, a dense cluster and one-third zeros."""
    rng = np.random.default_rng(seed)
    wide_range_values = rng.normal(size=size // 3) * 10.0 ** rng.integers(
        -8, 8, size // 3
    )
    return np.concatenate(
        [
            wide_range_values,
            1 + rng.random(size // 3) / 1e3,
            np.zeros(size // 3),
            [-0.0, 5e-324],
        ]
    )


def shapiro_w(sample):
    """Compute the reference Shapiro-Wilk W statistic from the full weight vector."""
    sorted_sample, n = np.sort(sample), len(sample)
    scores = np.array(
        [NormalDist().inv_cdf((rank + 0.625) / (n + 0.25)) for rank in range(n)]
    )
    corrections = [
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
    ]
    tail_weights = scores[-2:] / np.linalg.norm(scores) + corrections
    inner_weights = (
        scores[2:-2]
        / np.linalg.norm(scores[2:-2])
        * math.sqrt(1 - 2 * tail_weights @ tail_weights)
    )
    return (
        np.corrcoef(
            np.concatenate([-tail_weights[::-1], inner_weights, tail_weights]),
            sorted_sample,
        )[0, 1]
        ** 2
    )


def test_positions_and_quantiles_match_sorted_array(spark):
    sample = make_edge_case_sample(1)
    ranks_df = ordering.rank_value_counts(
        ordering.value_counts(make_values_df(spark, sample), ARM_KEY), ARM_KEY
    )
    assert rows(ordering.positions(ranks_df, ARM_KEY), "position", "value") == list(
        enumerate(sorted(sample))
    )
    probabilities = {
        "lowest": 0,
        "tenth": 0.1,
        "third": 1 / 3,
        "most": 0.777,
        "highest": 1,
    }
    actual = get_single_row(ranks_df.agg(*ordering.quantiles(probabilities)))
    assert list(actual.values()) == approx(
        np.quantile(sample, list(probabilities.values())), rel=1e-12
    )


def test_high_frequency_value_expands_to_all_positions(spark):
    counts_df = create_literal_df(
        spark, [(0.0, 25_000), (1.0, 2)], {"value": "double", "weight": "bigint"}
    )
    positions_df = ordering.positions(ordering.rank_value_counts(counts_df, []), [])
    assert rows(positions_df, "position", "value") == [
        (n, float(n >= 25_000)) for n in range(25_002)
    ]


def test_skewness_is_bias_corrected_and_null_where_undefined(spark):
    summary_df = shapes.describe(
        make_values_df(spark, [1, 2, 4, 8, 30], [0.1] * 7, [1, 2], [5]), ARM_KEY
    )
    assert rows(summary_df, "exp_group", "sd", "skewness") == [
        (0, approx(math.sqrt(145)), approx(1.975910)),
        (1, 0, None),
        (2, approx(math.sqrt(0.5)), None),
        (3, None, None),
    ]


def test_histogram_puts_constant_values_in_first_bin_and_zero_fills_missing_arm(spark):
    histogram_df = shapes.histogram(
        make_values_df(spark, [3, 3]), ["metric"], "exp_group", 2, [0, 1]
    )
    assert rows(histogram_df, "exp_group", "bin", "count") == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]


def test_welch_on_known_samples(spark):
    result = get_single_row(
        significance.welch_between_arms(make_values_df(spark, A, B))
    )
    actual = [
        result[name] for name in ("t", "df", "p_two_sided", "p_less", "p_greater")
    ]
    assert actual == approx(
        [-2.574959, 7.533609, 0.034536, 0.017268, 0.982732], abs=1e-6
    )


def test_welch_is_null_for_one_value_or_two_constant_arms(spark):
    values_df = make_values_df(spark, [0.1] * 30, [0.7] * 30, [0.5], A).repartition(7)
    valid_tests_df = significance.welch_between_arms(values_df).where(
        "p_two_sided IS NOT NULL"
    )
    assert rows(valid_tests_df, "group_a", "group_b") == [(0, 3), (1, 3)]


def test_mann_whitney_on_known_samples(spark):
    result = get_single_row(
        significance.mann_whitney_between_arms(make_values_df(spark, A, B))
    )
    actual = [
        result[name] for name in ("u_a", "u_b", "p_two_sided", "p_less", "p_greater")
    ]
    assert actual == approx([3.5, 26.5, 0.041723, 0.020861, 0.986838], abs=1e-6)


def test_mann_whitney_u_matches_pairwise_comparison_count(spark):
    a = make_edge_case_sample(2)
    b = make_edge_case_sample(3, 300)
    result = get_single_row(
        significance.mann_whitney_test(make_values_df(spark, a, b), [], "exp_group = 0")
    )
    assert result["u_a"] == (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2


def test_mann_whitney_handles_billions_of_ties_and_fully_tied_samples(spark):
    schema = {
        "case": "string",
        "value": "double",
        "count_a": "bigint",
        "count_b": "bigint",
    }
    tie_count = 4 * 10**9
    counts = [
        ("tied", 1.0, 3, 4),
        ("huge", 0.0, tie_count, tie_count),
        ("huge", 1.0, tie_count, tie_count),
    ]
    tests_df = significance.mann_whitney(
        create_literal_df(spark, counts, schema), ["case"]
    )
    assert rows(tests_df, "case", "u_a", "p_two_sided") == [
        ("huge", 2.0 * tie_count**2, 1),
        ("tied", 6, None),
    ]


def test_shapiro_wilk_matches_known_values_and_is_null_where_undefined(spark):
    sample = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    tests_df = shapiro_wilk(make_values_df(spark, sample, A, [2] * 9, [1]), ARM_KEY)
    assert rows(tests_df, "exp_group", "w", "p_value") == [
        (0, approx(0.788815, abs=1e-6), approx(0.006704, abs=1e-6)),
        *((arm, None, None) for arm in (1, 2, 3)),
    ]


@pytest.mark.parametrize("size", [8, 150])
def test_shapiro_wilk_p_values_are_uniform_for_normal_samples(spark, size):
    samples = np.random.default_rng(4).normal(size=(1000, size))
    p_values = [
        p
        for (p,) in rows(
            shapiro_wilk(make_values_df(spark, *samples), ARM_KEY), "p_value"
        )
    ]
    assert np.abs(p_values - np.linspace(0, 1, 1000)).max() < 0.05


def test_shapiro_wilk_flags_large_samples(spark):
    sample = np.random.default_rng(5).integers(0, 3, 30_000)
    result = get_single_row(shapiro_wilk(make_values_df(spark, sample), ARM_KEY))
    assert result["w"] == approx(shapiro_w(sample), rel=1e-9)
    assert result["p_is_approximate"] and result["p_value"] < 1e-50


@pytest.mark.parametrize("dataset", ["large", "odd", "empty"])
def test_arm_normality_and_approximate_quantiles_match_reference(
    spark, datasets, dataset
):
    units_pdf = run_sql(experiments_sql.EXPERIMENT_UNITS, datasets[dataset]).to_pandas()
    normality_results = to_records(
        experiments.ctr_normality_test(spark, datasets[dataset])
    )
    assert len(normality_results) == units_pdf.dropna().exp_group.nunique()
    for result in normality_results:
        sample = units_pdf.ctr[units_pdf.exp_group == result["exp_group"]].dropna()
        assert result["n"] == len(sample)
        is_defined = len(sample) >= 6 and sample.nunique() > 1
        assert result["w"] == (
            approx(shapiro_w(sample), rel=1e-10) if is_defined else None
        )

    estimates = to_records(experiments.arm_quantiles_approx(spark, datasets[dataset]))
    assert len(estimates) == 7 * (
        len(normality_results) + units_pdf.exp_group.nunique()
    )
    for row in estimates:
        sample = units_pdf[row["metric"]][
            units_pdf.exp_group == row["exp_group"]
        ].dropna()
        rank = len(sample) * row["percent"] / 100
        tolerance = 0.001 * len(sample) + 1
        assert row["n"] == len(sample)
        assert (sample < row["estimate"]).sum() <= rank + tolerance
        assert (sample <= row["estimate"]).sum() >= rank - tolerance


def test_adjusted_p_values_match_benjamini_hochberg(spark):
    p_values = np.round(np.random.default_rng(6).random(200) ** 3, 3)
    tests_df = create_literal_df(
        spark, [(float(p),) for p in p_values], {"p_value": "double"}
    )
    for p, adjusted_p in rows(significance.with_adjusted_p(tests_df)):
        assert adjusted_p == approx(
            min(q * 200 / (p_values <= q).sum() for q in p_values if q >= p)
        )


def test_linearized_likes_use_pooled_control_ctr(spark):
    units_df = make_units_df(spark, {0: [(1, 4), (3, 6)], 3: [(3, 5)], 4: [(9, 9)]})
    actual = rows(
        linearization.linearize(units_df, [(0, 3)]), "control_ctr", "linearized_likes"
    )
    assert actual == [(0.4, approx(-0.6)), (0.4, approx(0.6)), (0.4, approx(1))]


def test_linearized_test_is_null_when_variance_is_only_rounding_error(spark):
    constant_ctr_units = [(n, 3 * n) for n in (1, 7, 11, 1234)]
    arms = {
        0: constant_ctr_units,
        1: constant_ctr_units[:3],
        2: [(1, 0), (2, 0)],
        3: [(0, 5), (4, 5)],
    }
    tests_df = linearization.linearized_test(
        make_units_df(spark, arms), [(0, 1), (0, 3), (2, 3), (0, 9)]
    )
    assert rows(
        tests_df.where("t IS NOT NULL"), "control_group", "treatment_group"
    ) == [(0, 3)]
    assert rows(tests_df, "n_control", "n_treatment") == [
        (2, 2),
        (4, 0),
        (4, 2),
        (4, 3),
    ]


def test_single_pass_linearized_test_is_numerically_stable_with_extreme_outlier(spark):
    rng = np.random.default_rng(8)
    views = np.append(rng.integers(1, 100, (2, 500)), [[10**9], [50]], axis=1)
    likes = rng.binomial(views, 0.2)
    units_df = make_units_df(
        spark, {arm: zip(likes[arm], views[arm]) for arm in (0, 1)}
    )
    control, treatment = likes - likes[0].sum() / views[0].sum() * views
    std_error = math.sqrt((control.var(ddof=1) + treatment.var(ddof=1)) / 501)
    expected_t = (treatment.mean() - control.mean()) / std_error
    assert get_single_row(linearization.linearized_test(units_df, [(0, 1)]))[
        "t"
    ] == approx(expected_t, rel=1e-6)


def test_position_lookup_matches_sorted_samples(spark):
    samples = [make_edge_case_sample(0), [0.0] * 2000 + A, [7.0]]
    ranks_df = ordering.rank_value_counts(
        ordering.value_counts(make_values_df(spark, *samples), ARM_KEY), ARM_KEY
    )
    expected = [
        (arm, *indexed_value)
        for arm, sample in enumerate(samples)
        for indexed_value in enumerate(sorted(sample))
    ]
    schema = {"exp_group": "int", "position": "bigint"}
    positions_df = create_literal_df(spark, [row[:2] for row in expected], schema)
    assert (
        rows(ordering.lookup_values_by_position(positions_df, ranks_df, ARM_KEY))
        == expected
    )


def test_position_lookup_scales_to_trillions_without_exploding_counts(spark):
    counts_df = spark.range(3).selectExpr(
        "0 AS exp_group", "id * 1D AS value", f"{10**12} AS weight"
    )
    positions_df = spark.range(10**12 - 1, 10**12 + 1).selectExpr(
        "0 AS exp_group", "id AS position"
    )
    actual_df = ordering.lookup_values_by_position(
        positions_df, ordering.rank_value_counts(counts_df, ARM_KEY), ARM_KEY
    )
    assert rows(actual_df, "position", "value") == [(10**12 - 1, 0), (10**12, 1)]
