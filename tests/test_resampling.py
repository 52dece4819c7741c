"""Test bootstrap and A/A subsampling against theory and enumeration, and their reports."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from feedgauge import runtime
from feedgauge.experiments import resampling
from feedgauge.frames import create_literal_df
from feedgauge.functions.hashing import poisson_weight
from feedgauge.functions.measures import safe_divide
from feedgauge.plans import experiment_reports
from feedgauge.plans.sections import ReportFolder
from feedgauge.queries import experiments, experiments_sql
from feedgauge.sources import schemas
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_single_row,
    to_pandas,
    to_records,
    rows,
    run_sql,
    make_units_df,
)


@pytest.fixture(scope="module")
def units(spark):
    rng = np.random.default_rng(0)
    views = rng.integers(0, 40, (2, 60))
    return make_units_df(
        spark, {arm: zip(rng.binomial(views[arm], 0.2), views[arm]) for arm in (0, 1)}
    )


def test_bootstrap_replicates_match_theoretical_standard_error(spark, datasets):
    units_pdf = run_sql(experiments_sql.EXPERIMENT_UNITS, datasets["large"]).to_pandas()
    replicates_pdf = to_pandas(
        experiments.poisson_bootstrap_ctr(spark, datasets["large"])
    )
    assert sorted(replicates_pdf.replicate) == list(range(1000))
    for arm, column in ((1, "ctr_control"), (2, "ctr_treatment")):
        arm_pdf = units_pdf[units_pdf.exp_group == arm]
        pooled_ctr = arm_pdf.likes.sum() / arm_pdf.views.sum()
        std_error = (
            np.linalg.norm(arm_pdf.likes - pooled_ctr * arm_pdf.views)
            / arm_pdf.views.sum()
        )
        assert replicates_pdf[column].mean() == approx(pooled_ctr, abs=0.2 * std_error)
        assert replicates_pdf[column].std() == approx(std_error, rel=0.15)
    assert abs(replicates_pdf.ctr_control.corr(replicates_pdf.ctr_treatment)) < 0.12
    interval = get_single_row(
        experiments.bootstrap_ctr_interval(spark, datasets["large"])
    )
    bounds = np.quantile(
        replicates_pdf.ctr_control - replicates_pdf.ctr_treatment, [0.025, 0.975]
    )
    assert [interval["diff_low"], interval["diff_high"]] == approx(bounds)


@pytest.mark.parametrize("replicates", [1, 5000])
def test_batched_bootstrap_matches_per_replicate_reference(units, replicates):
    units = units.selectExpr(
        "nullif(int(user_id % 3), 2) AS exp_group",
        "user_id",
        "if(user_id % 3 = 0 OR user_id % 7 = 0, NULL, likes) AS likes",
        "if(user_id % 5 = 0, NULL, views) AS views",
    )
    exploded_df = units.selectExpr(
        "*", f"explode(sequence(0, {replicates - 1})) AS replicate"
    )
    weight = poisson_weight("xxhash64(xxhash64(3L, exp_group, user_id), replicate)")
    grouped = exploded_df.withColumn("weight", weight).groupBy("replicate", "exp_group")
    expected_df = grouped.agg(
        safe_divide("sum(weight * likes)", "sum(weight * views)", "ctr")
    )
    assert rows(resampling.bootstrap_ctrs(units, replicates, seed=3)) == rows(
        expected_df
    )


def test_zero_weight_replicate_has_null_ctr(spark):
    replicates_df = resampling.poisson_bootstrap(
        make_units_df(spark, {0: [(1, 4)]}), 0, 1, 2000
    )
    outcomes = Counter(rows(replicates_df, "ctr_control", "ctr_treatment", "diff"))
    assert set(outcomes) == {(0.25, None, None), (None, None, None)}
    assert outcomes[None, None, None] == approx(2000 / math.e, rel=0.1)


@pytest.mark.parametrize(
    "method", [resampling.poisson_bootstrap, resampling.subsample_tests]
)
def test_resampling_depends_on_seed_not_partitioning(units, method):
    baseline_df = method(units, 0, 1, 50, seed=1)
    assert_rows_equal(
        baseline_df, method(units.repartition(5, "likes"), 0, 1, 50, seed=1)
    )
    assert rows(baseline_df) != rows(method(units, 0, 1, 50, seed=-1))


def test_subsamples_match_with_and_without_broadcast(units, monkeypatch):
    broadcast_result_df = resampling.subsample_tests(units, 0, 1, 50)
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 0)
    assert_rows_equal(resampling.subsample_tests(units, 0, 1, 50), broadcast_result_df)


def test_subsampling_is_uniform_without_replacement(spark):
    # CTRs are powers of two, so a sample's mean uniquely identifies its units.
    arm = [(2**power, 1) for power in range(6)]
    tests_df = resampling.subsample_tests(
        make_units_df(spark, {0: arm, 1: [*arm, (5, 0)]}), 0, 1, 4000
    )
    sample_sums = np.rint(np.array(rows(tests_df, "mean_a", "mean_b")) * 3)
    subset_sums = {sum(likes for likes, _ in subset) for subset in combinations(arm, 3)}
    for arm_sums in sample_sums.T:
        counts = Counter(arm_sums)
        assert set(counts) == subset_sums
        assert sum((count - 200) ** 2 / 200 for count in counts.values()) < 45
    assert abs(np.corrcoef(sample_sums.T)[0, 1]) < 0.06


@pytest.mark.parametrize(
    ("arm", "size"), [([], 0), ([(1, 2)], 0), ([(1, 2), (1, 3)], 1)]
)
def test_undersized_arms_return_all_replicates(spark, arm, size):
    tests_df = resampling.subsample_tests(
        make_units_df(spark, {0: arm, 1: [(1, 2)] * 9}), 0, 1, 3
    )
    assert rows(tests_df, "replicate", "sample_size", "p_value") == [
        (n, size, None) for n in range(3)
    ]
    assert (
        get_single_row(resampling.false_positive_rate(tests_df))["false_positive_rate"]
        == 0
    )


def test_subsample_means_match_finite_population_standard_error(spark, datasets):
    units_pdf = (
        run_sql(experiments_sql.AA_UNITS, datasets["large"]).to_pandas().dropna()
    )
    arm_ctrs = {
        side: units_pdf.ctr[units_pdf.exp_group == arm]
        for side, arm in (("a", 2), ("b", 3))
    }
    tests_pdf = to_pandas(experiments.aa_subsample_pvalues(spark, datasets["large"]))
    sample_size = min(500, min(map(len, arm_ctrs.values())) // 2)
    assert sorted(tests_pdf.replicate) == list(range(10_000)) and set(
        tests_pdf.sample_size
    ) == {sample_size}
    for side, ctr in arm_ctrs.items():
        std_error = math.sqrt(ctr.var() / sample_size * (1 - sample_size / len(ctr)))
        assert tests_pdf[f"mean_{side}"].std() == approx(std_error, rel=0.03)
        assert tests_pdf[f"mean_{side}"].mean() == approx(
            ctr.mean(), abs=0.04 * std_error
        )
    histogram_df = experiments.aa_pvalue_histogram(spark, datasets["large"])
    for p_high, share in rows(histogram_df, "p_high", "cumulative_share"):
        assert share == approx((tests_pdf.p_value <= p_high).mean())


def test_p_value_bins_include_their_upper_edge(spark):
    edges = [(i / 50,) for i in range(51)]
    tests_df = create_literal_df(spark, [*edges, (None,)], {"p_value": "double"})
    counts = [
        count
        for _, count in rows(
            resampling.p_value_histogram(tests_df), "bin", "replicates"
        )
    ]
    assert counts == [2, *[1] * 48, 2]


@pytest.mark.parametrize("dataset", ["sample", "empty"])
def test_aa_report_matches_full_sample_and_subsample_tests(spark, datasets, dataset):
    report_df = experiments.aa_split_report(spark, datasets[dataset])
    full_test_df = report_df.select("n_a", "n_b", "mean_a", "mean_b", "t", "p_value")
    assert_matches_sql(full_test_df, experiments_sql.AA_FULL_TEST, datasets[dataset])
    subsamples_df = experiments.aa_subsample_pvalues(spark, datasets[dataset])
    rejection_count = subsamples_df.where("p_value <= 0.05").count()
    assert rows(report_df, "false_positive_rate", "passed") == [
        (rejection_count / 10_000, rejection_count <= 500)
    ]


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_ab_report_matches_pairwise_test_results(spark, datasets, dataset):
    def get_reference_row(query, condition):
        return get_single_row(
            run_sql(f"SELECT * FROM ({query}) WHERE {condition}", datasets[dataset])
        )

    pair_filter = "group_a = 1 AND group_b = 2 AND metric ="
    ctr_test = get_reference_row(
        experiments_sql.MANN_WHITNEY_ARM_PAIRS, f"{pair_filter} 'ctr'"
    )
    views_test = get_reference_row(
        experiments_sql.MANN_WHITNEY_ARM_PAIRS, f"{pair_filter} 'views'"
    )
    control, treatment = (
        get_reference_row(experiments_sql.ARM_POOLED_CTR, f"exp_group = {arm}")
        for arm in (1, 2)
    )
    diffs = to_pandas(experiments.poisson_bootstrap_ctr(spark, datasets[dataset]))[
        "diff"
    ]
    expected = {
        "n_control": control["users"],
        "n_treatment": treatment["users"],
        "pooled_control": control["ctr"],
        "pooled_treatment": treatment["ctr"],
        "ctr_p": ctr_test["p_two_sided"],
        "ctr_p_less": ctr_test["p_less"],
        "ctr_p_greater": ctr_test["p_greater"],
        "views_rank_p": views_test["p_two_sided"],
        "views_welch_p": get_reference_row(
            experiments_sql.WELCH_ARM_PAIRS, f"{pair_filter} 'views'"
        )["p_two_sided"],
        "diff_mean": diffs.mean(),
        "diff_sd": diffs.std(),
    }
    assert get_single_row(
        experiments.ab_ctr_report(spark, datasets[dataset])
    ) == approx(expected)


def test_ab_report_returns_null_statistics_for_empty_input(spark, datasets):
    assert rows(experiments.ab_ctr_report(spark, datasets["empty"])) == [
        (0, 0, *[None] * 9)
    ]


def test_reports_write_all_sections(spark, units, tmp_path):
    def count_rows_by_section(report_name):
        return {
            path.name: spark.read.parquet(str(path)).count()
            for path in (tmp_path / report_name).iterdir()
        }

    experiment_reports.write_aa_report(
        units, 0, 1, ReportFolder(str(tmp_path / "aa"), "1"), replicates=20
    )
    common_counts = {"summary": 1, "arm_sizes": 2, "box_summaries": 2}
    assert count_rows_by_section("aa") == common_counts | {
        "histograms": 100,
        "p_values": 20,
        "p_value_histogram": 50,
    }

    experiment_reports.write_ab_report(
        units, 0, 1, ReportFolder(str(tmp_path / "ab"), "1"), replicates=20
    )
    assert count_rows_by_section("ab") == common_counts | {
        "ctr_summaries": 2,
        "normality": 2,
        "histograms": 200,
        "low_exposure": 2,
        "replicates": 20,
        "replicate_histograms": 300,
        "bootstrap_interval": 1,
    }

    experiment_reports.write_linearized_report(
        units, [(0, 1)], ReportFolder(str(tmp_path / "likes"), "1")
    )
    assert count_rows_by_section("likes") == {"summary": 2, "histograms": 200}


def test_duplicate_upload_only_changes_line_counts(spark, tmp_path):
    # Synthetic CSV with one malformed line.
    csv_text = "exp_group,user_id,likes,views\n1,1,1,4\n1,2,2,4\n2,3,3,4\n2,4,1,5\n2,5,1,0\n2,x,1,1"

    def write_report(upload_count):
        files_df = create_literal_df(
            spark, [(n, "s", csv_text) for n in range(upload_count)], schemas.UNIT_FILES
        )
        return experiment_reports.write_past_studies_report(
            files_df, ReportFolder(str(tmp_path), str(upload_count))
        )

    original_report = write_report(1)
    reupload_report = write_report(2)
    assert_rows_equal(original_report["summary"], reupload_report["summary"])
    assert to_records(reupload_report["line_tallies"]) == [
        {
            "study": "s",
            "lines": 12,
            "rejected_lines": 2,
            "superseded_lines": 5,
            "units_without_views": 1,
            "units": 4,
        }
    ]
