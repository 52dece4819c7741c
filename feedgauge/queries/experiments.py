"""Queries for A/A validation, ranker A/B tests, planned experiments and past studies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments import (
    effects,
    linearization,
    normality,
    planning,
    resampling,
    shapes,
    significance,
    split_audit,
    units,
)
from feedgauge.experiments.pairs import get_distinct_arms
from feedgauge.functions.periods import filter_between_dates
from feedgauge.plans import experiment_reports, study_reports
from feedgauge.queries import inputs
from feedgauge.queries.inputs import AA_ARMS, AA_WEEK, AB_WEEK, MAIN_PAIR, RANKER_PAIRS
from feedgauge.runtime import make_scratch_path
from feedgauge.sources import csv_files, schemas

SPLIT_SALT = "exp1"
SPLIT_ARMS = 5
AUDIT_SALTS = tuple(f"exp{number}" for number in range(1, 1001))

_RANKER_ARMS = get_distinct_arms(RANKER_PAIRS)


def aa_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the A/A report and return its split validation summary."""
    folder = inputs.create_report_folder(spark, "aa")
    return experiment_reports.write_aa_report(
        _load_aa_units(spark, data_dir), *AA_ARMS, folder
    )["summary"]


def aa_subsample_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10,000 t-tests on random subsamples of the two A/A arms."""
    return resampling.subsample_tests(_load_aa_units(spark, data_dir), *AA_ARMS)


def aa_pvalue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of A/A subsample p-values, which are uniform for an unbiased split."""
    return resampling.p_value_histogram(aa_subsample_pvalues(spark, data_dir))


def ab_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the A/B report for the main pair and return its test results."""
    units_df = _load_ab_units(spark, data_dir, MAIN_PAIR)
    folder = inputs.create_report_folder(spark, "ab")
    return experiment_reports.write_ab_report(units_df, *MAIN_PAIR, folder)["summary"]


def linearized_likes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CTR and linearized likes report for both rankers and return its test results."""
    units_df = _load_ab_units(spark, data_dir)
    folder = inputs.create_report_folder(spark, "linearized")
    return experiment_reports.write_linearized_report(units_df, RANKER_PAIRS, folder)[
        "summary"
    ]


def unit_files_ab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each treatment arm of each uploaded study against that study's control."""
    files_df = inputs.table(spark, data_dir, "unit_files", schemas.UNIT_FILES)
    folder = inputs.create_report_folder(spark, "past-studies")
    return experiment_reports.write_past_studies_report(files_df, folder)["summary"]


def unit_files_ab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads as CSV files, run the full A/B analysis on them and return the test results."""
    files_df = inputs.table(spark, data_dir, "unit_files", schemas.UNIT_FILES)
    paths = csv_files.write_study_files(
        files_df, make_scratch_path(spark, "study-files")
    )
    return study_reports.write_study_report(
        spark, paths, inputs.create_report_folder(spark, "ab")
    )["summary"]


def experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the A/B week's experiment units to CSV and read them back."""
    folder = make_scratch_path(spark, "units")
    edition = AB_WEEK[0]
    csv_files.write_csv(_load_ab_units(spark, data_dir), folder, edition)
    return csv_files.read_csv(spark, folder, edition, schemas.EXPERIMENT_UNITS)


def hash_group_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to an arm using a salted hash."""
    return units.assign_arms(
        inputs.read_events(spark, data_dir), SPLIT_SALT, SPLIT_ARMS
    )


def hash_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arm sizes and the CTR false positive rate for A/A week users across 1,000 salts."""
    feed_df = inputs.feed(spark, data_dir)
    return split_audit.audit_splits(feed_df, AA_WEEK, AUDIT_SALTS, SPLIT_ARMS, AA_ARMS)


def arm_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for sample ratio mismatch in the A/A and A/B weeks, expecting equal arm sizes."""
    return units.arm_balance(
        inputs.feed(spark, data_dir), {"aa": AA_WEEK, "ab": AB_WEEK}
    )


def arm_crossover_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who appear in more than one arm."""
    return units.arm_crossovers(inputs.feed(spark, data_dir))


def arm_pooled_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, likes, views and pooled CTR per arm for the A/B week."""
    return units.arm_totals(_load_ab_units(spark, data_dir))


def arm_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for CTR, views and likes per arm."""
    return shapes.describe(
        _load_ab_values(spark, data_dir, "ctr", "views", "likes"), units.ARM_METRIC_KEYS
    )


def arm_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of CTR and views per arm."""
    metrics_df = _load_ab_values(spark, data_dir, "ctr", "views")
    return shapes.approximate_quantiles(metrics_df, units.ARM_METRIC_KEYS)


def arm_metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of CTR and views, with bin edges shared by the main pair's arms."""
    metrics_df = units.unpivot_unit_metrics(
        _load_ab_units(spark, data_dir, MAIN_PAIR), ["ctr", "views"]
    )
    histogram_df = shapes.histogram(
        metrics_df, ["metric"], "exp_group", expected_series=MAIN_PAIR
    )
    return histogram_df.withColumnRenamed("count", "users")


def ctr_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for user CTR per arm."""
    return shapes.box_summary(_load_ab_values(spark, data_dir, "ctr"), ["exp_group"])


def ctr_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on user CTR in each arm."""
    return normality.shapiro_wilk(
        _load_ab_values(spark, data_dir, "ctr"), ["exp_group"]
    )


def low_exposure_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with few views in each arm, broken down by low and high CTR."""
    return units.low_exposure(_load_ab_units(spark, data_dir))


def linearized_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's linearized likes using its pair's control CTR."""
    linearized_df = linearization.linearize(
        _load_ab_units(spark, data_dir, _RANKER_ARMS), RANKER_PAIRS
    )
    return linearized_df.selectExpr(
        "exp_group",
        "user_id",
        "control_group",
        "likes",
        "views",
        "control_ctr",
        "round(linearized_likes, 9) AS linearized_likes",
    )


def welch_arm_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Welch's t-tests on CTR and views across all arms."""
    return significance.welch_between_arms(
        _load_ab_values(spark, data_dir, "ctr", "views")
    )


def mann_whitney_arm_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Mann-Whitney U tests on CTR and views across all arms."""
    return significance.mann_whitney_between_arms(
        _load_ab_values(spark, data_dir, "ctr", "views")
    )


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1,000 Poisson bootstrap replicates of the main pair's pooled CTRs and their difference."""
    return resampling.poisson_bootstrap(
        _load_ab_units(spark, data_dir, MAIN_PAIR), *MAIN_PAIR
    )


def bootstrap_ctr_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 95% bootstrap confidence interval for the main pair's difference in pooled CTR."""
    return resampling.bootstrap_interval(poisson_bootstrap_ctr(spark, data_dir))


def smoothed_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ranker's effect on smoothed CTR."""
    return effects.smoothed_ctr_test(
        _load_ab_units(spark, data_dir, _RANKER_ARMS), RANKER_PAIRS
    )


def pre_period_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ranker's effect on CUPED-adjusted CTR, with A/A week user CTR as the covariate."""
    feed_df = inputs.feed(spark, data_dir)
    units_df = units.experiment_units(feed_df, AB_WEEK, _RANKER_ARMS)
    return effects.cuped_test(
        units_df, filter_between_dates(feed_df, *AA_WEEK), RANKER_PAIRS
    )


def cumulative_daily_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranker's cumulative effect and p-value for each day of the A/B week."""
    return linearization.daily_progress(
        inputs.feed(spark, data_dir), RANKER_PAIRS, AB_WEEK
    )


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main pair's treatment effect on CTR by gender, age, OS, source and city."""
    return effects.segment_effects(inputs.feed(spark, data_dir), *MAIN_PAIR, AB_WEEK)


def arm_retention_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ranker's effect on next-week feed retention and the share of users sending messages."""
    logs = inputs.read_logs(spark, data_dir)
    return effects.retention_guardrail(
        *logs, RANKER_PAIRS, AB_WEEK, inputs.FOLLOW_UP_WEEK
    )


def planned_experiments_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linearized likes test for every experiment in the plan."""
    plan_df = inputs.table(spark, data_dir, "experiment_plan", schemas.EXPERIMENT_PLAN)
    return linearization.scorecard(inputs.feed(spark, data_dir), plan_df)


def detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum detectable effect on CTR for tests of one to four weeks at current traffic."""
    feed_df = inputs.feed(spark, data_dir)
    return planning.minimum_detectable_effect(
        feed_df, inputs.YESTERDAY, arms=SPLIT_ARMS
    )


def _load_aa_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.experiment_units(inputs.feed(spark, data_dir), AA_WEEK, AA_ARMS)


def _load_ab_units(
    spark: SparkSession, data_dir: str, arms: Iterable[int] | None = None
) -> DataFrame:
    return units.experiment_units(inputs.feed(spark, data_dir), AB_WEEK, arms)


def _load_ab_values(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    return units.unpivot_unit_metrics(_load_ab_units(spark, data_dir), metrics)
