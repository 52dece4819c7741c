"""End-to-end A/A and A/B test reports.

Each takes experiment units from ``experiment_units`` or ``read_units_csv``, writes its sections
to a report folder and returns them by name. The main results are in the ``summary`` section.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments import linearization, resampling, shapes, significance
from feedgauge.experiments.effects import study_tests
from feedgauge.experiments.normality import shapiro_wilk
from feedgauge.experiments.pairs import (
    PAIR_SCHEMA,
    TEST_RESULT_EXPRS,
    Pairs,
    get_distinct_arms,
    pooled_ctr,
)
from feedgauge.experiments.units import (
    ARM_METRIC_KEYS,
    arm_totals,
    low_exposure,
    unpivot_unit_metrics,
)
from feedgauge.frames import unpivot_metrics, union_by_name
from feedgauge.functions.measures import max_columns
from feedgauge.operators import uploads
from feedgauge.plans.sections import ReportFolder, Sections
from feedgauge.runtime import materialize, run_concurrently


def write_aa_report(
    units: DataFrame,
    arm_a: int,
    arm_b: int,
    folder: ReportFolder,
    seed: int = 0,
    replicates: int = 10_000,
) -> Sections:
    """Validate randomization by checking the false positive rate between two untreated arms."""
    units = _materialize_arm_units(units, (arm_a, arm_b))

    def write_overview() -> Sections:
        return folder.write_all(
            _build_overview_sections(units, (arm_a, arm_b), ["ctr"])
        )

    def write_test_results() -> Sections:
        subsamples = resampling.subsample_tests(
            units, arm_a, arm_b, replicates, seed=seed
        )
        subsamples = folder.write("p_values", subsamples)
        full_sample_test = significance.welch_test(
            units, [], "ctr", f"exp_group = {arm_a}"
        )
        full_sample_test = full_sample_test.selectExpr(
            "n_a", "n_b", "mean_a", "mean_b", *TEST_RESULT_EXPRS
        )
        derived_sections = {
            "p_value_histogram": resampling.p_value_histogram(subsamples),
            "summary": _merge_into_single_row(
                full_sample_test, resampling.false_positive_rate(subsamples)
            ),
        }
        return {"p_values": subsamples, **folder.write_all(derived_sections)}

    overview_sections, test_sections = run_concurrently(
        units.sparkSession, write_overview, write_test_results
    )
    return overview_sections | test_sections


def write_ab_report(
    units: DataFrame,
    control: int,
    treatment: int,
    folder: ReportFolder,
    seed: int = 0,
    replicates: int = 1000,
) -> Sections:
    """Test whether a treatment changed CTR, using rank tests and a bootstrap of pooled CTR.

    Per-user CTR is rarely normally distributed, as the distribution sections show. Views are also
    tested, because a change in exposure alone would change the variance of CTR.
    """
    units = _materialize_arm_units(units, (control, treatment))

    def write_overview() -> Sections:
        ctrs = unpivot_unit_metrics(units, ["ctr"])
        diagnostics = {
            "ctr_summaries": shapes.describe(ctrs, ARM_METRIC_KEYS),
            "normality": shapiro_wilk(ctrs, ARM_METRIC_KEYS),
            "low_exposure": low_exposure(units),
        }
        overview = _build_overview_sections(
            units, (control, treatment), ["ctr", "views"]
        )
        return folder.write_all(overview | diagnostics)

    def write_test_results() -> Sections:
        bootstrap_df = resampling.poisson_bootstrap(
            units, control, treatment, replicates, seed
        )
        bootstrap_df = folder.write("replicates", bootstrap_df)
        interval = resampling.bootstrap_interval(bootstrap_df)
        chart_name = F.expr("if(metric = 'diff', 'difference', 'pooled_ctr')")
        chart_data = unpivot_metrics(bootstrap_df, ["replicate"]).withColumn(
            "chart", chart_name
        )
        comparisons = _compare_arms(units, control, treatment)
        derived_sections = {
            "replicate_histograms": shapes.histogram(
                chart_data, ["chart"], "metric", bins=100
            ),
            "bootstrap_interval": interval,
            "summary": _merge_into_single_row(
                *comparisons, interval.select("diff_mean", "diff_sd")
            ),
        }
        return {"replicates": bootstrap_df, **folder.write_all(derived_sections)}

    overview_sections, test_sections = run_concurrently(
        units.sparkSession, write_overview, write_test_results
    )
    return overview_sections | test_sections


def write_linearized_report(
    units: DataFrame, pairs: Pairs, folder: ReportFolder
) -> Sections:
    """Test each pair of arms on CTR and linearized likes to compare metric sensitivity."""
    units = _materialize_arm_units(units, get_distinct_arms(pairs))
    linearized_units = linearization.linearize(units, pairs)
    metric_values = unpivot_metrics(
        linearized_units, [*PAIR_SCHEMA, "exp_group"], ["ctr", "linearized_likes"]
    )
    sections = {
        "histograms": shapes.histogram(
            metric_values, [*PAIR_SCHEMA, "metric"], "exp_group"
        ),
        "summary": linearization.metric_sensitivity(units, pairs),
    }
    return folder.write_all(sections)


def write_past_studies_report(files: DataFrame, folder: ReportFolder) -> Sections:
    """Run significance tests for past studies directly from their uploaded CSV files."""
    units = materialize(uploads.deduplicate_uploads(uploads.parse_unit_files(files)))
    sections = {
        "line_tallies": uploads.count_upload_outcomes(units),
        "summary": study_tests(units),
    }
    return folder.write_all(sections)


def _materialize_arm_units(units: DataFrame, arms: Sequence[int]) -> DataFrame:
    """Materialize the units in the given arms so that all sections share one scan of the log."""
    return materialize(units.filter(F.col("exp_group").isin(*arms)))


def _build_overview_sections(
    units: DataFrame, arms: Sequence[int], histogram_metrics: Sequence[str]
) -> Sections:
    metric_values = unpivot_unit_metrics(units, histogram_metrics)
    return {
        "arm_sizes": arm_totals(units),
        "histograms": shapes.histogram(
            metric_values, ["metric"], "exp_group", expected_series=arms
        ),
        "box_summaries": shapes.box_summary(
            unpivot_unit_metrics(units, ["ctr"]), ARM_METRIC_KEYS
        ),
    }


def _compare_arms(units: DataFrame, control: int, treatment: int) -> list[DataFrame]:
    in_control = f"exp_group = {control}"
    in_treatment = f"exp_group = {treatment}"
    arm_stats = units.agg(
        F.expr(f"count_if({in_control}) AS n_control"),
        F.expr(f"count_if({in_treatment}) AS n_treatment"),
        pooled_ctr(in_control, "pooled_control"),
        pooled_ctr(in_treatment, "pooled_treatment"),
    )
    metric_values = unpivot_unit_metrics(units, ["ctr", "views"])
    rank_tests = significance.mann_whitney_test(
        metric_values, ["metric"], in_control
    ).selectExpr(
        "if(metric = 'ctr', p_two_sided, NULL) AS ctr_p",
        "if(metric = 'ctr', p_less, NULL) AS ctr_p_less",
        "if(metric = 'ctr', p_greater, NULL) AS ctr_p_greater",
        "if(metric = 'views', p_two_sided, NULL) AS views_rank_p",
    )
    welch_result = significance.welch_test(units, [], "views", in_control)
    return [
        arm_stats,
        rank_tests,
        welch_result.selectExpr("p_two_sided AS views_welch_p"),
    ]


def _merge_into_single_row(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames into one row, taking the single non-null value of each column."""
    combined_df = union_by_name(dfs)
    return combined_df.agg(*max_columns(*combined_df.columns))
