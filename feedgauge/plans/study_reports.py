"""Full A/B report for multiple studies, built from experiment unit CSVs instead of the log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.experiments import shapes, significance
from feedgauge.experiments.normality import shapiro_wilk
from feedgauge.experiments.pairs import explode_pair_arms
from feedgauge.experiments.resampling import bootstrap_ctrs
from feedgauge.experiments.units import low_exposure
from feedgauge.frames import unpivot_metrics, union_by_name
from feedgauge.functions.measures import count_rows, max_columns, safe_divide
from feedgauge.operators import uploads
from feedgauge.plans.sections import ReportFolder, Sections
from feedgauge.runtime import materialize
from feedgauge.skew import join_summaries
from feedgauge.sources.csv_files import read_study_lines

_ARM_KEY = ["study", "exp_group"]
_COMPARISON_KEY = ["study", "treatment_group", "control_group"]


def write_study_report(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    folder: ReportFolder,
    seed: int = 0,
    replicates: int = 1000,
) -> Sections:
    """Compare each study's arms with its lowest-numbered arm; the main results are in ``summary``.

    ``paths`` maps each study to its files or directories. Invalid lines are skipped. Users are
    deduplicated per arm, keeping the last line of the last file in path order. Differences and
    one-sided tests compare control against treatment. All studies run in the same Spark jobs.
    """
    lines = uploads.parse_unit_lines(read_study_lines(spark, paths))
    # Filter after materializing, or predicate pushdown would re-split each line for every check.
    units = materialize(uploads.deduplicate_uploads(lines)).filter(
        "user_id IS NOT NULL"
    )
    pooled_ctr = safe_divide("sum(double(likes))", "sum(double(views))", "pooled")
    arm_stats = folder.write(
        "arm_sizes", units.groupBy(*_ARM_KEY).agg(count_rows("n"), pooled_ctr)
    )
    pair_arms = explode_pair_arms(
        arm_stats.selectExpr(
            "study",
            "exp_group AS treatment_group",
            "min(exp_group) OVER (PARTITION BY study) AS control_group",
        ).filter("treatment_group != control_group")
    )
    metric_values = unpivot_metrics(
        units, [*_ARM_KEY, "user_id"], ["ctr", "views"]
    ).filter("value IS NOT NULL")
    ctrs = metric_values.filter("metric = 'ctr'")
    comparison_values = join_summaries(metric_values, pair_arms, _ARM_KEY, "user_id")
    test_keys = [*_COMPARISON_KEY, "metric"]
    in_control = "NOT is_treatment"
    bootstrap_df = bootstrap_ctrs(units, replicates, seed, by=["study"])
    paired_replicates = _pair_arm_metrics(bootstrap_df, pair_arms, ["replicate"], "ctr")
    stored_sections = folder.write_all(
        {
            "replicates": paired_replicates.selectExpr(
                "*", "ctr_control - ctr_treatment AS diff"
            ),
            "rank_tests": significance.mann_whitney_test(
                comparison_values, test_keys, in_control
            ),
            "welch_tests": significance.welch_test(
                comparison_values, test_keys, "value", in_control
            ),
            "ctr_summaries": shapes.describe(ctrs, _ARM_KEY),
            "normality": shapiro_wilk(ctrs, _ARM_KEY),
            "histograms": shapes.histogram(
                metric_values, ["study", "metric"], "exp_group"
            ),
            "box_summaries": shapes.box_summary(ctrs, _ARM_KEY),
            "low_exposure": low_exposure(units, by=["study"]),
        }
    )
    chart_data = unpivot_metrics(
        stored_sections["replicates"], [*_COMPARISON_KEY, "replicate"]
    ).selectExpr("*", "if(metric = 'diff', 'difference', 'pooled_ctr') AS chart")
    derived_sections = {
        "replicate_histograms": shapes.histogram(
            chart_data, [*_COMPARISON_KEY, "chart"], "metric", 100
        ),
        "summary": _build_summary(
            _pair_arm_metrics(arm_stats, pair_arms, [], "n", "pooled"), stored_sections
        ),
    }
    return {
        "arm_sizes": arm_stats,
        **stored_sections,
        **folder.write_all(derived_sections),
    }


def _pair_arm_metrics(
    arm_stats: DataFrame, pair_arms: DataFrame, keys: list[str], *metrics: str
) -> DataFrame:
    """Pivot ``metrics`` into control and treatment columns, grouped by comparison and ``keys``."""
    agg_exprs = (
        F.expr(
            f"max(if(is_treatment = {role == 'treatment'}, {metric}, NULL)) AS {metric}_{role}"
        )
        for metric in metrics
        for role in ("control", "treatment")
    )
    return (
        arm_stats.join(pair_arms, _ARM_KEY)
        .groupBy(*_COMPARISON_KEY, *keys)
        .agg(*agg_exprs)
    )


def _build_summary(pair_stats: DataFrame, sections: Sections) -> DataFrame:
    rank_tests = sections["rank_tests"].filter("metric = 'ctr'")
    diff_aggs = (
        F.avg("diff").alias("diff_mean"),
        F.stddev_samp("diff").alias("diff_sd"),
    )
    combined_df = union_by_name(
        [
            pair_stats,
            rank_tests.selectExpr(*_COMPARISON_KEY, "p_two_sided AS ctr_p"),
            sections["replicates"].groupBy(*_COMPARISON_KEY).agg(*diff_aggs),
        ]
    )
    return combined_df.groupBy(*_COMPARISON_KEY).agg(
        *max_columns(*combined_df.columns[len(_COMPARISON_KEY) :])
    )
