"""Reports built from CSV files match reports built from precomputed experiment units."""

from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from feedgauge.experiments.normality import shapiro_wilk
from feedgauge.experiments.units import ARM_METRIC_KEYS, unpivot_unit_metrics
from feedgauge.frames import create_literal_df
from feedgauge.operators import uploads
from feedgauge.plans.experiment_reports import write_ab_report
from feedgauge.plans.sections import ReportFolder
from feedgauge.plans.study_reports import write_study_report
from feedgauge.queries import experiments, warehouse_sql
from feedgauge.sources import csv_files
from tests.support import (
    assert_rows_equal,
    get_single_row,
    to_pandas,
    to_records,
    rows,
    run_sql,
    session_settings,
    make_units_df,
)


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("study")
    rng = np.random.default_rng(0)
    views = rng.integers(0, 40, size=80)
    units_df = make_units_df(
        spark, {arm: zip(rng.binomial(views, arm / 9), views) for arm in (2, 3)}
    )
    units_pdf = to_pandas(units_df)
    units_pdf.assign(likes=0)[:100].to_csv(base_dir / "1.csv", index=False)
    units_pdf.to_csv(base_dir / "2.csv", index=True, lineterminator="\r\n")
    paths = {"ranker": [str(path) for path in Path(base_dir).glob("*.csv")]}
    csv_report = write_study_report(
        spark, paths, ReportFolder(str(base_dir / "files"), "1")
    )
    return (
        units_df,
        csv_report,
        write_ab_report(units_df, 2, 3, ReportFolder(str(base_dir / "units"), "1")),
    )


@pytest.mark.parametrize(
    "name",
    ["ctr_summaries", "normality", "histograms", "box_summaries", "low_exposure"],
)
def test_csv_report_diagnostics_match_units_report(reports, name):
    _, csv_report, units_report = reports
    section_df = csv_report[name].drop("study")
    assert_rows_equal(section_df, units_report[name].select(section_df.columns))


def test_diagnostics_match_per_arm_statistics(reports):
    units_df, _, sections = reports
    assert_rows_equal(
        sections["normality"],
        shapiro_wilk(unpivot_unit_metrics(units_df, ["ctr"]), ARM_METRIC_KEYS),
    )
    for arm, arm_pdf in to_pandas(units_df).groupby("exp_group"):
        ctrs = arm_pdf.ctr.dropna()
        arm_filter = f"exp_group = {arm}"
        summary = get_single_row(sections["ctr_summaries"].where(arm_filter))
        assert (summary["mean"], summary["skewness"]) == approx(
            (ctrs.mean(), ctrs.skew())
        )
        assert get_single_row(sections["box_summaries"].where(arm_filter))[
            "q3"
        ] == approx(ctrs.quantile(0.75))
        assert get_single_row(sections["low_exposure"].where(arm_filter))[
            "low_view_users"
        ] == sum(arm_pdf.views < 10)
        assert (
            get_single_row(sections["arm_sizes"].where(arm_filter))["likes"]
            == arm_pdf.likes.sum()
        )
        bins = rows(
            sections["histograms"].where(f"{arm_filter} AND metric = 'views'"),
            "bin",
            "count",
        )
        assert [count for _, count in bins] == np.histogram(arm_pdf.views, 50)[
            0
        ].tolist()


def test_csv_report_hypothesis_tests_match_units_report(reports):
    _, csv_report, units_report = reports
    actual = get_single_row(csv_report["summary"])
    expected = get_single_row(units_report["summary"])
    for name in actual.keys() & expected.keys():
        tolerance = 0.15 * expected["diff_sd"] if name.startswith("diff") else 0
        assert actual[name] == approx(expected[name], rel=1e-9, abs=tolerance)
    rank_result = get_single_row(csv_report["rank_tests"].where("metric = 'ctr'"))
    welch_result = get_single_row(csv_report["welch_tests"].where("metric = 'views'"))
    assert rank_result["p_less"] == approx(expected["ctr_p_less"])
    assert welch_result["p_two_sided"] == approx(expected["views_welch_p"])


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_file_round_trip_preserves_uploaded_study_units(spark, datasets, dataset):
    query = f"""
        SELECT study, exp_group, count(*) AS n, sum(likes) / nullif(sum(views), 0) AS pooled
        FROM (FROM ({warehouse_sql.PARSED_UNIT_FILES}) WHERE status = 'ok'
              QUALIFY row_number() OVER (PARTITION BY study, exp_group, user_id
                                         ORDER BY file_id DESC, line_no DESC) = 1)
        GROUP BY ALL"""
    expected = to_records(run_sql(query, datasets[dataset]))
    arm_stats = {
        (arm["study"], arm["exp_group"]): (arm["n"], arm["pooled"]) for arm in expected
    }
    actual = to_records(experiments.unit_files_ab_report(spark, datasets[dataset]))
    assert len(actual) == len(arm_stats) - len({study for study, _ in arm_stats})
    for row in actual:
        for role in ("control", "treatment"):
            actual_stats = (row[f"n_{role}"], row[f"pooled_{role}"])
            assert actual_stats == approx(arm_stats[row["study"], row[f"{role}_group"]])


def parse_unit_rows(lines_df):
    units_df = uploads.deduplicate_uploads(lines_df).where("user_id IS NOT NULL")
    return rows(units_df, "user_id", "likes", "views")


def test_large_file_is_read_in_parallel_and_keeps_last_line_per_user(
    spark, tmp_path, monkeypatch
):
    data_lines = [f"{i},{i % 50},1,{i // 2}" for i in range(2000)]
    (tmp_path / "units.csv").write_text(
        "\r\n".join(["views,user_id,exp_group,likes", *data_lines])
    )
    monkeypatch.setattr(csv_files, "_STRETCH_BYTES", 2500)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        lines_df = csv_files.read_study_lines(spark, {"large": str(tmp_path)})
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 20
        assert [row.line for row in lines_df.orderBy("line_no").collect()][
            1:
        ] == data_lines
        actual = parse_unit_rows(uploads.parse_unit_lines(lines_df))
    assert actual == [(i % 50, i // 2, i) for i in range(1950, 2000)]


def test_malformed_uploads_parse_identically_after_file_round_trip(spark, tmp_path):
    header = "exp_group,user_id,likes,views"
    # These malformed inputs are synthetic.
    csv_texts = [
        f"{header}\r\n1,1,2,3\r\n1,2,2,3\r",
        f"\ufeff{header}\n1,3,2,3\n",
        f"\n{header}\n1,4,2,3\n",
        f"{header}\n1,5,2,3\r1,6,2,3\n{header}\n\n1,7,2,3",
        "",
        None,
    ]
    schema = {"file_id": "bigint", "study": "string", "csv_text": "string"}
    files_df = create_literal_df(
        spark, [(file_id, "s", text) for file_id, text in enumerate(csv_texts)], schema
    )
    paths = csv_files.write_study_files(files_df, str(tmp_path / "files"))
    actual = parse_unit_rows(
        uploads.parse_unit_lines(csv_files.read_study_lines(spark, paths))
    )
    assert (
        actual
        == parse_unit_rows(uploads.parse_unit_files(files_df))
        == [(1, 2, 3), (7, 2, 3)]
    )


def test_many_uploads_share_directories_and_partitions_and_preserve_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "parallelism", lambda spark: 2, raising=False)
    files_df = spark.range(2400).selectExpr(
        "id * 7 % 2400 - 1200 AS file_id", "'s' AS study", "string(file_id) AS csv_text"
    )
    paths = csv_files.write_study_files(files_df, str(tmp_path / "files"))
    is_dir_flags = [path.is_dir() for path in Path(paths["s"]).rglob("*")]
    assert is_dir_flags.count(False) == 2400 and is_dir_flags.count(True) <= 6
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        lines_df = csv_files.read_study_lines(spark, paths)
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() <= 8
        assert [int(line) for _, line in rows(lines_df, "file_id", "line")] == list(
            range(-1200, 1200)
        )
    assert lines_df.sparkSession is spark
