"""Test that loading uploads and deliveries is idempotent."""

import pytest
from pyspark.sql import DataFrameWriter

from feedgauge.frames import create_literal_df
from feedgauge.plans import ingestion, user_state
from feedgauge.plans.sections import ReportFolder
from feedgauge.sources import schemas
from feedgauge.sources.csv_files import read_csv, write_csv
from feedgauge.sources.logs import read_log
from tests.support import (
    Stop,
    make_feed_row,
    make_feed_df,
    make_messages_df,
    rows,
    make_message_row,
    stop_after,
)

# All input lines below, including the malformed ones, are synthetic test data.
FEED_LINE = "7\t2023-01-02 10:00:00\tview\t1\t20\tiOS\tads\t2"


def test_export_ingestion_is_idempotent_and_preserves_same_day_deliveries(
    spark, tmp_path
):
    lines = [(1, "feed", FEED_LINE), (2, "feed", "cut sho")]
    lines = create_literal_df(spark, lines, schemas.LOG_EXPORT_LINES)
    for delivery in ("monday", "tuesday", "tuesday"):
        result = ingestion.ingest_log_export(lines, delivery, str(tmp_path))
    assert rows(result, "line_id", "status") == [(1, "ok"), (2, "bad_shape")]
    feed = read_log(spark, str(tmp_path / "feed"), "feed", basic=True)
    assert rows(feed, "user_id", "action") == [(7, "view"), (7, "view")]
    assert (tmp_path / "feed" / "event_date=2023-01-02").is_dir()
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine, "line", "status") == [("cut sho", "bad_shape")] * 2


def test_corrected_delivery_overwrites_all_its_previous_rows(spark, tmp_path):
    def load_delivery(delivery, *raw_lines):
        lines = [(line_id, "feed", text) for line_id, text in enumerate(raw_lines)]
        lines_df = create_literal_df(spark, lines, schemas.LOG_EXPORT_LINES)
        return rows(
            ingestion.ingest_log_export(lines_df, delivery, str(tmp_path)), "status"
        )

    next_day_line = FEED_LINE.replace("01-02", "01-03")
    load_delivery("other", FEED_LINE, "cut sho")
    assert load_delivery("a/b: é", FEED_LINE, "cut sho") == [("bad_shape",), ("ok",)]
    assert load_delivery("a/b: é", next_day_line, next_day_line) == [("ok",), ("ok",)]
    assert load_delivery("a/b: é") == []
    for table in ("feed", "quarantine"):
        assert rows(spark.read.parquet(str(tmp_path / table)), "delivery") == [
            ("other",)
        ]


def test_empty_rerun_overwrites_edition_and_failed_rerun_preserves_it(spark, tmp_path):
    def write_edition(edition, df):
        ReportFolder(str(tmp_path), edition).write("section", df)
        write_csv(df, str(tmp_path / "export"), edition)

    write_edition("kept", spark.range(1))
    write_edition("../10:00", spark.range(3))
    write_edition("../10:00", spark.range(0))
    with pytest.raises(Exception, match="broken"):
        write_edition("kept", spark.range(1).filter("raise_error('broken') IS NULL"))
    assert rows(spark.read.parquet(str(tmp_path / "section"))) == [(0, "kept")]
    for edition, expected in {"kept": [(0,)], "../10:00": []}.items():
        assert (
            rows(read_csv(spark, str(tmp_path / "export"), edition, {"id": "int"}))
            == expected
        )


def test_unit_file_ingestion_is_idempotent_and_quarantines_invalid_lines(
    spark, tmp_path
):
    csv_text = "exp_group,user_id,likes,views\n1,5,1,4\n\n1,6,one,4"
    files = create_literal_df(spark, [(1, "study", csv_text)], schemas.UNIT_FILES)
    for _ in range(2):
        ingestion.ingest_unit_files(files, "monday", str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path / "units")), "user_id", "ctr") == [
        (5, 0.25)
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine, "line_no", "line", "status") == [
        (4, "1,6,one,4", "bad_value")
    ]


def test_user_state_recovers_from_interrupted_merge_and_skips_replayed_delivery(
    spark, tmp_path
):
    state_path = str(tmp_path / "users")
    first_delivery = make_feed_df(
        spark, [make_feed_row(1, "2023-01-02 10:00")]
    ), make_messages_df(spark)
    same_day_view = make_feed_row(1, "2023-01-02 09:00")
    message = make_message_row(2, 9, "2023-01-03")
    second_delivery = make_feed_df(spark, [same_day_view]), make_messages_df(
        spark, [message]
    )

    def read_state():
        users = user_state.read_user_state(spark, state_path)
        return rows(users, "user_id", "active_days", "views", "messages")

    assert read_state() == []
    assert user_state.merge_delivery(*first_delivery, "first", state_path)
    with stop_after(DataFrameWriter, "parquet"), pytest.raises(Stop):
        user_state.merge_delivery(*second_delivery, "second", state_path)
    assert read_state() == [(1, 1, 1, 0)]
    assert user_state.merge_delivery(*second_delivery, "second", state_path)
    assert not user_state.merge_delivery(*first_delivery, "first", state_path)
    assert read_state() == [(1, 1, 2, 0), (2, 1, 0, 1)]
