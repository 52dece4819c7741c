"""Test that readers enforce schemas and sinks handle reruns and interrupted writes."""

import os
import shutil
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.frames import create_literal_df
from feedgauge.functions.periods import filter_between_dates, to_event_date
from feedgauge.operators.events import union_service_logs
from feedgauge.plans.sections import ReportFolder
from feedgauge.sources.csv_files import read_csv, read_units_csv, write_csv
from feedgauge.sources.ledger import CommitLog
from feedgauge.sources.logs import read_log
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.tables import Table
from tests.support import (
    make_feed_row,
    assert_rows_equal,
    make_feed_df,
    make_messages_df,
    get_single_row,
    rows,
    make_message_row,
)

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)
NOTES_SCHEMA = {"event_date": "date", "name": "string"}


@pytest.fixture
def messages(spark):
    return make_messages_df(
        spark,
        [
            make_message_row(1, 2, "2023-03-12 02:30"),
            make_message_row(2, None, "2023-01-02", age=None),
        ],
    )


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv"])
@pytest.mark.parametrize("spelling", ["receiver_id", "reciever_id"])
def test_columns_are_resolved_by_name_in_every_format(
    spark, messages, tmp_path, kind, spelling
):
    source_df = messages.select(F.lit("x").alias("extra"), *reversed(messages.columns))
    source_df = source_df.withColumnRenamed("receiver_id", spelling)
    source_df.write.option("header", "true").save(str(tmp_path / "log"), kind)
    assert_rows_equal(read_log(spark, str(tmp_path / "log"), "message", kind), messages)


@pytest.mark.parametrize("kind", ["parquet", "table"])
def test_read_log_accepts_misspelled_receiver_id_and_narrower_types(
    spark, messages, tmp_path, kind
):
    source_df = messages.withColumnRenamed("receiver_id", "reciever_id").withColumns(
        {
            "user_id": F.col("user_id").cast("int"),
            "time": F.expr("convert_timezone('UTC', time::timestamp_ntz)"),
        }
    )
    source_df.write.parquet(str(tmp_path / "log"))
    source_df.createOrReplaceTempView("stored_messages")
    location = "stored_messages" if kind == "table" else str(tmp_path / "log")
    actual_df = read_log(spark, location, "message", kind)
    assert actual_df.dtypes == messages.dtypes
    assert_rows_equal(actual_df, messages)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, messages, tmp_path):
    invalid_df = messages.drop("os").withColumn("age", F.col("age").cast("string"))
    invalid_df.write.parquet(str(tmp_path / "log"))
    with pytest.raises(
        SchemaError, match=r"age is string, but must be int.*os \(string\) is missing"
    ):
        read_log(spark, str(tmp_path / "log"), "message")


def test_basic_log_defaults_loaded_at_to_event_time(spark, tmp_path):
    feed_df = make_feed_df(spark, [make_feed_row(1, "2023-01-02")])
    feed_df.drop("post_id", "city", "loaded_at").write.parquet(str(tmp_path / "log"))
    with pytest.raises(SchemaError, match="loaded_at"):
        read_log(spark, str(tmp_path / "log"), "feed")
    actual = get_single_row(read_log(spark, str(tmp_path / "log"), "feed", basic=True))
    assert actual == get_single_row(feed_df) | {"post_id": None, "city": None}


def test_date_filter_handles_union_of_partitioned_and_unpartitioned_logs(
    spark, messages, tmp_path
):
    feed_df = make_feed_df(
        spark, [make_feed_row(7, "2023-01-02 23:59"), make_feed_row(8, "2023-01-03")]
    )
    feed_df.select("*", to_event_date()).write.partitionBy("event_date").parquet(
        str(tmp_path / "log")
    )
    events_df = union_service_logs(
        read_log(spark, str(tmp_path / "log"), "feed"), messages
    )
    assert rows(filter_between_dates(events_df, MONDAY, MONDAY), "user_id") == [
        (2,),
        (7,),
    ]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    assert rows(table.read()) == []
    table.replace_partitions(
        create_literal_df(spark, [(MONDAY, "a"), (TUESDAY, "b")], NOTES_SCHEMA)
    )
    table.replace_partitions(create_literal_df(spark, [(TUESDAY, "c")], NOTES_SCHEMA))
    assert rows(table.read()) == [(MONDAY, "a"), (TUESDAY, "c")]
    assert rows(table.read([TUESDAY, date(2020, 1, 1)])) == [(TUESDAY, "c")]


def test_files_follow_table_sort_order(spark, tmp_path):
    schema = {"id": "bigint", "batch_id": "bigint"}
    table = Table(spark, str(tmp_path), schema, ("batch_id",), order_by=("id",))
    table.replace_partitions(spark.range(50, 0, -1, 1).withColumn("batch_id", F.lit(7)))
    assert [row.id for row in table.read().collect()] == list(range(1, 51))


def test_insert_new_skips_existing_keys_including_nulls(spark, tmp_path):
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    table.insert_new(
        create_literal_df(spark, [(MONDAY, None)], NOTES_SCHEMA), list(NOTES_SCHEMA)
    )
    table.insert_new(
        create_literal_df(spark, [(MONDAY, None), (MONDAY, "")], NOTES_SCHEMA),
        list(NOTES_SCHEMA),
    )
    assert rows(table.read()) == [(MONDAY, None), (MONDAY, "")]


def test_append_ignores_uncommitted_files_from_killed_writer(spark, tmp_path):
    staging_table = Table(spark, str(tmp_path / "killed"), NOTES_SCHEMA)
    staging_table.append(create_literal_df(spark, [(MONDAY, "a")], NOTES_SCHEMA))
    stale_task_dir = (
        tmp_path / "notes" / "_temporary" / "0" / "task_202301020000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "killed", stale_task_dir)
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    table.insert_new(
        create_literal_df(spark, [(MONDAY, "a")], NOTES_SCHEMA), list(NOTES_SCHEMA)
    )
    assert rows(table.read()) == [(MONDAY, "a")]


def test_table_can_be_queried_through_catalog(spark, tmp_path):
    table = Table(spark, os.path.relpath(tmp_path / "it's notes"), NOTES_SCHEMA)
    table.register("notes")
    assert spark.table("notes").isEmpty()
    table.append(create_literal_df(spark, [(MONDAY, "a")], NOTES_SCHEMA))
    table.register("notes")
    assert rows(spark.table("notes"), *NOTES_SCHEMA) == [(MONDAY, "a")]


def test_commit_log_preserves_fields_and_rejects_concurrent_writer(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "ledger"))
    commit_log.record(day="Monday", count=1)
    concurrent_writer = CommitLog(spark, str(tmp_path / "ledger"))
    commit_log.record(count=2)
    with pytest.raises(FileExistsError):
        concurrent_writer.record(count=3)
    assert CommitLog(spark, str(tmp_path / "ledger")).latest == {
        "day": "Monday",
        "count": 2,
    }


def test_overwriting_report_edition_preserves_other_output(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    ReportFolder(str(tmp_path), "007").write("numbers", spark.range(1))
    ReportFolder(str(tmp_path), "7").write("numbers", spark.range(5))
    assert rows(ReportFolder(str(tmp_path), "7").write("numbers", spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert (
        spark.read.parquet(
            ReportFolder(str(tmp_path), "007").location("numbers")
        ).count()
        == 1
    )
    assert (tmp_path / "keep.txt").read_text() == "mine"


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=30))
@example(
    [
        "",
        " a ",
        '"',
        '""',
        ",",
        "\r",
        "a\r\nb",
        "\n",
        "\\",
        "\\N",
        "#",
        "\x00",
        "\ufeff",
        "text",
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    export_dir = str(tmp_path_factory.mktemp("export"))
    schema = {"text": "string", "n": "bigint"}
    source_df = create_literal_df(
        spark, [(text, 2**63 - 1 if text else None) for text in texts], schema
    )
    write_csv(source_df.coalesce(1), export_dir, "today")
    assert rows(read_csv(spark, export_dir, "today", schema)) == rows(source_df)


def test_rerun_overwrites_csv_export(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path), "today")
    write_csv(spark.range(1), str(tmp_path), "today")
    assert rows(read_csv(spark, str(tmp_path), "today", {"id": "bigint"})) == [(0,)]


@pytest.mark.parametrize(
    "text",
    [
        "exp_group,user_id,likes,views,CTR\n1,10000000001,1,4,0.9\n2,7,3,0,inf\n",
        ",views,likes,user_id,exp_group\r\n0,4,1,10000000001,1\r\n1,0,3,7,2\r\n",
    ],
)
def test_unit_files_are_read_by_column_name(spark, tmp_path, text):
    (tmp_path / "units.csv").write_bytes(text.encode())
    units_df = read_units_csv(spark, str(tmp_path / "units.csv"))
    assert rows(units_df) == [(1, 10000000001, 1, 4, 0.25), (2, 7, 3, 0, None)]


def test_unit_files_with_missing_columns_or_mismatched_headers_are_rejected(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("exp_group,user_id,likes\n1,1,1\n")
    with pytest.raises(SchemaError, match="lacks views"):
        read_units_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("exp_group,user_id,likes,views\n1,1,1,9\n")
    (tmp_path / "b.csv").write_text("exp_group,user_id,views,likes\n1,2,9,1\n")
    with pytest.raises(Exception, match="Not a valid"):
        read_units_csv(spark, str(tmp_path)).collect()
