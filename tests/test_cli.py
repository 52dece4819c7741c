"""Tests that each CLI subcommand runs its job with the given options."""

import pytest

from feedgauge import cli
from tests import odd_tables
from tests.support import to_records, run_cases_concurrently

LOG_ARGS = "--feed {data}/feed_actions --messages {data}/message_actions"
FEED_ARGS = "--feed {data}/feed_actions"
WEEK_ARGS = "--first-day 2023-01-01 --last-day 2023-01-07"

# Maps each command line to an output column and a value expected in that column.
CLI_CASES = {
    f"load-cube {LOG_ARGS} --run-time 2023-01-05T12:00 --register cube": (
        "event_date",
        "2023-01-04",
    ),
    f"load-cube {LOG_ARGS} --run-time 2023-01-05 --latest-profile": (
        "event_date",
        "2023-01-04",
    ),
    f"load-cube {LOG_ARGS} --run-time 2023-01-05 --profile-store {{data}}/known": (
        "dimension",
        "os",
    ),
    f"load-named-cube {LOG_ARGS} --run-time 2023-01-05 --table daily": (
        "event_date",
        "2023-01-04",
    ),
    f"backfill-cube {LOG_ARGS} {WEEK_ARGS}": ("event_date", "2023-01-07"),
    f"refresh-cube {LOG_ARGS} --last-refresh 2023-03-20 --input {{data}}/stored_cube": (
        "event_date",
        "a/b=c",
    ),
    "migrate-cube --input {data}/stored_cube": ("loads", "3"),
    f"merge-users {LOG_ARGS} --delivery all": ("user_id", "-1"),
    f"sketch-users {LOG_ARGS} {WEEK_ARGS}": ("service", "app"),
    "ingest-export --input {data}/log_export_lines --delivery all": (
        "status",
        "missing_key",
    ),
    "ingest-units --input {data}/unit_files --delivery all": ("status", "bad_header"),
    f"feed-report {FEED_ARGS} --run-time 2023-01-09": ("event_date", "2023-01-02"),
    f"app-report {LOG_ARGS} --run-time 2023-01-09": ("label", "08-01"),
    f"today {FEED_ARGS} --run-time 2023-01-09T15:00+03:00": (
        "slot_start",
        "2023-01-09 11:45:00+00:00",
    ),
    f"check-alerts {LOG_ARGS} --run-time 2023-01-09T12:00 --coef 0": (
        "status",
        "alert",
    ),
    f"catch-up-alerts {LOG_ARGS} --last-check 2023-02-21": ("event_date", "2023-02-22"),
    f"assign-arms {LOG_ARGS} --salt autumn --arm-count 7": ("assigned_group", "6"),
    f"audit-split {FEED_ARGS} {WEEK_ARGS} --salt s --salt-count 9 --arm-count 2 --arms 0,1": (
        "salt",
        "s9",
    ),
    "study-report --study old {data}/units.csv": ("pooled_control", "0.3"),
    "aa-report --units {data}/units.csv --arms 5,6 --seed 3": ("sample_size", "2"),
    "ab-report --units {data}/units.csv --arms 5,6": ("pooled_control", "0.3"),
    f"linearized-report {FEED_ARGS} {WEEK_ARGS} --pairs 2,1 0,3": (
        "control_group",
        "2",
    ),
    f"predict-churn {LOG_ARGS} --first-day 2023-01-02": ("predictor", "model"),
    f"forecast-views {FEED_ARGS} --first-day 2023-01-09": ("slots", "672"),
    f"predict-uplift {FEED_ARGS} {WEEK_ARGS} --arms 0,3": ("predicted", "low"),
    f"stream daily-kpis {LOG_ARGS} --forget-after-days 5": ("event_date", "2023-02-23"),
    f"monitor-experiment {FEED_ARGS} {WEEK_ARGS} --pairs 3,0 --files-per-batch 1": (
        "control_group",
        "3",
    ),
    "query service_overlap_totals --data {odd}": ("segment", "recipient_only"),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("inputs")
    for name, table in odd_tables.build_tables().items():
        odd_tables.write_parquet(
            data_dir / name / "all.parquet", table, odd_tables.SCHEMAS[name]
        )
    lines = [f"{user},{5 + user % 2},{user},{user},10" for user in range(8)]
    (data_dir / "units.csv").write_text(
        "\n".join([",exp_group,user_id,likes,views", *lines])
    )
    return data_dir


@pytest.fixture(scope="module")
def results(spark, data, datasets, tmp_path_factory):
    output_dirs = {line: str(tmp_path_factory.mktemp("output")) for line in CLI_CASES}

    def run_command(line):
        argv = [arg.format(data=data, odd=datasets["odd"]) for arg in line.split()]
        args = cli.build_parser().parse_args([*argv, "--output", output_dirs[line]])
        return to_records(args.handler(spark, args))

    return run_cases_concurrently(run_command, CLI_CASES)


@pytest.mark.parametrize("line", CLI_CASES, ids=lambda line: line.split()[0])
def test_subcommand(results, line):
    column, value = CLI_CASES[line]
    assert value in {str(row[column]) for row in results[line].result()}


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("ab-report --arms 1,2", "either --units"),
        ("ab-report --arms 1", "invalid arm_pair"),
        (f"stream cube {FEED_ARGS}", "needs --messages"),
        (f"stream archive {FEED_ARGS} --forget-after-days 1", "no state to forget"),
        (f"assign-arms {LOG_ARGS} --salt a --arm-count 0", "invalid positive_int"),
        ("feed-report --feed {data}/nowhere", "Path does not exist"),
        (
            "feed-report --feed {data}/message_actions",
            "column action (string) is missing",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, data, tmp_path, capsys, line, complaint
):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                *(arg.format(data=data) for arg in line.split()),
                "--output",
                str(tmp_path),
            ]
        )
    assert complaint in capsys.readouterr().err


def test_help_describes_every_standard_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in cli.STANDARD_QUERIES.values())
