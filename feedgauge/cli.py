"""Command-line interface with one subcommand per job, for cron or any workflow scheduler."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments.split_audit import audit_splits
from feedgauge.experiments.units import assign_arms, experiment_units
from feedgauge.functions.measures import FEED, MESSAGE
from feedgauge.functions.periods import (
    filter_before,
    filter_between_dates,
    utc,
    utc_date,
)
from feedgauge.operators.anomalies import FENCE_COEFFICIENT
from feedgauge.operators.events import union_service_logs
from feedgauge.operators.kpis import compute_intraday_activity
from feedgauge.operators.profiles import latest_profiles
from feedgauge.plans import (
    alert_checks,
    audience_sketches,
    cube_loads,
    daily_reports,
    experiment_reports,
    ingestion,
    model_reports,
    profile_store,
    study_reports,
    user_state,
)
from feedgauge.plans.sections import ReportFolder
from feedgauge.queries import (
    experiments,
    monitoring,
    predictions,
    product,
    streams,
    warehouse,
)
from feedgauge.session import build_session
from feedgauge.sources import schemas
from feedgauge.sources.csv_files import read_units_csv
from feedgauge.sources.logs import read_log, read_table
from feedgauge.streaming import archive, closing_slots, live_cube, live_metrics
from feedgauge.streaming.experiment_monitor import ExperimentMonitor
from feedgauge.streaming.job import StreamJob

Handler = Callable[[SparkSession, Namespace], DataFrame]

STANDARD_QUERIES = {
    name: query
    for module in (warehouse, product, monitoring, experiments, predictions, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAM_JOBS = {
    "feed-slots": live_metrics.FeedSlots,
    "daily-kpis": live_metrics.DailyKpis,
    "daily-users": live_metrics.DailyUserEstimates,
    "shared-audience": live_metrics.SharedAudience,
    "message-activity": live_cube.MessageActivity,
    "cube": live_cube.DailyCube,
    "closed-slots": closing_slots.ClosedSlots,
    "watermarked-slots": closing_slots.WatermarkedSlots,
    "alerts": closing_slots.SlotAlerts,
    "archive": archive.FeedArchive,
}


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


def arm_pair(text: str) -> tuple[int, int]:
    """Parse a ``control,treatment`` string into a pair of arm ids."""
    control, treatment = text.split(",")
    return int(control), int(treatment)


def positive_int(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


_OPTIONS = {
    "query": {
        "choices": STANDARD_QUERIES,
        "metavar": "QUERY",
        "help": "one of those listed below",
    },
    "job": {"choices": STREAM_JOBS},
    "--feed": {"help": "location of the feed log"},
    "--messages": {"help": "location of the message log"},
    "--input": {"help": "Parquet table to load"},
    "--units": {"help": "CSV file of ready experiment units, instead of the feed"},
    "--data": {"help": "folder that holds the input tables"},
    "--output": {"help": "folder to write to"},
    "--format": {
        "default": "parquet",
        "choices": ("parquet", "orc", "csv", "json", "table"),
    },
    "--basic": {
        "action": "store_true",
        "help": "accept logs without posts, cities and load times",
    },
    "--run-time": {"type": utc, "help": "UTC instant of the run, by default now"},
    "--last-refresh": {
        "type": utc,
        "help": "UTC instant up to which loads are already included",
    },
    "--first-day": {"type": utc_date},
    "--last-day": {"type": utc_date, "help": "included"},
    "--delivery": {"help": "name of this delivery; loading a name again adds nothing"},
    "--append": {
        "action": "store_true",
        "help": "add to the day instead of replacing it",
    },
    "--latest-profile": {
        "action": "store_true",
        "help": "count each user under one profile only",
    },
    "--profile-store": {
        "help": "folder that remembers profiles, so only new loads are read"
    },
    "--register": {
        "help": "also enter the table in the cluster's metastore under this name"
    },
    "--table": {"help": "name of the catalog table, which is created if it is absent"},
    "--study": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "PATH"),
        "help": "repeatable",
    },
    "--salt-count": {
        "type": positive_int,
        "default": 1000,
        "help": "numbers to put after --salt",
    },
    "--coef": {
        "type": float,
        "default": FENCE_COEFFICIENT,
        "help": "width of the alert fences",
    },
    "--silence-as-zero": {
        "action": "store_true",
        "help": "let an empty slot raise alerts",
    },
    "--last-check": {"type": utc, "help": "UTC instant of the last check that ran"},
    "--arms": {"type": arm_pair, "metavar": "CONTROL,TREATMENT"},
    "--pairs": {"type": arm_pair, "nargs": "+", "metavar": "CONTROL,TREATMENT"},
    "--seed": {"type": int, "default": 0},
    "--salt": {"help": "text that makes this split differ from others"},
    "--arm-count": {"type": positive_int},
    "--edition": {"default": "latest", "help": "name under which the report is stored"},
    "--every": {
        "help": "keep running with this interval, such as '1 minute'; else drain and stop"
    },
    "--files-per-batch": {
        "type": positive_int,
        "help": "most files of a log in one batch",
    },
    "--forget-after-days": {
        "type": int,
        "help": "drop state, and rows later than this",
    },
}

_READ_USAGE = "[--format] [--basic]"
_LOGS_USAGE = f"--feed --messages {_READ_USAGE}"
_REPORT_USAGE = "--output [--edition]"
_STREAMING_USAGE = "--output [--every] [--files-per-batch]"
_UNITS_USAGE = f"[--units] [--feed] {_READ_USAGE} [--first-day] [--last-day]"

_COMMANDS: dict[str, tuple[str, Handler]] = {}


def _command(name: str, usage: str) -> Callable[[Handler], Handler]:
    """Register a subcommand. ``usage`` lists its options, with the optional ones in brackets."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (usage, handler)
        return handler

    return register


@_command(
    "load-cube",
    f"{_LOGS_USAGE} --output [--run-time] [--append] [--latest-profile] [--profile-store] [--register]",
)
def _load_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store yesterday's activity by gender, age and OS."""
    if args.latest_profile and args.profile_store:
        raise UsageError("give either --latest-profile or --profile-store")
    logs, profiles = _read_logs(spark, args), None
    if args.latest_profile:
        profiles = latest_profiles(*(filter_before(log, args.run_time) for log in logs))
    if args.profile_store:
        profiles = profile_store.refresh_profiles(
            *logs, args.run_time, args.profile_store
        )
    cube = cube_loads.load_daily_cube(
        *logs, args.run_time, args.output, args.append, profiles
    )
    if args.register:
        cube_loads.get_cube_table(spark, args.output).register(args.register)
    return cube


@_command("load-named-cube", f"{_LOGS_USAGE} --table --output [--run-time]")
def _load_named_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add yesterday, as loaded by now, to a named cube table that remembers its profiles."""
    return cube_loads.load_catalog_cube(
        *_read_logs(spark, args), args.run_time, args.table, args.output
    )


@_command("backfill-cube", f"{_LOGS_USAGE} --output --first-day --last-day")
def _backfill_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the cube for a range of days, resuming an earlier run."""
    cube_loads.backfill_cube(
        *_read_logs(spark, args), args.first_day, args.last_day, args.output
    )
    return cube_loads.get_cube_table(spark, args.output).read()


@_command("refresh-cube", f"{_LOGS_USAGE} --output --last-refresh [--input]")
def _refresh_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute a legacy cube's days that got new rows; --input seeds the target once."""
    if args.input:
        legacy_cube = read_table(spark, args.input, schemas.LEGACY_CUBE)
        cube_loads.import_legacy_cube(legacy_cube, args.output)
    return cube_loads.refresh_stale_days(
        *_read_logs(spark, args), args.last_refresh, args.output
    )


@_command("migrate-cube", "--input --output")
def _migrate_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give a legacy cube proper types and remove its duplicates."""
    legacy_cube = read_table(spark, args.input, schemas.LEGACY_CUBE)
    return cube_loads.migrate_legacy_cube(legacy_cube, args.output)


@_command("merge-users", f"{_LOGS_USAGE} --delivery --output")
def _merge_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a delivery of log rows to the per-user table."""
    user_state.merge_delivery(*_read_logs(spark, args), args.delivery, args.output)
    return user_state.read_user_state(spark, args.output)


@_command("sketch-users", f"{_LOGS_USAGE} --output --first-day --last-day")
def _sketch_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store daily user sketches and show the rolling audience."""
    logs = (
        filter_between_dates(log, args.first_day, args.last_day)
        for log in _read_logs(spark, args)
    )
    audience_sketches.store_daily_sketches(*logs, args.output)
    return audience_sketches.read_rolling_users(spark, args.output)


@_command("ingest-export", "--input --delivery --output")
def _ingest_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load exported log lines into typed tables."""
    lines = read_table(spark, args.input, schemas.LOG_EXPORT_LINES)
    return (
        ingestion.ingest_log_export(lines, args.delivery, args.output)
        .groupBy("status")
        .count()
    )


@_command("ingest-units", "--input --delivery --output")
def _ingest_units(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load uploaded CSV files of experiment units into a typed table."""
    files = read_table(spark, args.input, schemas.UNIT_FILES)
    return (
        ingestion.ingest_unit_files(files, args.delivery, args.output)
        .groupBy("status")
        .count()
    )


@_command("feed-report", f"--feed {_READ_USAGE} --output [--run-time]")
def _feed_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the feed's last seven days."""
    return daily_reports.write_feed_report(
        _read_feed(spark, args), args.run_time, args.output
    )


@_command("app-report", f"{_LOGS_USAGE} --output [--run-time]")
def _app_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the app's KPIs, retention, audience flow and demographics."""
    return daily_reports.write_app_report(
        *_read_logs(spark, args), args.run_time, args.output
    )["kpi_series"]


@_command("today", f"--feed {_READ_USAGE} {_REPORT_USAGE} [--run-time]")
def _today(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the day's feed activity so far, per quarter hour."""
    return _get_report_folder(args).write(
        "today", compute_intraday_activity(_read_feed(spark, args), args.run_time)
    )


@_command(
    "check-alerts", f"{_LOGS_USAGE} --output [--run-time] [--coef] [--silence-as-zero]"
)
def _check_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the last closed quarter hour and post its alerts to the outbox at --output."""
    return alert_checks.check_last_slot(
        *_read_logs(spark, args),
        args.run_time,
        args.output,
        args.coef,
        args.silence_as_zero,
    )


@_command(
    "catch-up-alerts", f"{_LOGS_USAGE} --output --last-check [--run-time] [--coef]"
)
def _catch_up_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check all the quarter hours that closed since the last check."""
    backfill_period = (args.last_check, args.run_time)
    return alert_checks.post_past_alerts(
        *_read_logs(spark, args), args.output, args.coef, backfill_period
    )


@_command("assign-arms", f"{_LOGS_USAGE} --salt --arm-count --output")
def _assign_arms(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split all users into arms by a salted hash."""
    assignments = assign_arms(
        union_service_logs(*_read_logs(spark, args)), args.salt, args.arm_count
    )
    return ReportFolder(args.output, args.salt).write("arms", assignments)


@_command(
    "audit-split",
    f"--feed {_READ_USAGE} --first-day --last-day --salt [--salt-count] --arm-count --arms {_REPORT_USAGE}",
)
def _audit_split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a quiet period's users under many salts, and see how often arms differ by chance."""
    period = (args.first_day, args.last_day)
    salts = [f"{args.salt}{i + 1}" for i in range(args.salt_count)]
    audit = audit_splits(
        _read_feed(spark, args), period, salts, args.arm_count, args.arms
    )
    return _get_report_folder(args).write("split_audit", audit)


@_command("aa-report", f"{_UNITS_USAGE} --arms {_REPORT_USAGE} [--seed]")
def _aa_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the split between two untreated arms."""
    report = experiment_reports.write_aa_report(
        _load_units(spark, args), *args.arms, _get_report_folder(args), args.seed
    )
    return report["summary"]


@_command("ab-report", f"{_UNITS_USAGE} --arms {_REPORT_USAGE} [--seed]")
def _ab_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare CTR between a control and a treatment."""
    report = experiment_reports.write_ab_report(
        _load_units(spark, args), *args.arms, _get_report_folder(args), args.seed
    )
    return report["summary"]


@_command("study-report", f"--study {_REPORT_USAGE} [--seed]")
def _study_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare every arm of each study with its control, from CSV files of units."""
    return study_reports.write_study_report(
        spark, dict(args.study), _get_report_folder(args), args.seed
    )["summary"]


@_command("linearized-report", f"{_UNITS_USAGE} --pairs {_REPORT_USAGE}")
def _linearized_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test pairs of arms by CTR and by linearized likes."""
    report = experiment_reports.write_linearized_report(
        _load_units(spark, args), args.pairs, _get_report_folder(args)
    )
    return report["summary"]


@_command("predict-churn", f"{_LOGS_USAGE} --first-day {_REPORT_USAGE}")
def _predict_churn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict who, of the week from --first-day, will be gone the week after."""
    return model_reports.write_churn_report(
        *_read_logs(spark, args), args.first_day, _get_report_folder(args)
    )["quality"]


@_command("forecast-views", f"--feed {_READ_USAGE} --first-day {_REPORT_USAGE}")
def _forecast_views(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast views per quarter hour for the week from --first-day."""
    report = model_reports.write_forecast_report(
        _read_feed(spark, args), args.first_day, _get_report_folder(args)
    )
    return report["quality"]


@_command(
    "predict-uplift",
    f"--feed {_READ_USAGE} --arms --first-day --last-day {_REPORT_USAGE}",
)
def _predict_uplift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict whose CTR a treatment raises."""
    period = (args.first_day, args.last_day)
    report = model_reports.write_uplift_report(
        _read_feed(spark, args), *args.arms, period, _get_report_folder(args)
    )
    return report["quality"]


@_command(
    "stream", f"job [--feed] [--messages] {_STREAMING_USAGE} [--forget-after-days]"
)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Follow folders of Parquet log files with a streaming job."""
    job_cls, job_kwargs = STREAM_JOBS[args.job], {}
    if args.forget_after_days is not None:
        if not issubclass(job_cls, live_metrics.LiveJob):
            raise UsageError(f"{args.job} keeps no state to forget")
        job_kwargs["forget_after"] = timedelta(days=args.forget_after_days)
    return _run_streaming_job(job_cls(spark, args.output, **job_kwargs), args)


@_command(
    "monitor-experiment", f"--feed --pairs --first-day --last-day {_STREAMING_USAGE}"
)
def _monitor_experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Follow a running experiment from a folder of Parquet feed files."""
    period = (args.first_day, args.last_day)
    return _run_streaming_job(
        ExperimentMonitor(spark, args.output, args.pairs, period), args
    )


@_command("query", "query --data [--output] [--edition]")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one of the standard queries."""
    result = STANDARD_QUERIES[args.query](spark, args.data)
    return _get_report_folder(args).write(args.query, result) if args.output else result


def build_parser() -> ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = ArgumentParser(
        prog="feedgauge", description="Product analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (usage, handler) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for token in usage.split():
            option = token.strip("[]")
            required = {"required": True} if token.startswith("--") else {}
            subparser.add_argument(option, **_OPTIONS[option], **required)
        subparser.set_defaults(handler=handler, run_time=datetime.now(timezone.utc))
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in STANDARD_QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args).show(
            truncate=40
        )
    except (UsageError, schemas.SchemaError) as error:
        parser.exit(2, f"feedgauge: {error}\n")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        parser.exit(2, f"feedgauge: {error.getMessage()}\n")


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_log(spark, args.feed, FEED, args.format, args.basic)


def _read_logs(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return _read_feed(spark, args), read_log(
        spark, args.messages, MESSAGE, args.format, args.basic
    )


def _load_units(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.units and not args.feed:
        return read_units_csv(spark, args.units)
    if args.feed and args.first_day and args.last_day and not args.units:
        return experiment_units(
            _read_feed(spark, args), (args.first_day, args.last_day)
        )
    raise UsageError("give either --units, or --feed with --first-day and --last-day")


def _get_report_folder(args: Namespace) -> ReportFolder:
    return ReportFolder(args.output, args.edition)


def _run_streaming_job(job: StreamJob, args: Namespace) -> DataFrame:
    source_dirs = {}
    for service, option in ((FEED, "feed"), (MESSAGE, "messages")):
        source_dirs[service] = getattr(args, option, None)
        if service in job.services and not source_dirs[service]:
            raise UsageError(f"this job needs --{option}")
    file_limits = (
        dict.fromkeys(source_dirs, args.files_per_batch)
        if args.files_per_batch
        else None
    )
    trigger = {"processingTime": args.every} if args.every else {}
    job.follow(source_dirs, file_limits, **trigger).awaitTermination()
    return job.read()
