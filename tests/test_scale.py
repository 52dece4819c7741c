"""Test the physical plan properties that keep operators fast on very large logs."""

import re
from itertools import pairwise
from types import SimpleNamespace

import pytest

from feedgauge import runtime, skew
from feedgauge.experiments import linearization, normality, shapes, significance, units
from feedgauge.frames import probably_among
from feedgauge.functions.periods import to_event_date, filter_trailing_days
from feedgauge.operators import (
    activity,
    audience,
    circles,
    cohorts,
    cube,
    influence,
    kpis,
    profiles,
    sessions,
    slots,
)
from feedgauge.operators.sketches import estimate_audience_flow
from feedgauge.queries import inputs, warehouse_sql
from feedgauge.sources.logs import read_log
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    session_settings,
    run_cases_concurrently,
)

WEEK = ("2023-01-01", "2023-01-07")
BOT_ROW_COUNT = 300_000


def get_ctr_values(feed_df):
    return units.unpivot_unit_metrics(units.experiment_units(feed_df, WEEK), ["ctr"])


# Operators that scan the feed once. Each takes the feed and message DataFrames.
SINGLE_SCAN_OPERATORS = {
    "lifetime_kpis": lambda feed_df, _: kpis.lifetime_kpis(feed_df),
    "kpi_slices": lambda feed_df, _: kpis.kpi_slices(feed_df),
    "sessions": lambda feed_df, _: sessions.sessionize_feed(feed_df),
    "retention": lambda feed_df, _: cohorts.compute_cohort_retention(
        feed_df, inputs.NOON
    ),
    "retention_by_source": lambda feed_df, _: cohorts.retention_by_source(feed_df),
    "audience_flow": lambda feed_df, _: cohorts.audience_flow(feed_df, inputs.NOON),
    "estimated_flow": lambda feed_df, _: estimate_audience_flow(feed_df, inputs.NOON),
    "slot_metrics": lambda feed_df, _: slots.compute_feed_slot_metrics(feed_df),
    "crossovers": lambda feed_df, _: units.arm_crossovers(feed_df),
    "describe": lambda feed_df, _: shapes.describe(
        get_ctr_values(feed_df), ["exp_group"]
    ),
    "box_summary": lambda feed_df, _: shapes.box_summary(
        get_ctr_values(feed_df), ["exp_group"]
    ),
    "histogram": lambda feed_df, _: shapes.histogram(
        get_ctr_values(feed_df), ["metric"], "exp_group"
    ),
    "normality": lambda feed_df, _: normality.shapiro_wilk(
        get_ctr_values(feed_df), ["exp_group"]
    ),
    "daily_progress": lambda feed_df, _: linearization.daily_progress(
        feed_df, [(1, 2)], WEEK
    ),
    "user_activity": activity.user_activity,
    "latest_profiles": profiles.latest_profiles,
    "rolling_users": audience.rolling_active_users,
}
OPERATORS = SINGLE_SCAN_OPERATORS | {
    "user_days": cube.user_days,
    "overcount": cube.overcount_audit,
}


def get_executed_plan_nodes(df):
    """Execute a DataFrame and return its final plan nodes, without traversing reused exchanges."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        nodes.append(node := stack.pop())
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
    return nodes


def get_plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sample_plans(spark, datasets):
    logs = inputs.read_logs(spark, datasets["sample"])
    return run_cases_concurrently(
        lambda name: get_executed_plan_nodes(SINGLE_SCAN_OPERATORS[name](*logs)),
        SINGLE_SCAN_OPERATORS,
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_OPERATORS)
def test_feed_is_scanned_once_without_nested_loop_joins_or_python_udfs(
    sample_plans, name
):
    nodes = sample_plans[name].result()
    node_names = [node.nodeName() for node in nodes]
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    paths = [scan.relation().location().rootPaths().head().getName() for scan in scans]
    assert paths.count("feed_actions.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python", " ".join(node_names))


@pytest.fixture(scope="module")
def robot_plans(spark):
    bot_events_df = spark.range(BOT_ROW_COUNT, numPartitions=4).selectExpr(
        "id DIV 1000000 AS user_id",
        "id DIV 1000000 AS receiver_id",
        "timestamp_seconds(1672617600 + id / 2) AS time",
        "time AS loaded_at",
        "if(id % 5 = 0, 'like', 'view') AS action",
        *(f"1 AS {column}" for column in ("gender", "age", "exp_group")),
        *(f"'a' AS {column}" for column in ("os", "source")),
    )
    logs = bot_events_df.drop("receiver_id"), bot_events_df.drop("action")
    return run_cases_concurrently(
        lambda name: get_executed_plan_nodes(OPERATORS[name](*logs)), OPERATORS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_bot_rows_are_partially_aggregated_before_shuffle(robot_plans, name):
    shuffles = [
        node for node in robot_plans[name].result() if node.nodeName() == "Exchange"
    ]
    records_written = [
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    ]
    assert 0 < sum(records_written) < BOT_ROW_COUNT / 100


def test_report_scan_prunes_partitions_and_columns(spark, datasets, tmp_path, capsys):
    feed_df = inputs.feed(spark, datasets["odd"]).select("*", to_event_date())
    feed_df.write.partitionBy("event_date").parquet(str(tmp_path / "feed"))
    week_df = filter_trailing_days(
        read_log(spark, str(tmp_path / "feed"), "feed"), inputs.NOON, 7
    )
    plan = get_plan_text(kpis.compute_feed_kpis(week_df), capsys)
    assert re.search(r"PartitionFilters: .*>= 2023-02-15.*<= 2023-02-21", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(time.*LessThan\(time", plan)
    assert "ReadSchema: struct<user_id:bigint,time:timestamp,action:string>" in plan


def test_view_drilldown_pushes_down_time_filter_for_each_slot(spark, datasets):
    drilldown_df = slots.compute_view_drilldown(
        inputs.feed(spark, datasets["odd"]), "2023-02-22 11:45"
    )
    (scan,) = [
        node
        for node in get_executed_plan_nodes(drilldown_df)
        if node.nodeName().startswith("Scan")
    ]
    assert scan.metadata().apply("PushedFilters").count("GreaterThanOrEqual(time") == 15


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (10**9, False)])
def test_only_small_tables_are_marked_for_broadcast(spark, capsys, size, broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(9).join(
            runtime.broadcast_if_small(spark.range(size), size), "id"
        )
        assert ("BroadcastHashJoin" in get_plan_text(joined_df, capsys)) == broadcast


@pytest.fixture
def unaided(spark):
    """Disable automatic broadcast joins, AQE partition coalescing and AQE skew join handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def test_hot_key_is_distributed_across_partitions(spark, unaided):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 100) AS key"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    for joined_df in (
        skew.salted_join(skewed_df, key_counts_df, "key", "id"),
        skew.join_summaries(skewed_df, key_counts_df, ["key"], "id"),
        skew.with_group_totals(skewed_df, "key", "id", {"count": ("sum", "1")}),
    ):
        joined_pdf = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()
        assert joined_pdf.task.value_counts().max() < 5000 and sorted(
            joined_pdf.id
        ) == list(range(20_000))
        assert_rows_equal(joined_df.select("key", "count").distinct(), key_counts_df)


def test_arm_value_joins_use_salted_keys(spark, datasets, unaided):
    values_df = get_ctr_values(inputs.feed(spark, datasets["odd"]))
    for result_df in (
        shapes.describe(values_df, ["exp_group"]),
        shapes.box_summary(values_df, ["exp_group"]),
        shapes.histogram(values_df, ["metric"], "exp_group"),
        significance.mann_whitney_between_arms(values_df),
    ):
        joins = [
            node
            for node in get_executed_plan_nodes(result_df)
            if node.nodeName().endswith("Join")
        ]
        value_joins = [
            join for join in joins if "weight#" in join.left().output().toString()
        ]
        assert value_joins and all(
            "_salt" in join.leftKeys().toString() for join in value_joins
        )


def track_partition_skew(monkeypatch, module, function_name, partition_shares):
    """Patch ``function_name`` to record the share of rows in each result's largest partition."""
    original = getattr(module, function_name)

    def wrapper(*args):
        result_df = original(*args)
        partition_ids = result_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toArrow()["task"]
        partition_shares.append(
            partition_ids.to_pandas().value_counts(normalize=True).max()
        )
        return result_df

    monkeypatch.setattr(module, function_name, wrapper)


def test_hub_vertices_and_giant_components_do_not_skew_joins(
    spark, unaided, monkeypatch
):
    star_edges_df = spark.range(1, 5000).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (user_id, receiver_id)"
    )
    partition_shares = []
    track_partition_skew(monkeypatch, influence, "salted_join", partition_shares)
    track_partition_skew(monkeypatch, circles, "with_group_totals", partition_shares)
    assert influence.compute_pagerank(star_edges_df, iterations=1).count() == 5000
    assert (
        circles.find_mutual_contact_components(star_edges_df)
        .where("circle_size = 5000")
        .count()
        == 5000
    )
    assert len(partition_shares) == 3 and max(partition_shares) < 0.3


def test_frequent_profile_changes_are_sorted_in_multiple_partitions(
    spark, unaided, monkeypatch
):
    bot_events_df = spark.range(86_400).selectExpr(
        "1L AS user_id",
        "timestamp_seconds(1672617600 + id) AS time",
        "1 AS gender",
        "int(id DIV 7 % 2) AS age",
        "'a' AS os",
    )
    partition_shares = []
    track_partition_skew(monkeypatch, profiles, "_runs_within_slots", partition_shares)
    history_df = profiles.build_profile_history(bot_events_df).selectExpr(
        "version",
        *(
            f"unix_seconds({column}) - 1672617600"
            for column in ("valid_from", "valid_to")
        ),
    )
    periods = pairwise([*range(0, 86_400, 7), None])
    assert sorted(history_df.collect()) == [
        (n, *period) for n, period in enumerate(periods, 1)
    ]
    assert max(partition_shares) < 0.3


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = probably_among(
        spark.range(100_000), spark.range(0, 100_000, 1000), words=100
    )
    assert filtered_df.where("id % 1000 = 0").count() == 100
    assert filtered_df.count() < 3000


def test_profile_history_is_exact_despite_filter_false_positives(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr(profiles, "probably_among", lambda df, keys_df: df)
    history_df = profiles.build_profile_history(inputs.feed(spark, datasets["odd"]))
    assert_matches_sql(history_df, warehouse_sql.PROFILE_HISTORY, datasets["odd"])


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
