"""Compare every exact-result query with its reference SQL on sample, edge-case and empty data."""

import pytest

from feedgauge.queries import (
    experiments,
    experiments_sql,
    monitoring,
    monitoring_sql,
    product,
    product_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql, run_cases_concurrently

REFERENCE_SQL = {
    warehouse.daily_cube_load: warehouse_sql.CUBE_PREVIOUS_DAY,
    warehouse.cube_named_table_runs: warehouse_sql.CUBE_AS_LOADED_BY_NOON,
    warehouse.cube_backfill: warehouse_sql.CUBE_ALL_DAYS,
    warehouse.cube_late_upsert: warehouse_sql.REFRESHED_CUBE,
    warehouse.stored_cube_repair: warehouse_sql.REPAIRED_CUBE,
    warehouse.cube_overcount_audit: warehouse_sql.CUBE_OVERCOUNT,
    warehouse.log_quality_audit: warehouse_sql.LOG_QUALITY,
    warehouse.log_export_ingest: warehouse_sql.PARSED_LOG_EXPORT,
    warehouse.unit_files_ingest: warehouse_sql.PARSED_UNIT_FILES,
    warehouse.user_state_merge: warehouse_sql.USER_LIFETIME_TOTALS,
    warehouse.user_message_activity: warehouse_sql.USER_MESSAGE_ACTIVITY,
    warehouse.user_feed_activity: warehouse_sql.USER_FEED_ACTIVITY,
    warehouse.user_day_activity: warehouse_sql.USER_DAY_ACTIVITY,
    warehouse.user_profiles_distinct: warehouse_sql.DISTINCT_PROFILES,
    warehouse.user_profiles_latest: warehouse_sql.LATEST_PROFILES,
    warehouse.profile_change_history: warehouse_sql.PROFILE_HISTORY,
    product.app_daily_report: product_sql.APP_KPI_SERIES,
    product.feed_daily_kpis: product_sql.FEED_DAILY_KPIS,
    product.message_daily_kpis: product_sql.MESSAGE_DAILY_KPIS,
    product.lifetime_feed_dashboard: product_sql.LIFETIME_FEED_KPIS,
    product.today_feed_dashboard: product_sql.TODAY_FEED_ACTIVITY,
    product.active_audience_dashboard: product_sql.DAILY_AUDIENCE,
    product.service_overlap_totals: product_sql.SERVICE_OVERLAP,
    product.rolling_active_users: product_sql.ROLLING_ACTIVE_USERS,
    product.feed_kpi_slices: product_sql.FEED_KPI_SLICES,
    product.kpi_period_changes: product_sql.KPI_PERIOD_CHANGES,
    product.top_posts_daily: product_sql.TOP_POSTS,
    product.view_like_conversion: product_sql.VIEW_LIKE_CONVERSION,
    product.feed_sessions: product_sql.FEED_SESSIONS,
    product.feed_cohort_retention: product_sql.FEED_RETENTION,
    product.message_cohort_retention: product_sql.MESSAGE_RETENTION,
    product.retention_matrix: product_sql.RETENTION_MATRIX,
    product.retention_by_source: product_sql.RETENTION_BY_SOURCE,
    product.weekly_audience_flow: product_sql.AUDIENCE_FLOW,
    product.weekly_growth_accounting: product_sql.GROWTH_ACCOUNTING,
    product.user_active_weeks: product_sql.USER_ACTIVE_WEEKS,
    product.user_demographics: product_sql.USER_DEMOGRAPHICS,
    product.demographic_cross_counts: product_sql.DEMOGRAPHIC_CROSS_COUNTS,
    product.user_slices_csv_export: product_sql.USER_SLICES,
    product.message_circles: product_sql.MESSAGE_CONNECTED_COMPONENTS,
    product.message_influence_rank: product_sql.INFLUENCE_RANK,
    monitoring.feed_slot_metrics: monitoring_sql.FEED_SLOT_METRICS,
    monitoring.message_slot_metrics: monitoring_sql.MESSAGE_SLOT_METRICS,
    monitoring.slot_alert_check: monitoring_sql.NOON_CHECK,
    monitoring.alert_backtest: monitoring_sql.SCORED_SLOTS,
    monitoring.alert_episodes: monitoring_sql.ALERT_EPISODES,
    monitoring.alert_coefficient_sweep: monitoring_sql.COEFFICIENT_SWEEP,
    monitoring.silent_slot_gaps: monitoring_sql.ACTIVITY_GAPS,
    monitoring.alert_drilldown: monitoring_sql.VIEW_DRILLDOWN,
    monitoring.late_rows_alert_flips: monitoring_sql.LATE_DATA_STATUS_CHANGES,
    experiments.linearized_likes_report: experiments_sql.METRIC_SENSITIVITY,
    experiments.unit_files_ab_tests: experiments_sql.PAST_STUDY_TESTS,
    experiments.hash_split_audit: experiments_sql.SPLITS_UNDER_MANY_SALTS,
    experiments.experiment_units: experiments_sql.EXPERIMENT_UNITS,
    experiments.hash_group_assignment: experiments_sql.HASHED_ARMS,
    experiments.arm_balance_check: experiments_sql.ARM_BALANCE,
    experiments.arm_crossover_users: experiments_sql.ARM_CROSSOVERS,
    experiments.arm_pooled_ctr: experiments_sql.ARM_POOLED_CTR,
    experiments.arm_metric_summary: experiments_sql.ARM_METRIC_SUMMARY,
    experiments.arm_metric_histograms: experiments_sql.ARM_HISTOGRAMS,
    experiments.ctr_box_summary: experiments_sql.CTR_BOXES,
    experiments.low_exposure_users: experiments_sql.LOW_EXPOSURE,
    experiments.linearized_units: experiments_sql.LINEARIZED_UNITS,
    experiments.welch_arm_pairs: experiments_sql.WELCH_ARM_PAIRS,
    experiments.mann_whitney_arm_pairs: experiments_sql.MANN_WHITNEY_ARM_PAIRS,
    experiments.smoothed_ctr_test: experiments_sql.SMOOTHED_CTR_TEST,
    experiments.pre_period_adjusted_test: experiments_sql.PRE_PERIOD_ADJUSTED_TEST,
    experiments.cumulative_daily_test: experiments_sql.DAILY_PROGRESS,
    experiments.segment_effects: experiments_sql.SEGMENT_EFFECTS,
    experiments.arm_retention_test: experiments_sql.RETENTION_GUARDRAIL,
    experiments.planned_experiments_scorecard: experiments_sql.SCORECARD,
    experiments.detectable_effect: experiments_sql.DETECTABLE_EFFECT,
    streams.stream_feed_slots: monitoring_sql.FEED_SLOT_METRICS,
    streams.stream_daily_kpis: streams_sql.DAILY_KPIS,
    streams.stream_shared_audience: streams_sql.SHARED_AUDIENCE,
    streams.stream_message_activity: warehouse_sql.USER_MESSAGE_ACTIVITY,
    streams.stream_daily_cube: warehouse_sql.CUBE_ALL_DAYS,
    streams.stream_closed_slots: streams_sql.CLOSED_SLOTS,
    streams.stream_watermarked_slots: streams_sql.WATERMARKED_SLOTS,
    streams.stream_slot_alerts: streams_sql.LIVE_ALERTS,
    streams.stream_experiment_monitor: experiments_sql.LINEARIZED_TEST,
    streams.stream_log_dedup: streams_sql.DISTINCT_FEED_EVENTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    def compare_with_reference(case):
        query, dataset_dir = case[0], datasets[case[1]]
        assert_matches_sql(query(spark, dataset_dir), REFERENCE_SQL[query], dataset_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    return run_cases_concurrently(
        compare_with_reference,
        [(case["query"], case["dataset"]) for case in selected_cases],
    )


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()
