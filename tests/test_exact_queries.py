"""Tests that every exact query matches its DuckDB reference SQL."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from funnelboard.analytics import (
    arrivals,
    attainment,
    breakdowns,
    conversion,
    customers,
    deadlines,
    fieldwork,
    services,
    trends,
)
from funnelboard.analytics import duckdb_sql as analytics_sql
from funnelboard.catalog import discover_queries
from funnelboard.jobs import duckdb_sql as jobs_sql
from funnelboard.jobs import history, report, retention, upkeep
from funnelboard.models import duckdb_sql as models_sql
from funnelboard.models import targets
from funnelboard.plans import duckdb_sql as report_sql
from funnelboard.plans import publications, runs, scorecards, shortcuts, steps
from funnelboard.quality import audits, cleaning, feed, gaps, validation
from funnelboard.quality import duckdb_sql as quality_sql
from funnelboard.streaming import alerts, milestones
from funnelboard.streaming import duckdb_sql as streaming_sql
from funnelboard.streaming import report as live_report
from tests.compare import assert_matches_sql

EXPECTED_SQL = {
    scorecards.wok_scorecard: report_sql.WOK_SCORECARD,
    scorecards.branch_scorecard: report_sql.BRANCH_SCORECARD,
    scorecards.all_region_scorecards: report_sql.ALL_REGION_SCORECARDS,
    shortcuts.day_only_scorecard: report_sql.DAY_ONLY_SCORECARD,
    scorecards.idle_territories: report_sql.IDLE_TERRITORIES,
    scorecards.target_rollup: report_sql.TARGET_ROLLUP,
    scorecards.funnel_conversion: report_sql.FUNNEL_CONVERSION,
    scorecards.volume_rank: report_sql.VOLUME_RANK,
    publications.performance_matrix: report_sql.PERFORMANCE_MATRIX,
    publications.matrix_cell_bands: report_sql.MATRIX_CELL_BANDS,
    publications.attainment_leaderboard: report_sql.ATTAINMENT_LEADERBOARD,
    publications.performance_digest: report_sql.PERFORMANCE_DIGEST,
    publications.report_message: report_sql.REPORT_MESSAGE,
    publications.no_data_notice: report_sql.NO_DATA_NOTICE,
    publications.daily_order_extract: report_sql.DAILY_ORDER_EXTRACT,
    publications.one_row_per_service: report_sql.ONE_ROW_PER_SERVICE,
    runs.reporting_calendar: report_sql.REPORTING_CALENDAR,
    runs.on_demand_reports: report_sql.ON_DEMAND_REPORTS,
    runs.hourly_snapshots: report_sql.HOURLY_SNAPSHOTS,
    runs.bound_report_query: report_sql.BOUND_REPORT_QUERY,
    steps.scanned_orders: report_sql.SCANNED_ORDERS,
    steps.counts_per_sto_by_request: report_sql.COUNTS_PER_STO_BY_REQUEST,
    steps.extract_cells: report_sql.EXTRACT_CELLS,
    steps.exported_extract: report_sql.EXTRACT_CELLS,
    steps.orders_in_scope: report_sql.ORDERS_IN_SCOPE,
    steps.orders_of_day: report_sql.ORDERS_OF_DAY,
    steps.order_segments: report_sql.ORDER_SEGMENTS,
    steps.orders_in_extract_layout: report_sql.ORDERS_IN_EXTRACT_LAYOUT,
    steps.cards_before_gate: report_sql.SCORECARDS_BEFORE_FILTER,
    steps.cards_after_gate: report_sql.SCORECARDS_AFTER_FILTER,
    steps.publication_status: report_sql.PUBLICATION_STATUS,
    steps.counts_with_hierarchy: report_sql.COUNTS_WITH_TERRITORY,
    steps.counts_with_targets: report_sql.COUNTS_WITH_TARGETS,
    steps.counts_per_sto: report_sql.COUNTS_PER_STO,
    steps.territory_paths: report_sql.TERRITORY_PATHS,
    steps.territory_totals: report_sql.TERRITORY_TOTALS,
    steps.totals_with_attainment: report_sql.TOTALS_WITH_ATTAINMENT,
    steps.region_summary: report_sql.REGION_SUMMARY,
    steps.board_texts: report_sql.LEADERBOARD_TEXTS,
    steps.woks_in_display_order: report_sql.WOKS_IN_DISPLAY_ORDER,
    steps.podium_places: report_sql.LEADERBOARD_RANKS,
    steps.counts_with_idle_stos: report_sql.COUNTS_WITH_IDLE_STOS,
    steps.matrix_numbers: report_sql.MATRIX_NUMBERS,
    steps.run_times: report_sql.RUN_TIMES,
    steps.order_times_as_text: report_sql.ORDER_TIMES_AS_TEXT,
    steps.order_durations: report_sql.ORDER_DURATIONS,
    steps.conversion_labels: report_sql.CONVERSION_LABELS,
    report.scheduled_report_run: jobs_sql.SCHEDULED_REPORT_RUN,
    report.no_data_guard: jobs_sql.NO_DATA_GUARD,
    history.closing_report_run: jobs_sql.CLOSING_REPORT_RUN,
    history.scorecard_backfill: jobs_sql.SCORECARD_BACKFILL,
    history.daily_funnel_counts: jobs_sql.DAILY_FUNNEL_COUNTS,
    history.extract_backfill: jobs_sql.EXTRACT_BACKFILL,
    upkeep.order_updates_merge: jobs_sql.ORDER_UPDATES_MERGE,
    upkeep.order_merge_log: jobs_sql.ORDER_MERGE_LOG,
    retention.customer_data_retention: jobs_sql.CUSTOMER_DATA_RETENTION,
    upkeep.incremental_funnel_refresh: jobs_sql.INCREMENTAL_FUNNEL_REFRESH,
    attainment.month_to_date_attainment: analytics_sql.MONTH_TO_DATE_ATTAINMENT,
    attainment.attainment_streaks: analytics_sql.ATTAINMENT_STREAKS,
    attainment.leaderboard_movement: analytics_sql.LEADERBOARD_MOVEMENT,
    attainment.sto_shortfall_drivers: analytics_sql.STO_SHORTFALL_DRIVERS,
    trends.rolling_funnel_trend: analytics_sql.ROLLING_FUNNEL_TREND,
    trends.intraday_pace_profile: analytics_sql.INTRADAY_PACE_PROFILE,
    trends.daily_volume_anomalies: analytics_sql.DAILY_VOLUME_ANOMALIES,
    breakdowns.national_hierarchy_rollup: analytics_sql.NATIONAL_HIERARCHY_ROLLUP,
    breakdowns.channel_funnel_cube: analytics_sql.CHANNEL_FUNNEL_CUBE,
    breakdowns.product_segment_mix: analytics_sql.PRODUCT_SEGMENT_MIX,
    breakdowns.sales_agent_leaderboard: analytics_sql.SALES_AGENT_LEADERBOARD,
    conversion.cohort_conversion: analytics_sql.COHORT_CONVERSION,
    conversion.milestone_lead_times: analytics_sql.MILESTONE_LEAD_TIMES,
    conversion.daily_open_backlog: analytics_sql.DAILY_OPEN_BACKLOG,
    conversion.funnel_loss_reasons: analytics_sql.FUNNEL_LOSS_REASONS,
    fieldwork.appointment_adherence: analytics_sql.APPOINTMENT_ADHERENCE,
    fieldwork.crew_double_bookings: analytics_sql.CREW_DOUBLE_BOOKINGS,
    fieldwork.device_serial_reuse: analytics_sql.DEVICE_SERIAL_REUSE,
    customers.early_churn: analytics_sql.EARLY_CHURN,
    services.active_service_base: analytics_sql.ACTIVE_SERVICE_BASE,
    services.package_migration: analytics_sql.PACKAGE_MIGRATION,
    deadlines.sla_compliance: analytics_sql.SLA_COMPLIANCE,
    customers.reorder_chains: analytics_sql.REORDER_CHAINS,
    customers.customer_clusters: analytics_sql.CUSTOMER_CLUSTERS,
    customers.demand_hotspots: analytics_sql.DEMAND_HOTSPOTS,
    arrivals.order_state_history: analytics_sql.ORDER_STATE_HISTORY,
    arrivals.as_seen_run_counts: analytics_sql.AS_SEEN_RUN_COUNTS,
    arrivals.closing_restatement: analytics_sql.CLOSING_RESTATEMENT,
    arrivals.closing_extract_changes: analytics_sql.CLOSING_EXTRACT_CHANGES,
    validation.order_validation: quality_sql.ORDER_VALIDATION,
    audits.hierarchy_mismatch_audit: quality_sql.HIERARCHY_MISMATCH_AUDIT,
    audits.target_coverage_audit: quality_sql.TARGET_COVERAGE_AUDIT,
    audits.extract_scorecard_reconciliation: quality_sql.EXTRACT_SCORECARD_RECONCILIATION,
    cleaning.scorecard_cleaning_impact: quality_sql.SCORECARD_CLEANING_IMPACT,
    feed.feed_delay_audit: quality_sql.FEED_DELAY_AUDIT,
    feed.feed_table_drift: quality_sql.FEED_TABLE_DRIFT,
    gaps.missed_run_audit: quality_sql.MISSED_RUN_AUDIT,
    gaps.missing_sto_repair: quality_sql.MISSING_STO_REPAIR,
    live_report.streaming_scorecard: streaming_sql.STREAMING_SCORECARD,
    live_report.streaming_daily_extract: streaming_sql.STREAMING_DAILY_EXTRACT,
    milestones.streaming_hourly_funnel: streaming_sql.STREAMING_HOURLY_FUNNEL,
    milestones.streaming_late_milestones: streaming_sql.STREAMING_LATE_MILESTONES,
    milestones.streaming_target_reached: streaming_sql.STREAMING_TARGET_REACHED,
    alerts.streaming_stalled_orders: streaming_sql.STREAMING_STALLED_ORDERS,
    alerts.streaming_repeat_sales: streaming_sql.STREAMING_REPEAT_SALES,
    targets.proposed_sto_targets: models_sql.PROPOSED_STO_TARGETS,
}


@pytest.fixture(scope="module")
def comparisons(
    start_cases, spark, sample_dir, awkward_dir, sparse_dir, empty_dir
) -> dict:
    def compare_with_sql(query: Callable) -> None:
        for data_dir in (sample_dir, awkward_dir, sparse_dir, empty_dir):
            assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)

    return start_cases("query", compare_with_sql)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query: Callable) -> None:
    comparisons[query].result()


def test_only_estimates_and_models_lack_reference_sql() -> None:
    unchecked_modules = {
        query.__module__
        for query in discover_queries().values()
        if query not in EXPECTED_SQL
    }
    assert {
        module
        for module in unchecked_modules
        if not module.startswith("funnelboard.models.")
    } == {
        "funnelboard.analytics.estimates",
        "funnelboard.quality.profile",
    }
