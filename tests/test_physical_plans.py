"""Tests for the physical plan properties that determine how queries scale to large tables."""

from __future__ import annotations

import re

import pytest

from funnelboard.analytics import (
    arrivals,
    attainment,
    breakdowns,
    conversion,
    deadlines,
    fieldwork,
    services,
    trends,
)
from funnelboard.plans import publications, runs, scorecards

SINGLE_SCAN_QUERIES = [
    scorecards.wok_scorecard,
    scorecards.all_region_scorecards,
    scorecards.funnel_conversion,
    scorecards.volume_rank,
    publications.matrix_cell_bands,
    publications.performance_digest,
    publications.one_row_per_service,
    runs.hourly_snapshots,
    runs.on_demand_reports,
    attainment.month_to_date_attainment,
    attainment.leaderboard_movement,
    trends.rolling_funnel_trend,
    trends.daily_volume_anomalies,
    breakdowns.national_hierarchy_rollup,
    breakdowns.channel_funnel_cube,
    conversion.milestone_lead_times,
    conversion.daily_open_backlog,
    deadlines.sla_compliance,
    services.package_migration,
    arrivals.order_state_history,
    arrivals.as_seen_run_counts,
    arrivals.closing_restatement,
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_order_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location: .*order_(detail|updates)", node)
    ]


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES, ids=lambda query: query.__name__)
def test_orders_are_scanned_once_and_stay_distributed_in_the_jvm(
    plan_of, query
) -> None:
    plan = plan_of(query)
    assert len(find_order_scans(plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_scorecard_prunes_columns_and_pushes_down_filters(plan_of) -> None:
    [scan] = find_order_scans(plan_of(scorecards.wok_scorecard))
    assert "Output [9]" in scan
    assert "In(region, [EAST,EST]), EqualTo(order_type,NEW SALES)" in scan


def test_extract_pushes_down_id_filter_and_applies_group_limit_before_shuffle(
    plan_of,
) -> None:
    plan = plan_of(publications.daily_order_extract)
    assert "GreaterThanOrEqual(order_id," in find_order_scans(plan)[0]
    assert "row_number(), 1, Partial" in plan


def test_distinct_counts_run_only_on_reused_serials(plan_of) -> None:
    plan = plan_of(fieldwork.device_serial_reuse)
    assert len(find_order_scans(plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan)
    assert plan.index("Expand") < plan.index("LeftSemi")
