"""Test the report on a small set of orders against manually calculated results."""

from __future__ import annotations

from datetime import date

from funnelboard import ReportSpec, Tables
from funnelboard.jobs.history import daily_funnel_counts
from funnelboard.operators.extract import daily_extract
from funnelboard.operators.leaderboard import build_leaderboards
from funnelboard.operators.matrix import CELL_COLUMNS, assign_cell_bands
from funnelboard.plans import publications, runs, scorecards, shortcuts
from funnelboard.quality.cleaning import scorecard_cleaning_impact
from funnelboard.settings import DEFAULT_DAY, DEFAULT_SPEC
from tests.builders import at, make_rows, make_sale, make_example_tables, write_tables
from tests.compare import collect_sorted


def test_wok_scorecard(spark, example_dir) -> None:
    assert [
        tuple(row) for row in scorecards.wok_scorecard(spark, example_dir).collect()
    ] == [
        ("b1", "w1", 1, 3, 2, 1, 1, 1, 0, 1, 1, 16, 6.2, 4, 25.0, 2, 50.0),
        ("b1", "w2", 1, 0, 1, 1, 0, 1, 0, 0, 0, 4, 0.0, 0, 0.0, 1, 100.0),
        ("b2", "w3", 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0.0, 0, 0.0, 0, 0.0),
        ("b2", "w4", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0.0, 0, 0.0),
    ]


def test_branch_scorecard(spark, example_dir) -> None:
    assert [
        tuple(row) for row in scorecards.branch_scorecard(spark, example_dir).collect()
    ] == [
        ("b1", 2, 3, 3, 2, 1, 2, 0, 1, 1, 20, 5.0, 4, 50.0, 4, 50.0),
        ("b2", 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0.0, 0, 0.0, 0, 0.0),
    ]


def test_shortcuts_match_full_scorecard_when_hierarchy_is_consistent(
    spark, example_dir
) -> None:
    tables = Tables(spark, example_dir)
    expected = collect_sorted(scorecards.wok_scorecard(spark, example_dir))
    counts_df = daily_funnel_counts(spark, example_dir)
    scorecards_df = shortcuts.build_scorecards_from_counts(
        counts_df, tables.territory, tables.targets, [DEFAULT_DAY], DEFAULT_SPEC
    )
    assert collect_sorted(scorecards_df.drop("business_date")) == expected
    assert collect_sorted(shortcuts.day_only_scorecard(spark, example_dir)) == expected


def test_cleaning_has_no_impact_on_clean_tables(spark, example_dir) -> None:
    assert collect_sorted(scorecard_cleaning_impact(spark, example_dir)) == []


def test_published_report_message(spark, example_dir) -> None:
    _, status, message = (
        publications.report_message(spark, example_dir).filter("run_id = 2").first()
    )
    assert status == "published"
    assert message.split("\n\n") == [
        "Hourly Sales Performance\n2024-05-31 (Closing)",
        "IO PERFORMANCE\nEST Today : 4 IO (20 | 4 | 20.0%)",
        "Branch RANK (Trg | Act | %Ach)\n🥇 b1 (20 | 3 | 5%)\n🥈 b2 (0 | 1 | 0%)",
        "WOK RANK (Trg | Act | %Ach)\n🥇 w1 (16 | 3 | 6.2%)\n🥈 w2 (4 | 0 | 0%)\n🥉 w3 (0 | 1 | 0%)\n🔹 w4 (0 | 0 | 0%)",
        "PS PERFORMANCE\nEST : 2 PS (4 | 2 | 50.0%)\nEST IOtoPS : 50.00%",
        "Branch RANK (Trg | Act | %Ach)\n🥇 b1 (4 | 2 | 50%)\n🥈 b2 (0 | 0 | 0%)",
        "WOK RANK (Trg | Act | %Ach)\n🥇 w2 (1 | 1 | 100%)\n🥈 w1 (2 | 1 | 50%)\n🥉 w3 (0 | 0 | 0%)\n🔹 w4 (0 | 0 | 0%)",
    ]


def test_cleaning_deduplicates_orders_and_normalizes_region(spark, tmp_path) -> None:
    tables = make_example_tables()
    tables["order_detail"] += [
        tables["order_detail"][4],
        make_sale(
            order_id=8,
            region="east ",
            wok="w2",
            sto_co="S3",
            product_commercial_name=None,
            io_ts=at("05-31 09:00"),
        ),
    ]
    impact_df = scorecard_cleaning_impact(spark, write_tables(tmp_path, **tables))
    assert collect_sorted(impact_df) == [
        ("W2", "io", 0, 1),
        ("W3", "io", 2, 1),
        ("W3", "io_ezw", 2, 1),
    ]


def test_matrix_order_and_labels(spark, example_dir) -> None:
    matrix_df = publications.performance_matrix(spark, example_dir).orderBy("row_no")
    rates_df = matrix_df.select(
        "territory", "io_ih6k_ach", "re_ih6k_ach", "ps_ach_ih6k", "ps_io_ps", "ps_re_ps"
    )
    assert [tuple(row) for row in rates_df.collect()] == [
        ("EST", "5.0%", "50.0%", "50.0%", "50.0%", "66.7%"),
        ("BRANCH", "", "", "", "", ""),
        ("b1", "5%", "75.0%", "50%", "66.7%", "66.7%"),
        ("b2", "0%", "0%", "0%", "0.0%", "0%"),
        ("WOK", "", "", "", "", ""),
        ("w1", "6.2%", "50.0%", "50%", "33.3%", "50.0%"),
        ("w2", "0%", "0%", "100%", "0%", "100.0%"),
        ("w3", "0%", "0%", "0%", "0.0%", "0%"),
        ("w4", "0%", "0%", "0%", "0%", "0%"),
    ]


def test_digest(spark, example_dir) -> None:
    midday, closing = (
        publications.performance_digest(spark, example_dir).orderBy("run_id").collect()
    )
    assert (midday.heading, closing.heading) == (
        "2024-05-31 10:15:00 WIB",
        "2024-05-31 (Closing)",
    )
    assert closing[3:10] == (4, 20, "20.0", 2, 4, "50.0", "50.00")
    assert (
        closing.ps_wok_board
        == "🥇 w2 (1 | 1 | 100%)\n🥈 w1 (2 | 1 | 50%)\n🥉 w3 (0 | 0 | 0%)\n🔹 w4 (0 | 0 | 0%)"
    )
    assert closing.io_branch_board == "🥇 b1 (20 | 3 | 5%)\n🥈 b2 (0 | 1 | 0%)"


def test_request_in_closing_minute_reports_previous_day(spark, example_dir) -> None:
    tables = Tables(spark, example_dir)
    closing, after_closing = (
        runs.compute_on_demand_totals(tables, at(ts)).first()
        for ts in ("06-01 08:15:59", "06-01 08:16")
    )
    assert (closing.business_date, closing.io, closing.target_io, closing.ach_io) == (
        DEFAULT_DAY,
        4,
        20,
        20.0,
    )
    assert (after_closing.business_date, after_closing.re, after_closing.target_io) == (
        date(2024, 6, 1),
        1,
        0,
    )


def test_final_hourly_snapshot_matches_scorecard(spark, example_dir) -> None:
    snapshots_df = runs.hourly_snapshots(spark, example_dir).filter("wok = 'w1'")
    assert collect_sorted(snapshots_df.select("run_id", "io", "re", "ps")) == [
        (1, 2, 1, 0),
        (2, 3, 2, 1),
    ]


def test_extract_deduplicates_by_service_and_selects_requested_columns(
    spark, example_dir
) -> None:
    extract_df = daily_extract(
        Tables(spark, example_dir).orders,
        DEFAULT_DAY,
        DEFAULT_SPEC,
        ["order_id", "io_ts"],
    )
    assert collect_sorted(extract_df) == [
        (1, "2024-05-31 00:00:00"),
        (5, "2024-05-31 13:00:00"),
    ]


def test_scorecard_filters_by_configured_region(spark, example_dir) -> None:
    west_df = scorecards.wok_scorecard(
        spark, example_dir, spec=ReportSpec().for_region("WEST")
    )
    assert collect_sorted(west_df.select("wok", "io")) == [("w9", 1)]


def test_duplicate_target_row_doubles_totals_and_unknown_sto_has_no_target(
    spark, tmp_path
) -> None:
    tables = make_example_tables()
    tables["targets"] += make_rows(
        "targets",
        *[(sto, "202405", "weekdays", "4", "0", "1") for sto in ("s3", "s77")],
    )
    tables["order_detail"].append(
        make_sale(wok="w77", sto_co="s77", ps_ts=at("05-31 10:00"))
    )
    scorecards_df = scorecards.wok_scorecard(
        spark, write_tables(tmp_path, **tables)
    ).filter("wok IN ('w2', 'w77')")
    assert collect_sorted(scorecards_df.select("wok", "branch", "ps", "target_ps")) == [
        ("w2", "b1", 2, 2),
        ("w77", None, 1, 0),
    ]


def test_volume_ties_share_rank_and_skip_next_rank(spark, tmp_path) -> None:
    orders = [
        make_sale(sto_co=sto)
        for sto, count in {"a": 5, "b": 5, "c": 2}.items()
        for _ in range(count)
    ]
    ranks_df = scorecards.volume_rank(
        spark, write_tables(tmp_path, order_detail=orders)
    ).filter("level = 'sto'")
    assert collect_sorted(ranks_df.select("sto", "rnk")) == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
    ]


def test_io_attainment_ties_are_broken_by_ps_leaderboard_order(spark) -> None:
    scorecards_df = spark.sql(
        """SELECT *, DATE '2024-05-31' AS business_date, 'wok' AS level, 'b' AS branch, territory AS wok,
                  1 AS io, 1 AS ps, 1 AS target_io, 1 AS target_ps
           FROM VALUES ('a', 50D, 10D), ('c', 50D, 20D), ('b', 50D, 20D) AS cards(territory, drr_io, drr_ps)"""
    )
    assert [
        row.territory
        for row in build_leaderboards(scorecards_df)
        .orderBy("metric", "position")
        .collect()
    ] == list("bcabca")


def test_cell_bands_use_formatted_value(spark) -> None:
    expected_bands = {
        "49.9%": "red",
        "50%": "amber",
        "99.9%": "amber",
        "100.0%": "green",
    }
    expected_bands |= {"0": "red", "7": "neutral", "": "neutral"}
    rows = [(1, "x", *[value] * len(CELL_COLUMNS)) for value in expected_bands]
    matrix_df = spark.createDataFrame(rows, ["row_no", "territory", *CELL_COLUMNS])
    assert (
        dict(
            collect_sorted(
                assign_cell_bands(matrix_df, DEFAULT_SPEC).select("value", "band")
            )
        )
        == expected_bands
    )
