"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from funnelboard import DateRange, cli
from tests.compare import collect_sorted


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch) -> None:
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_prints_query_result(example_dir, capsys) -> None:
    cli.main(["idle_territories", example_dir])
    assert "|b1    |w1 |s2 |" in capsys.readouterr().out


def test_passes_options_to_query_and_saves_result(spark, example_dir, tmp_path) -> None:
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "wok_scorecard",
            example_dir,
            "--day",
            "2024-05-31",
            "--region",
            "WEST,EST",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_path).select("wok", "io")) == [
        ("w1", 1),
        ("w9", 1),
    ]


def test_period_option_requires_start_and_end_dates() -> None:
    options = cli.build_parser().parse_args(
        ["attainment_streaks", "tables", "--period", "2024-05-01..2024-05-07"]
    )
    assert options.period == DateRange(date(2024, 5, 1), date(2024, 5, 7))
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["attainment_streaks", "tables", "--period", "2024-05-01"]
        )


def test_help_lists_queries(capsys) -> None:
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "scheduled_report_run" in capsys.readouterr().out
