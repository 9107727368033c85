"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from funnelboard.analytics import duckdb_sql, estimates
from funnelboard.quality.duckdb_sql import EXACT_COLUMN_PROFILE
from funnelboard.quality.profile import order_column_profile
from tests.compare import run_duckdb_query


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns: int) -> dict[tuple, tuple]:
    values_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_frequent_items(estimated, exact: dict[str, int]) -> None:
    total = sum(exact.values())
    assert {name for name, count in exact.items() if count >= total * 0.002} <= {
        row[0] for row in estimated
    }
    for name, count, reported_total in estimated:
        assert reported_total == total
        assert exact[name] >= total * 0.001
        assert abs(count - exact[name]) <= total * 0.001


def test_distinct_services(spark, data_dir) -> None:
    estimated = index_by_key(
        estimates.approx_distinct_services(spark, data_dir).collect(), 2
    )
    exact = index_by_key(
        run_duckdb_query(duckdb_sql.EXACT_DISTINCT_SERVICES, data_dir), 2
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)
        assert [count == 0 for count in estimated[key]] == [
            count == 0 for count in counts
        ]


def test_duration_quantiles(spark, data_dir) -> None:
    estimated = index_by_key(
        estimates.approx_order_duration_quantiles(spark, data_dir).collect(), 3
    )
    exact = index_by_key(
        run_duckdb_query(duckdb_sql.SORTED_ORDER_DURATIONS, data_dir), 3
    )
    assert estimated.keys() == exact.keys()
    for key, (hours,) in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(hours)
        assert quantiles == sorted(quantiles)
        for value, probability in zip(
            quantiles, estimates.QUANTILES.values(), strict=True
        ):
            assert value in hours
            assert bisect_left(hours, value) <= (probability + 0.01) * count
            assert bisect_right(hours, value) >= (probability - 0.01) * count


def test_fallout_hotspots(spark, data_dir) -> None:
    exact = dict(run_duckdb_query(duckdb_sql.EXACT_FALLOUT_COUNTS, data_dir))
    assert_frequent_items(
        estimates.approx_fallout_hotspots(spark, data_dir).collect(), exact
    )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark) -> None:
    df = spark.range(300_000).selectExpr(
        "string(IF(id % 5 = 0, -int(sqrt(id / 50)), id)) AS name"
    )
    exact = Counter(row.name for row in df.collect())
    assert_frequent_items(
        estimates.find_heavy_hitters(df, "name", 0.002).collect(), exact
    )


def test_column_profile(spark, data_dir) -> None:
    estimated = index_by_key(order_column_profile(spark, data_dir).collect(), 5)
    exact = index_by_key(run_duckdb_query(EXACT_COLUMN_PROFILE, data_dir), 5)
    assert estimated.keys() == exact.keys()
    for key, distinct_counts in exact.items():
        assert estimated[key] == pytest.approx(
            distinct_counts, rel=0.1, abs=2 if distinct_counts[0] else 0
        )
