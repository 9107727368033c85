"""Test skew-handling operators against native Spark windows and joins and brute-force implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lead, lit, struct

from funnelboard.operators import skew
from funnelboard.operators.graphs import (
    connected_components,
    build_shared_key_edges,
    find_roots,
)
from funnelboard.operators.intervals import find_overlapping_bookings
from funnelboard.operators.skew import (
    SlicedWindow,
    lookup_join,
    next_row,
    previous_row,
    sum_before,
    group_aggregate,
)
from tests.compare import assert_same_rows, collect_sorted


def skewed_rows(spark):
    return spark.range(3000).selectExpr(
        "id AS position",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN pmod(hash(id), 900) END AS key",
        "nullif(pmod(hash(id, 1), 4), 0) AS value",
    )


def group_by_label(pairs) -> set[frozenset]:
    nodes_by_label: dict[object, set] = {}
    for node, label in pairs:
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))


def union_find(edges: list[tuple[int, int]]) -> set[frozenset]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        if a != b:
            parent[find_root(b)] = find_root(a)
    return group_by_label((node, find_root(node)) for node in parent)


def test_sliced_window_matches_native_window(spark) -> None:
    df, value_col = skewed_rows(spark), col("value")
    actual_df = SlicedWindow(["key"], ["position"], floor(col("position") / 100)).add(
        df,
        earlier=sum_before(value_col),
        before=previous_row("value"),
        after=next_row("value"),
        total=group_aggregate(F.sum, value_col),
        least=group_aggregate(F.min, value_col),
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("position")
    expected_df = df.select(
        "*",
        coalesce(
            F.sum(value_col).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        ),
        lag(struct(value_col)).over(ordered_window),
        lead(struct(value_col)).over(ordered_window),
        F.sum(value_col).over(key_window),
        F.min(value_col).over(key_window),
    )
    assert (
        actual_df.orderBy("position").collect()
        == expected_df.orderBy("position").collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_native_join_regardless_of_size_and_skew(
    spark, how: str
) -> None:
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS found")
    for df in (skewed_rows(spark), skewed_rows(spark).filter("key > 0")):
        expected = collect_sorted(df.join(lookup_df, "key", how))
        for max_rows in (1, skew.BROADCAST_ROWS + 1):
            assert (
                collect_sorted(lookup_join(df, lookup_df, ["key"], how, max_rows))
                == expected
            )


def test_dimension_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys
) -> None:
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    for row_count in (10, 11):
        joined_df = spark.range(100).join(
            skew.broadcast_if_small(spark.range(row_count)), "id"
        )
        joined_df.explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == (row_count == 10)
        assert joined_df.count() == row_count


def test_connected_components_match_union_find_on_path_star_and_random_edges(
    spark,
) -> None:
    rng = random.Random(3)
    path_edges = [(node, node + 1) for node in range(-700, -100)]
    star_edges = [(5000, node) for node in range(5000, 6000)]
    random_edges = [(rng.randrange(1500), rng.randrange(1500)) for _ in range(800)]
    edges = path_edges + star_edges + random_edges + random_edges[:50]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert group_by_label(components_df.collect()) == union_find(edges)


def test_shared_key_edges_form_spanning_tree_per_group(spark) -> None:
    nodes_df = (
        skewed_rows(spark)
        .dropna(subset="key")
        .selectExpr("position AS node", "key", "position % 16 AS part")
    )
    edges = collect_sorted(build_shared_key_edges(nodes_df, ["key"], "part"))
    expected_groups = {
        group
        for group in group_by_label(nodes_df.select("node", "key").collect())
        if len(group) > 1
    }
    assert union_find(edges) == expected_groups
    assert len(edges) == sum(len(group) - 1 for group in expected_groups)


def test_find_roots_handles_deep_chains_forks_and_cycles(spark) -> None:
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= {node: rng.randrange(1000, 1400) for node in range(1000, 1380)}
    parents |= {2000 + offset: 2000 + (offset + 1) % 8 for offset in range(8)} | {
        2100: 2000,
        2200: 2200,
    }

    def traverse_to_root(node: int) -> tuple:
        root, depth = node, 0
        while root in parents and depth <= len(parents):
            root, depth = parents[root], depth + 1
        return (node, None, None) if root in parents else (node, root, depth)

    roots_df = find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert_same_rows(
        collect_sorted(roots_df), [traverse_to_root(node) for node in parents]
    )


def test_overlapping_bookings_match_pairwise_comparison(spark) -> None:
    rng = random.Random(9)

    def make_booking() -> tuple:
        start = datetime(2024, 5, 1) + timedelta(
            minutes=rng.randrange(2000) * 30, microseconds=rng.randrange(2)
        )
        duration = timedelta(minutes=rng.choice([30] * 20 + [120] * 20 + [600, 50_000]))
        holder = rng.choice([1, 1, rng.randrange(400)])
        return (
            rng.choice(["hot", f"crew{rng.randrange(6)}"]),
            holder,
            start,
            start + duration,
        )

    bookings = {make_booking() for _ in range(1500)}
    expected = []
    for crew, holder, start, end in bookings:
        others = [
            row[1]
            for row in bookings
            if row[0] == crew and row[1] != holder and row[2] < end and start < row[3]
        ]
        if others:
            expected.append((crew, holder, start, end, len(others), min(others)))

    schema = "resource string, holder long, start timestamp_ntz, end timestamp_ntz"
    assert_same_rows(
        collect_sorted(
            find_overlapping_bookings(
                spark.createDataFrame([*bookings, *bookings], schema)
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    "moments", [1, 3, 6000], ids=["one moment", "three moments", "all apart"]
)
def test_quantile_slices_balance_subsecond_burst_without_changing_results(
    spark, monkeypatch, moments
) -> None:
    monkeypatch.setattr(skew, "QUANTILE_CUTS", 100)
    df = spark.range(9000).selectExpr(
        "if(id < 6000, 'hot', string(id DIV 3)) AS key",
        f"if(id = 7, NULL, timestampadd(MICROSECOND, 123 + id * 7 % {moments}, TIMESTAMP_NTZ '2024-05-31')) AS seen",
        "id * id AS number",
    )
    window = skew.GroupWindow(["key"], ["seen", "number"])

    def with_previous(input_df, spec):
        return spec.add(input_df, before=skew.previous_row("number")).selectExpr(
            "number", "before.number AS previous"
        )

    assert dict(window.only_where_needed(df, with_previous).collect()) == dict(
        with_previous(df, window).collect()
    )
    hot_df = df.filter("key = 'hot'")
    sizes = [
        size
        for _, size in hot_df.groupBy(window.sliced_for(hot_df).slice_by.alias("slice"))
        .count()
        .collect()
    ]
    assert len(sizes) >= 100 and max(sizes) < 600
