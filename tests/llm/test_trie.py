"""Test the prefix trie against in-memory and SQL reference implementations. All chat turns are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from funnelboard.llm import duckdb_sql, trie
from funnelboard.llm.conversations import (
    TURN_ORDER,
    position_partition_id,
    with_sort_positions,
)
from funnelboard.llm.queries import build_trie_report
from funnelboard.llm.trie import build_trie
from tests.compare import collect_sorted
from tests.llm.corpora import assert_matches_sql, with_conflicting_columns
from tests.llm.dialogues import (
    generate_edge_case_turns,
    group_sorted_turns,
    sha256,
    make_turn_table,
    reference_trie_report,
)


def generate_branching_turns(n_conversations: int) -> list[tuple]:
    """Generate conversations from a few distinct turns, so that many are duplicates or prefixes of others."""
    rng = random.Random(3)
    texts = ["a", "b c", "d e  f"]
    return [
        (
            conv_id * 7 - 100,
            turn,
            ("user", "assistant")[turn % 2],
            rng.choice(texts[: 1 if conv_id % 3 else 3]),
        )
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, 9))
    ]


def test_builds_trie_for_example_conversations(spark) -> None:
    texts_by_id = {
        5: ["one two", "x"],
        3: ["one two", "y y y"],
        10: ["one two", "x"],
        4: ["one two"],
        9: ["x"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    turns = spark.createDataFrame(make_turn_table(rows))
    conv_ids = spark.createDataFrame([(8,), (5,), (None,)], "conv_id int")
    assert collect_sorted(build_trie_report(turns, conv_ids)) == [
        (3, 0, None, 6, 2, 3, 7, sha256("8")),
        (3, 1, 3, 4, 2, 2, 7, sha256("4")),
        (3, 2, 3, 1, 0, 1, 0, sha256("3")),
        (5, 2, 3, 2, 0, 1, 1, sha256("5,10")),
        (9, 1, 3, 1, 0, 1, 0, sha256("9")),
    ]
    prefix_trie = build_trie(turns)
    assert collect_sorted(
        prefix_trie.nodes.join(prefix_trie.turns, "node").select(
            "conv_id", "depth", "text"
        )
    ) == [
        (3, 1, "one two"),
        (3, 2, "y y y"),
        (5, 2, "x"),
        (9, 1, "x"),
    ]


def test_shared_prefixes_match_reference_trie_and_sql(spark, monkeypatch) -> None:
    monkeypatch.setattr(trie, "END_BLOCK_BITS", 6)
    conversations = group_sorted_turns(generate_branching_turns(4000))
    report = build_trie_report(
        spark.createDataFrame(make_turn_table(generate_branching_turns(4000)))
    )
    assert collect_sorted(report) == reference_trie_report(conversations)

    numbered = make_turn_table(
        (conv_id, turn + 1, *message)
        for conv_id, turns in conversations.items()
        for turn, *message in turns
    )
    tables = {
        "ids": pa.table({"conv_id": list(conversations)}),
        "numbered": numbered.rename_columns({"turn": "depth"}),
    }
    assert_matches_sql(report, duckdb_sql.PREFIX_TRIE, **tables)


def test_edge_case_rows_and_very_long_conversations(spark) -> None:
    rows = generate_edge_case_turns(seed=4, conversations=300, longest=3)
    rows += [
        (conv_id, turn, "user", f"line {turn % 7}")
        for conv_id in (900, 901)
        for turn in range(conv_id - 600)
    ]
    rows += [(902, None, "user", "again")] * 200 + [(None, 0, "user", "lost")]
    rows += [(conv_id, 0, "user", "long " * 500_000) for conv_id in (903, 904)]
    # These must not collide: the same string split differently between role and text, and the same turns reversed.
    rows += [(905, 0, "ab", "c"), (906, 0, "a", "bc")]
    rows += [(907, 0, "", "p"), (907, 1, "", "q"), (908, 0, "", "q"), (908, 1, "", "p")]
    turns = with_conflicting_columns(
        spark.createDataFrame(make_turn_table(rows)),
        "node depth words digest place weight",
    )
    assert collect_sorted(build_trie_report(turns)) == reference_trie_report(
        group_sorted_turns(rows, tie=sha256)
    )


def test_empty_input_produces_no_root_node(spark) -> None:
    assert build_trie_report(spark.createDataFrame(make_turn_table([]))).collect() == []


def test_heavily_duplicated_row_does_not_skew_partitions(spark) -> None:
    turns = spark.range(8000).selectExpr(
        "1L AS conv_id", "0L AS turn", "'user' AS role", "'again' AS text"
    )
    positioned = with_sort_positions(turns, TURN_ORDER)
    assert positioned.select("place").distinct().count() == 8000
    assert (
        positioned.groupBy(position_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1500
    )
