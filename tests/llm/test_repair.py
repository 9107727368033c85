"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from funnelboard.llm import repair, repair_plan
from funnelboard.llm.queries import build_repair_reports
from funnelboard.llm.repair import RepairResult, repair_conversations
from funnelboard.llm.repair_plan import (
    EditCosts,
    find_min_cost_edits,
    run_length_encode,
)
from funnelboard.scratch import materialize
from tests.compare import collect_sorted
from tests.llm.corpora import with_conflicting_columns
from tests.llm.dialogues import (
    generate_edge_case_turns,
    find_turn_faults,
    group_sorted_turns,
    brute_force_repair,
    brute_force_repair_reports,
    make_turn_table,
)

TURN_KINDS = list(
    product(["system", "user", "assistant", "tool"], ["Line {}.", "Line {}", " "])
)


def plan_repair(turns: list[tuple], costs: EditCosts) -> tuple[int, str]:
    symbol_lookup = dict(
        zip(map(repair_plan.meaning, repair_plan.SYMBOLS), repair_plan.SYMBOLS)
    )
    role_codes = (None if role == "tool" else role[0] for _, role, _ in turns)
    return find_min_cost_edits(
        run_length_encode(
            "".join(map(symbol_lookup.get, zip(role_codes, find_turn_faults(turns))))
        ),
        costs,
    )


def make_turns(kinds: list[tuple]) -> list[tuple]:
    return [(turn, role, text.format(turn)) for turn, (role, text) in enumerate(kinds)]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 7, 2, 1), EditCosts(0, 0, 5, 2)],
)
def test_short_conversations_get_lexicographically_first_min_cost_script(
    costs: EditCosts,
) -> None:
    for length in range(4):
        for kinds in product(TURN_KINDS, repeat=length):
            assert (
                plan_repair(make_turns(kinds), costs)
                == brute_force_repair(make_turns(kinds), costs)[0][-2:]
            )


def test_long_runs_match_brute_force() -> None:
    for (first, second), (n_first, n_second) in product(
        product(TURN_KINDS, repeat=2), [(1, 13), (6, 7), (16, 2)]
    ):
        turns = make_turns([first] * n_first + [second] * n_second + [first] * 3)
        assert plan_repair(turns, EditCosts()) == brute_force_repair(turns)[0][-2:]
    turns = make_turns([TURN_KINDS[3]] * 701 + [TURN_KINDS[7]] * 530)
    assert plan_repair(turns, EditCosts()) == brute_force_repair(turns)[0][-2:]


def test_run_of_millions_of_turns_needs_few_matrix_steps() -> None:
    user_symbol = next(
        symbol
        for symbol in repair_plan.SYMBOLS
        if repair_plan.meaning(symbol) == ("u", None)
    )
    misses_before = repair_plan._backward_step.cache_info().misses
    assert find_min_cost_edits([(user_symbol, 10_000_000)], EditCosts()) == (
        15_000_000,
        "KR" * 5_000_000,
    )
    assert repair_plan._backward_step.cache_info().misses - misses_before < 100


def test_rejects_zero_insert_cost() -> None:
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_repairs_example_conversation(spark) -> None:
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Hi!"),
        (7, 5, "assistant", None),
        (7, 6, "user", "Bye."),
    ]
    repaired = repair_conversations(spark.createDataFrame(make_turn_table(rows)))
    # KKDRDKI also costs 14, but ties are broken lexicographically.
    assert collect_sorted(repaired.reports()) == [(7, 2, 1, 1, 0, 2, 14, "KKDIKDR")]
    assert collect_sorted(repaired.turns()) == [
        (7, 0, "system", "Be brief.", "K", 0),
        (7, 1, "user", "Hello?", "K", 1),
        (7, 2, "assistant", "", "I", None),
        (7, 3, "user", "Hi!", "K", 2),
        (7, 4, "assistant", "Bye.", "R", 6),
    ]


@pytest.mark.parametrize("passage_turns", [repair.PASSAGE_TURNS, 4])
def test_edge_case_repairs_are_independent_of_passage_size(
    spark, monkeypatch, passage_turns: int
) -> None:
    monkeypatch.setattr(repair, "PASSAGE_TURNS", passage_turns)
    rows = generate_edge_case_turns(seed=1, conversations=300)
    rows += [
        (1000, *row[1:]) for row in generate_edge_case_turns(seed=2, conversations=100)
    ]
    rows += [(1001, None, "user", "Again.")] * 300 + [
        (1002, turn, "user", " ") for turn in range(30)
    ]
    rows += [
        (1003, 0, "user", "long " * 1_000_000 + "."),
        (1003, 1, "assistant", "Quite."),
        (None, 0, "user", "Lost."),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(make_turn_table(rows)),
        "seen passage place rows symbol report whole",
    )
    conversations = group_sorted_turns(rows)
    assert collect_sorted(build_repair_reports(turns)) == brute_force_repair_reports(
        conversations
    )

    materialized = RepairResult(
        materialize(repair_conversations(turns).passages, "repaired")
    )
    assert collect_sorted(materialized.turns()) == [
        (conv_id, index, *turn)
        for conv_id in sorted(conversations)
        for index, turn in enumerate(brute_force_repair(conversations[conv_id])[1])
    ]
    n_source_turns = size(F.filter("turns", lambda turn: turn.edit != "I"))
    assert materialized.passages.agg(F.max(n_source_turns)).first()[0] <= passage_turns


def test_gap_count_is_null_on_long_overflow(spark) -> None:
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_sorted(
        repair_conversations(spark.createDataFrame(make_turn_table(rows))).reports()
    )[0][:2] == (1, None)


def test_empty_input_produces_no_reports(spark) -> None:
    assert (
        build_repair_reports(spark.createDataFrame(make_turn_table([]))).collect() == []
    )


def test_typical_conversations_are_shuffled_once(spark, sample_dir, capsys) -> None:
    build_repair_reports(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange")
        == plan.count("FileScan")
        == plan.count("ArrowEvalPython")
        == 1
    )
