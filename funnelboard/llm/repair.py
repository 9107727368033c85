"""Repair conversation structure so that every conversation can be rendered with a chat template.

Turns are grouped into size-bounded chunks, identified by the ``passage`` column. Most conversations fit in one
chunk, so their text is shuffled once and never sent to Python. Longer conversations stay distributed across tasks.
Only their symbols (one letter per turn, so no larger than the edit script) go to a single task for ``repair_plan``.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from funnelboard.llm import repair_plan as plan
from funnelboard.llm.conversations import (
    TURN_ORDER,
    WHITESPACE,
    clean_turns,
    position_partition_id,
    with_sort_positions,
)
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize

# A chunk holds roughly this many turns or this many bytes of text, whichever limit is reached first.
PASSAGE_TURNS = 2048
CHUNK_BYTES = 4 << 20
SENTENCE_TERMINATORS = ".!?"

_REPORT_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_PLAN_SCHEMA = f"report struct<{_REPORT_SCHEMA}>, shares array<struct<edits string, first_turn long, user_parity int>>"
_MAX_LONG = (1 << 63) - 1


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations. Materialize ``passages`` before using both views to avoid recomputation.

    Attributes:
        passages: One row per chunk, with ``conv_id``, an increasing ``passage`` number, a ``whole`` flag for
            single-chunk conversations, the repaired ``turns``, and the conversation's ``report`` (first chunk only).
    """

    passages: DataFrame

    def turns(self) -> DataFrame:
        """Return ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``source_turn`` for each turn."""
        return self.passages.select("conv_id", inline("turns"))

    def reports(self) -> DataFrame:
        """Return one repair report per ``conv_id``.

        - ``gaps``: count of turn numbers missing between the minimum and maximum; null if it overflows a long.
        - ``blank``, ``duplicate``, ``truncated``: turn counts by first matching fault.
        - ``illegal``: count of role transitions other than system-user, user-assistant or assistant-user.
        - ``cost`` and ``audit``: the total edit cost and the edit script, with one letter per edit.
        """
        return self.passages.filter("report IS NOT NULL").select("conv_id", "report.*")


def repair_conversations(
    turns: DataFrame, costs: plan.EditCosts = plan.EditCosts()
) -> RepairResult:
    """Make every conversation well formed using minimum-cost keep, re-role, delete and insert edits.

    A turn is blank if it contains only whitespace, a duplicate if its role and text occurred earlier, and truncated
    if it does not end with a sentence terminator. Blank and duplicate turns are always deleted. Inserted turns have
    empty text. Roles are matched by first letter. Cost ties go to the lexicographically smallest edit script.

    Turns are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a duplicate. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Text and conversation lengths are
    unbounded. Extra columns are ignored, and empty input gives empty output.
    """
    turns = clean_turns(turns)
    sizes = turns.groupBy("conv_id").agg(F.sum(_weight()).alias("weight"))
    long_ids = materialize(
        sizes.filter(col("weight") > CHUNK_BYTES).select("conv_id"), "long-ids"
    )
    if not (n_long := long_ids.count()):
        return RepairResult(_repair_short(turns, costs))
    short_df, long_df = (
        lookup_join(turns, long_ids, ["conv_id"], how, n_long)
        for how in ("left_anti", "left_semi")
    )
    return RepairResult(
        _repair_short(short_df, costs).unionByName(_repair_long(long_df, costs))
    )


def _repair_short(turns: DataFrame, costs: plan.EditCosts) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    chunks = _build_chunks(
        turns.repartition("conv_id").withColumns(
            {"seen": is_duplicate, "passage": lit(0).cast("long")}
        )
    )
    planned_chunks = _with_repair_plan(chunks, array("outline"), costs).withColumn(
        "share", col("shares")[0]
    )
    return _apply_edits(planned_chunks, whole=True)


def _repair_long(turns: DataFrame, costs: plan.EditCosts) -> DataFrame:
    dedup_keys = ["conv_id", "role", "digest"]
    indexed_turns = with_sort_positions(turns, TURN_ORDER).withColumn(
        "digest", sha2("text", 256)
    )
    occurrences = indexed_turns.groupBy(dedup_keys).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    flagged_turns = lookup_join(
        indexed_turns,
        materialize(occurrences.filter("copies > 1"), "repeated-turns"),
        dedup_keys,
        "left",
    )

    slice_window = Window.partitionBy("conv_id", "slice").orderBy("place")
    chunk_index = floor((F.sum(_weight()).over(slice_window) - 1) / CHUNK_BYTES)
    flagged_turns = flagged_turns.withColumns(
        {
            "seen": expr("coalesce(place > first, false)"),
            "slice": position_partition_id(),
        }
    )
    # Turn weights are capped at the chunk size, so chunk numbers stay below the next slice's first position.
    chunks = materialize(
        _build_chunks(
            flagged_turns.withColumn(
                "passage", first("place").over(slice_window) + chunk_index
            )
        ),
        "passages",
    )

    summaries = chunks.groupBy("conv_id").agg(
        expr("sort_array(collect_list(struct(passage, outline))) AS parts")
    )
    repair_plans = _with_repair_plan(summaries, col("parts.outline"), costs).select(
        "conv_id", "report", "shares", "parts.passage"
    )
    repair_plans = materialize(repair_plans, "repair-plans")
    chunk_plans = repair_plans.select(
        "conv_id", inline(arrays_zip("passage", "shares")).alias("passage", "share")
    )
    reports = repair_plans.select(
        "conv_id", col("passage")[0].alias("passage"), "report"
    )
    # Force sort-merge joins: edit scripts compress so well that on-disk size is a poor estimate of broadcast size.
    edits = chunk_plans.join(
        reports.hint("merge"), ["conv_id", "passage"], "left"
    ).hint("merge")
    return _apply_edits(chunks.join(edits, ["conv_id", "passage"]), whole=False)


def _weight() -> Column:
    size_bytes = octet_length("role").cast("long") + octet_length("text")
    return least(
        greatest(size_bytes, lit(CHUNK_BYTES // PASSAGE_TURNS)), lit(CHUNK_BYTES)
    )


def _turn_symbol() -> Column:
    """Encode a turn's role and fault as one of ``repair_plan.SYMBOLS``. Requires the ``seen`` duplicate flag."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    fault_index = (
        when(last_char == "", plan.FAULTS.index(plan.BLANK))
        .when(col("seen"), plan.FAULTS.index(plan.DUPLICATE))
        .when(~last_char.isin(*SENTENCE_TERMINATORS), plan.FAULTS.index(plan.TRUNCATED))
        .otherwise(plan.FAULTS.index(None))
    )
    role_cases = (
        when(col("role").startswith(role_code), i)
        for i, role_code in enumerate(plan.ROLE_CODES)
        if role_code
    )
    role_index = coalesce(*role_cases, lit(plan.ROLE_CODES.index(None)))
    return substring(
        lit(plan.SYMBOLS), role_index * len(plan.FAULTS) + fault_index + 1, 1
    )


def _build_chunks(flagged_turns: DataFrame) -> DataFrame:
    """Group turns into chunks, each with its sorted ``rows`` and the summary (``outline``) used for planning."""
    rows = sort_array(collect_list(struct(*TURN_ORDER, "seen", "symbol")))
    summary_expr = """struct(
        concat_ws('', rows.symbol) AS symbols, array_min(rows.turn) AS least, array_max(rows.turn) AS greatest,
        size(array_compact(array_distinct(rows.turn))) AS numbers
    )"""
    chunks = (
        flagged_turns.withColumn("symbol", _turn_symbol())
        .groupBy("conv_id", "passage")
        .agg(rows.alias("rows"))
    )
    return chunks.withColumn("outline", expr(summary_expr))


def _with_repair_plan(
    conversations: DataFrame, summaries_col: Column, costs: plan.EditCosts
) -> DataFrame:
    """Add each conversation's ``report`` and its edit script split by chunk (``shares``)."""

    def plan_conversation(summaries: list[dict]) -> tuple[tuple, list[tuple]]:
        symbols = "".join(summary["symbols"] for summary in summaries)
        runs = plan.run_length_encode(symbols)
        fault_counts = Counter()
        for symbol, length in runs:
            fault_counts[plan.meaning(symbol)[1]] += length
        cost, edit_script = plan.find_min_cost_edits(runs, costs)
        counts = (
            fault_counts[fault]
            for fault in (plan.BLANK, plan.DUPLICATE, plan.TRUNCATED)
        )
        report = (
            _count_gaps(summaries),
            *counts,
            plan.count_illegal_transitions(runs),
            cost,
            edit_script,
        )
        return report, _split_edits_by_chunk(
            edit_script, [len(summary["symbols"]) for summary in summaries]
        )

    return with_udf_columns(
        conversations, plan_conversation, _PLAN_SCHEMA, summaries_col
    )


def _count_gaps(summaries: list[dict]) -> int | None:
    numbered_summaries = [summary for summary in summaries if summary["numbers"]]
    gaps_within = sum(
        summary["greatest"] - summary["least"] + 1 - summary["numbers"]
        for summary in numbered_summaries
    )
    gaps_between = sum(
        max(curr["least"] - prev["greatest"] - 1, 0)
        for prev, curr in pairwise(numbered_summaries)
    )
    return (
        gaps_within + gaps_between if gaps_within + gaps_between <= _MAX_LONG else None
    )


def _split_edits_by_chunk(
    edit_script: str, sizes: list[int]
) -> list[tuple[str, int, int]]:
    """Return (edits, first output turn number, user turn parity) for each chunk, given the chunk ``sizes``."""
    # A repaired conversation has an odd length only if it starts with a system turn.
    user_parity = (len(edit_script) - edit_script.count(plan.DELETE)) % 2
    chunk_plans, offset, first_turn = [], 0, 0
    for size in sizes[:-1]:
        edits = re.compile(f"(?:{plan.INSERT}*+.){{{size}}}+").match(
            edit_script, offset
        )[0]
        chunk_plans.append((edits, first_turn, user_parity))
        offset = offset + len(edits)
        first_turn = first_turn + len(edits) - edits.count(plan.DELETE)
    return [*chunk_plans, (edit_script[offset:], first_turn, user_parity)]


def _apply_edits(chunks: DataFrame, whole: bool) -> DataFrame:
    """Apply each chunk's part of the edit script (``share``) to its ``rows``."""

    def expand_edits(edits: Column, row: Column) -> Column:
        return transform(
            array_remove(split(edits, ""), plan.DELETE),
            lambda edit: struct(
                edit.alias("edit"), when(edit != plan.INSERT, row).alias("row")
            ),
        )

    def build_repaired_turn(operation: Column, position: Column) -> Column:
        turn = col("share.first_turn") + position
        expected_role = when(turn % 2 == col("share.user_parity"), "user").otherwise(
            "assistant"
        )
        return struct(
            turn.alias("turn"),
            when(operation.edit == plan.KEEP, operation.row.role)
            .otherwise(expected_role)
            .alias("role"),
            coalesce(operation.row.text, lit("")).alias("text"),
            operation.edit.alias("edit"),
            operation.row.turn.alias("source_turn"),
        )

    edits_by_row = regexp_extract_all("share.edits", lit(f"{plan.INSERT}*."), 0)
    turns = transform(
        flatten(zip_with(edits_by_row, "rows", expand_edits)), build_repaired_turn
    )
    return chunks.select(
        "conv_id", "passage", lit(whole).alias("whole"), "report", turns.alias("turns")
    )
