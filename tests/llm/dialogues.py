"""Small turn tables and reference implementations of the conversation operators. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import pairwise

import pyarrow as pa

from funnelboard.llm.repair_plan import EditCosts

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
WHITESPACE = " \t\n\x0b\x0c\r"


def make_turn_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )


def generate_edge_case_turns(
    seed: int, conversations: int, longest: int = 9
) -> list[tuple]:
    """Generate turns with many unexpected roles, blank and duplicate texts, nulls and tied turn numbers."""
    rng = random.Random(seed)
    roles = [
        *["user", "assistant"] * 5,
        "system",
        "system",
        "supervisor",
        "User",
        "tool",
        "",
        None,
    ]
    texts = [
        "Yes.",
        "No!",
        "Why not? \n",
        "and then",
        "né \U0001f600.",
        " ",
        "Stop. ",
        " \t\x0b",
        "",
        None,
    ]
    rows = []
    for conv_id in rng.sample(range(-20, 2 * conversations), conversations):
        for turn in range(rng.randint(1, longest)):
            text = (
                rng.choice(texts)
                if rng.random() < 0.6
                else f"Line {turn}{rng.choice(['.', ''])}"
            )
            row = (
                conv_id,
                rng.choice([turn, turn, turn, 3 * turn, None]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def group_sorted_turns(
    rows: Iterable[tuple], tie: Callable[[str], object] = str.encode
) -> dict[int, list[tuple]]:
    """Return sorted (turn, role, text) tuples per conversation, with null roles and texts as empty strings."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns,
            key=lambda row: (row[0] is not None, row[0] or 0, row[1], tie(row[2])),
        )
        for conv_id, turns in turns_by_conv.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return faults


def brute_force_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, list[tuple]]:
    """Search edit scripts in cost order and return the report and the repaired (role, text, edit, source turn) rows."""
    faults = find_turn_faults(turns)
    heap, visited = [(0, "", "", 0, [])], set()
    while True:
        cost, edit_script, role_initials, position, repaired = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            break
        steps = [
            ("I", costs.insert, (role, "", None)) for role in ("user", "assistant")
        ]
        if position < len(turns):
            turn, role, text = turns[position]
            steps.append(("D", costs.delete, None))
            if faults[position] in (None, "truncated"):
                penalty = costs.truncated if faults[position] else 0
                steps.append(("K", penalty, (role, text, turn)))
                steps += [
                    ("R", penalty + costs.rerole, (new_role, text, turn))
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, new_turn in steps:
            initial, added = (
                (new_turn[0][:1] or "?", [(*new_turn[:2], edit, new_turn[2])])
                if new_turn
                else ("", [])
            )
            next_state = (
                cost + edit_cost,
                edit_script + edit,
                role_initials + initial,
                position + (edit != "I"),
                repaired + added,
            )
            heapq.heappush(heap, next_state)

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in pairwise(turns)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        edit_script,
    ), repaired


def brute_force_repair_reports(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return each conversation's ID, its repair report and the digest of its repaired turns."""
    repairs = (
        (conv_id, *brute_force_repair(turns))
        for conv_id, turns in conversations.items()
    )
    return sorted(
        (
            conv_id,
            *report,
            sha256("\n".join(f"{role}:{text}" for role, text, _, _ in repaired)),
        )
        for conv_id, report, repaired in repairs
    )


def reference_trie_report(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the expected report rows by explicitly building and traversing the trie."""
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children, terminal_ids = defaultdict(list), []
        for conv_id in conv_ids:
            turns = conversations[conv_id]
            (children[turns[depth][1:]] if depth < len(turns) else terminal_ids).append(
                conv_id
            )
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], child_text)
            for (_, child_text), child_ids in children.items()
        ]
        leaf_count = sum(count for count, _ in child_stats) or 1
        words_saved = sum(words for _, words in child_stats) + (
            len(conv_ids) - 1
        ) * len(re.findall(f"[^{WHITESPACE}]+", text))
        digest = sha256(",".join(map(str, terminal_ids)))
        rows.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                leaf_count,
                words_saved,
                digest,
            )
        )
        return leaf_count, words_saved

    if conversations:
        visit(sorted(conversations), 0, None, "")
    return sorted(rows)
