"""Find the minimum-cost edits that make roles alternate, using dynamic programming over run-length encoded turns.

A well-formed conversation is either empty or has an optional system turn followed by user-assistant pairs. A
four-state automaton accepts these sequences. Each turn is encoded as a symbol for its role code and fault, and each
symbol has a min-plus matrix of the minimum state-to-state transition costs for that turn. A run of n identical
symbols is processed using cached powers of that matrix whose exponents sum to n.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cache, lru_cache
from operator import add

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

# SYMBOLS is a row-major lookup table with one row per role code (None for unknown roles) and one column per fault.
ROLE_CODES = ("s", "u", "a", None)
FAULTS = (None, BLANK, DUPLICATE, TRUNCATED)
SYMBOLS = "abcdefghijklmnop"
VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
# Number of insertions needed to reach an accepting state, indexed by state.
_MISSING_AT_END = (0, 2, 1, 0)
_RUN_PATTERN = re.compile("|".join(f"{symbol}+" for symbol in SYMBOLS))
_CACHE_SIZE = 1 << 14
# Edits are memoized for segments of up to 2 ** _CACHED_LEVELS turns.
_CACHED_LEVELS = 8

Vector = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping a turn is free; ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


def meaning(symbol: str) -> tuple[str | None, str | None]:
    """Decode a symbol into its role code and fault."""
    role_index, fault_index = divmod(SYMBOLS.index(symbol), len(FAULTS))
    return ROLE_CODES[role_index], FAULTS[fault_index]


def run_length_encode(symbols: str) -> list[tuple[str, int]]:
    """Return (symbol, length) for each run of identical symbols."""
    return [(run[0], len(run)) for run in _RUN_PATTERN.findall(symbols)]


def count_illegal_transitions(runs: list[tuple[str, int]]) -> int:
    """Count illegal role transitions between adjacent turns. Repeating a role is always illegal."""
    role_codes = [meaning(symbol)[0] for symbol, _ in runs]
    illegal_between_runs = sum(
        pair not in VALID_ROLE_PAIRS for pair in zip(role_codes, role_codes[1:])
    )
    return illegal_between_runs + sum(length - 1 for _, length in runs)


def find_min_cost_edits(
    runs: list[tuple[str, int]], costs: EditCosts
) -> tuple[int, str]:
    """Return the minimum cost and its edit script (one letter per edit), breaking ties lexicographically.

    A backward pass computes the remaining cost from every state after each segment. The choice of edits depends
    only on the cost differences between states, which recur often, so the choices can also be cached.
    """
    total_cost = 0
    remaining_costs = tuple(costs.insert * n_missing for n_missing in _MISSING_AT_END)
    segments = []
    for symbol, length in reversed(runs):
        for level in range(length.bit_length()):
            if length >> level & 1:
                segments.append((symbol, level, remaining_costs))
                min_cost, remaining_costs = _backward_step(
                    costs, symbol, level, remaining_costs
                )
                total_cost += min_cost

    state, segment_edits = _START, []
    for symbol, level, after in reversed(segments):
        edits, state = _reconstruct_edits(costs, symbol, level, state, after)
        segment_edits.append(edits)
    return (
        total_cost + remaining_costs[_START],
        "".join(segment_edits) + INSERT * _MISSING_AT_END[state],
    )


def _state_after_insert(state: int) -> int:
    """Return the state reached after the next expected user or assistant turn."""
    return _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER


def _edit_options(
    costs: EditCosts, symbol: str, state: int
) -> Iterator[tuple[str, int, int]]:
    """Yield each (edits, cost, next state) option for one turn. A third insertion would only revisit a state."""
    role_code, fault = meaning(symbol)
    for n_inserts in range(3):
        prefix = INSERT * n_inserts
        base_cost = costs.insert * n_inserts
        yield prefix + DELETE, base_cost + costs.delete, state
        if fault not in (BLANK, DUPLICATE):
            base_cost += costs.truncated if fault == TRUNCATED else 0
            yield prefix + REROLE, base_cost + costs.rerole, _state_after_insert(state)
            if (state, role_code) in _TRANSITIONS:
                yield prefix + KEEP, base_cost, _TRANSITIONS[state, role_code]
        state = _state_after_insert(state)


@cache
def _min_plus_power(costs: EditCosts, symbol: str, level: int) -> tuple[Vector, ...]:
    """Return the min-plus cost matrix for ``2 ** level`` consecutive turns with this symbol."""
    if level:
        half_power = _min_plus_power(costs, symbol, level - 1)
        return tuple(
            tuple(min(map(add, row, column)) for column in zip(*half_power))
            for row in half_power
        )

    def get_min_cost(start: int, end: int) -> float:
        return min(
            (
                cost
                for _, cost, state in _edit_options(costs, symbol, start)
                if state == end
            ),
            default=math.inf,
        )

    return tuple(
        tuple(get_min_cost(start, end) for end in _STATES) for start in _STATES
    )


@lru_cache(_CACHE_SIZE)
def _backward_step(
    costs: EditCosts, symbol: str, level: int, after: Vector
) -> tuple[int, Vector]:
    """Propagate costs backward through a segment, returning the minimum and each state's cost relative to it."""
    costs_before = [
        min(map(add, row, after)) for row in _min_plus_power(costs, symbol, level)
    ]
    return min(costs_before), tuple(cost - min(costs_before) for cost in costs_before)


def _reconstruct_edits(
    costs: EditCosts, symbol: str, level: int, state: int, after: Vector
) -> tuple[str, int]:
    """Return the optimal edits and the end state for a segment that starts in ``state``."""
    return (_choose_edits_cached if level <= _CACHED_LEVELS else _choose_edits)(
        costs, symbol, level, state, after
    )


def _choose_edits(
    costs: EditCosts, symbol: str, level: int, state: int, after: Vector
) -> tuple[str, int]:
    if not level:
        return min(
            (cost + after[end], edits, end)
            for edits, cost, end in _edit_options(costs, symbol, state)
        )[1:]
    _, midpoint_costs = _backward_step(costs, symbol, level - 1, after)
    left_edits, state = _reconstruct_edits(
        costs, symbol, level - 1, state, midpoint_costs
    )
    right_edits, state = _reconstruct_edits(costs, symbol, level - 1, state, after)
    return left_edits + right_edits, state


_choose_edits_cached = lru_cache(_CACHE_SIZE)(_choose_edits)
