"""Plan sequence packing from a length histogram: which length patterns to use, and how many times each.

This follows the histogram packing of Krell, Kosec, Perez and Fitzgibbon ("Efficient sequence packing without
cross-contamination", 2021). The cost depends only on the sequence length, not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_PRICING_PASSES = 24
_GRADIENT_STEPS = 60


class SequenceLayout(NamedTuple):
    """A group of ``count`` sequences that share the same ``runs`` of (piece length, number of pieces)."""

    runs: tuple[tuple[int, int], ...]
    count: int


def plan_sequences(
    histogram: np.ndarray, max_distinct_lengths: int | None = None
) -> list[SequenceLayout]:
    """Return sequence layouts with exactly one slot for every piece.

    ``histogram[n]`` is the number of pieces of length ``n``, from 0 up to the sequence capacity;
    ``histogram[0]`` must be 0. The fitted repeat counts are rounded and capped by the available pieces, and the
    remaining pieces are packed with best-fit decreasing.

    By default, patterns use all observed lengths. The pattern count grows quadratically, reaching 5.6 million for
    8192 lengths, so for longer sequences set ``max_distinct_lengths`` to use only the most frequent lengths.
    """
    patterns = enumerate_exact_patterns(histogram, max_distinct_lengths)
    repeats = fit_repeat_counts(patterns, histogram)
    remaining, layouts = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        runs = Counter(length for length in patterns[:, index].tolist() if length)
        if count := min(
            round(repeats[index]),
            *(
                int(remaining[length]) // per_sequence
                for length, per_sequence in runs.items()
            ),
        ):
            layouts.append(SequenceLayout(tuple(runs.items()), count))
            remaining[list(runs)] -= count * np.array(list(runs.values()))
    return layouts + pack_best_fit_decreasing(remaining)


def enumerate_exact_patterns(
    histogram: np.ndarray, max_distinct_lengths: int | None = None
) -> np.ndarray:
    """Return every combination of up to three observed lengths that fills a sequence exactly.

    Each column is one pattern, sorted in descending order and padded with zeros.
    """
    capacity = len(histogram) - 1
    frequent_lengths = np.argsort(-histogram, kind="stable")[
        : np.count_nonzero(histogram)
    ][:max_distinct_lengths]
    lengths = np.union1d(frequent_lengths, [0])
    is_usable = np.isin(np.arange(capacity + 1), lengths)
    patterns = []
    for first_length in lengths:
        remaining = capacity - first_length
        second_lengths = lengths[
            (lengths <= min(first_length, remaining)) & (2 * lengths >= remaining)
        ]
        second_lengths = second_lengths[is_usable[remaining - second_lengths]]
        patterns.append(
            np.stack(
                [
                    np.full_like(second_lengths, first_length),
                    second_lengths,
                    remaining - second_lengths,
                ]
            )
        )
    return np.concatenate(patterns, axis=1)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the length histogram by non-negative least squares.

    Few of the hundreds of thousands of patterns are needed, so this keeps a working set. Each pass adds the
    patterns that reduce the error fastest, solves over the working set, and drops patterns with a zero count.
    """
    targets = histogram.astype(float)
    repeats = np.zeros(patterns.shape[1])
    # Inverse-count weighting penalizes a missing piece more heavily when its length is rare.
    weights = np.divide(1, targets, out=np.zeros_like(targets), where=targets > 0)
    rng = np.random.default_rng(0)
    working_set = np.zeros(0, np.int64)
    for _ in range(_PRICING_PASSES):
        residuals = weights * (
            targets
            - _compute_length_usage(
                patterns[:, working_set], repeats[working_set], len(targets)
            )
        )
        slopes = residuals[patterns].sum(axis=0)
        # Randomize the scores so that every length is not paired with the same few lengths.
        scores = slopes * rng.random(len(slopes)) ** 4
        best_scores = np.zeros(len(targets))
        for lengths in patterns:
            np.maximum.at(best_scores, lengths, scores)
        entering_indices = np.flatnonzero(
            (scores == best_scores[patterns]).any(axis=0) & (slopes > 1e-4)
        )
        if not len(entering_indices):
            break
        working_set = np.union1d(working_set, entering_indices)
        repeats[working_set] = _run_projected_gradient_descent(
            patterns[:, working_set], repeats[working_set], targets, weights
        )
        working_set = working_set[repeats[working_set] > 0]
    return repeats


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[SequenceLayout]:
    """Run best-fit decreasing bin packing, processing sequences with the same layout as one batch."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, SequenceLayout]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_index = bisect_left(bins, length, key=itemgetter(0))
            free_space, layout = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, SequenceLayout((), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(layout.count, remaining // per_sequence)
            remaining -= num_sequences * per_sequence
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    SequenceLayout(
                        (*layout.runs, (length, per_sequence)), num_sequences
                    ),
                ),
                key=itemgetter(0),
            )
            if layout.runs and num_sequences < layout.count:
                insort(
                    bins,
                    (
                        free_space,
                        SequenceLayout(layout.runs, layout.count - num_sequences),
                    ),
                    key=itemgetter(0),
                )
    return [layout for _, layout in bins]


def _compute_length_usage(
    patterns: np.ndarray, repeats: np.ndarray, histogram_size: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, histogram_size) for lengths in patterns)


def _run_projected_gradient_descent(
    patterns: np.ndarray,
    initial_repeats: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, dividing steps by the normal matrix's row sums for stability."""
    step_sizes = 1 / (
        weights
        * _compute_length_usage(patterns, np.ones(len(initial_repeats)), len(targets))
    )[patterns].sum(axis=0)
    current = lookahead = initial_repeats
    for iteration in range(_GRADIENT_STEPS):
        residuals = weights * (
            targets - _compute_length_usage(patterns, lookahead, len(targets))
        )
        current, previous = (
            np.maximum(lookahead + step_sizes * residuals[patterns].sum(axis=0), 0),
            current,
        )
        lookahead = current + iteration / (iteration + 3) * (current - previous)
    return current
