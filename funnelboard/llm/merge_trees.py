"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of a word's adjacent pairs.

Leaf ``i`` stores the rank of the pair that starts at symbol ``i``, with ``i`` in its low bits. Each internal node
stores the minimum of its subtree, so the root identifies the leftmost pair with the lowest rank. A merge updates
three leaves and their paths to the root, so a word of n symbols takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Minimum number of words of the same padded size for vectorisation to pay off. Does not affect the result.
MIN_WORDS_IN_STEP = 16

# Pads both ends of a word and replaces symbols removed by a merge. Never part of a mergeable pair.
_GAP_SENTINEL = (1 << 31) - 1


class MergeTable:
    """A vocabulary's merge rules as (left, right, result) token ids, in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._never = len(merges)
        self._results = np.array([result for _, _, result in merges], np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        sorted_pairs = sorted(
            [*self._rank_of.items(), (_GAP_SENTINEL << 32 | _GAP_SENTINEL, self._never)]
        )
        self._pairs, self._ranks = np.ascontiguousarray(
            np.array(sorted_pairs, np.int64).T
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word in ``symbols``, delimited by ``offsets``, and return the tokens and new offsets."""
        lengths = np.diff(offsets)
        heights = np.frexp(lengths + 1)[1]
        merged = symbols.astype(np.int32)
        for height in np.unique(heights).tolist():
            word_indices = np.flatnonzero(heights == height)
            positions = np.arange(1 << height) - 1
            is_symbol = (positions >= 0) & (positions < lengths[word_indices, None])
            source_indices = (offsets[word_indices, None] + positions)[is_symbol]
            padded_words = np.full(is_symbol.shape, _GAP_SENTINEL, np.int64)
            padded_words[is_symbol] = symbols[source_indices]
            if len(word_indices) < MIN_WORDS_IN_STEP:
                padded_words = np.array(
                    [self._merge_one(word, height) for word in padded_words.tolist()]
                )
            else:
                padded_words = self._merge_in_step(padded_words, height)
            merged[source_indices] = padded_words[is_symbol]
        token_indices = np.flatnonzero(merged != _GAP_SENTINEL)
        return merged[token_indices], token_indices.searchsorted(offsets)

    def _merge_one(self, symbols: list[int], height: int) -> list[int]:
        """Apply merges to a single word padded to length ``2 ** height``."""
        size = len(symbols)
        get_rank = self._rank_of.get
        no_merge_rank = self._never
        prev_index = list(range(-1, size - 1))
        next_index = list(range(1, size + 1))
        ranks = [
            get_rank(left << 32 | right, no_merge_rank)
            for left, right in pairwise([*symbols, _GAP_SENTINEL])
        ]
        tree = [0] * size + [rank << height | pos for pos, rank in enumerate(ranks)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while (rank := tree[1] >> height) < no_merge_rank:
            left = tree[1] & size - 1
            right = next_index[left]
            symbols[left], symbols[right] = self._results.item(rank), _GAP_SENTINEL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for pos in (prev_index[left], left, right):
                node = size + pos
                min_value = (
                    get_rank(
                        symbols[pos] << 32 | symbols[next_index[pos]], no_merge_rank
                    )
                    << height
                    | pos
                )
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node = node >> 1
        return symbols

    def _merge_in_step(self, padded_words: np.ndarray, height: int) -> np.ndarray:
        """Vectorised ``_merge_one`` with one tree per word. Each pass applies one merge to every unfinished word."""
        size = padded_words.shape[1]
        symbols = padded_words.ravel()
        prev_index = np.arange(len(symbols)) - 1
        next_index = np.arange(len(symbols)) + 1
        trees = np.zeros((len(padded_words), 2 * size), np.int64)
        trees[:, size:] = self._rank(
            padded_words, np.roll(padded_words, -1, axis=1)
        ) << height | np.arange(size)
        for width in size >> np.arange(1, height + 1):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.ravel()
        levels = np.arange(height + 1)[:, None]

        def update_trees(
            starts: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
        ) -> None:
            path = 2 * starts + (size + positions - starts >> levels)
            leaf_and_siblings = np.vstack(
                [ranks << height | positions - starts, nodes[path[:-1] ^ 1]]
            )
            nodes[path] = np.minimum.accumulate(leaf_and_siblings)

        starts = np.arange(len(padded_words)) * size
        while len(starts := starts[nodes[2 * starts + 1] >> height < self._never]):
            roots = nodes[2 * starts + 1]
            left = starts + (roots & size - 1)
            predecessor = prev_index[left]
            right = next_index[left]
            successor = next_index[right]
            result = self._results[roots >> height]
            symbols[left], symbols[right] = result, _GAP_SENTINEL
            next_index[left], prev_index[successor] = successor, left
            update_trees(starts, predecessor, self._rank(symbols[predecessor], result))
            update_trees(starts, left, self._rank(result, symbols[successor]))
            update_trees(starts, right, self._never)
        return symbols.reshape(padded_words.shape)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )
