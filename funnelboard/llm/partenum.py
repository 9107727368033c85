"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins").

Two sets that meet the similarity threshold have a bounded Hamming distance. The hash domain is split into
partitions, and each partition into cells. There are too few differences for every partition to contain more
than ``tolerated``, so in some partitions the sets differ in at most that many cells. Each subset of a
partition's cells that omits ``tolerated`` of them forms a signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Similar sets share one signature, plus one more per this many differences allowed at their size.
_DIFFERENCES_PER_EXTRA_MATCH = 5
# Allocate spare partitions to replace those in which a set has too few elements.
_HEADROOM_FACTOR = 1.15


def build_shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``width`` words yields one
    shingle, and text with no words yields none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = _mix_hash(shingles) + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``percent``.

    Attributes:
        percent: The similarity threshold, as an integer percentage so that all comparisons are exact.
        cells: The number of cells per partition.
        tolerated: The number of a partition's cells that each signature omits.
    """

    percent: int
    cells: int = 3
    tolerated: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 <= self.tolerated < self.cells):
            raise ValueError("percent must be 1 to 100, and tolerated below cells")

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a set's signatures and the minimum number it shares with any similar, non-identical set.

        Set sizes are grouped into bands by bit length. A pair is matched in the band of its smaller set, so
        signatures are generated for every band from that of the smallest possible match to the set's own.
        """
        size = len(shingles)
        if not self._differences(size):
            return np.zeros(0, np.int64), 1
        min_similar_size = -(-size * self.percent // 100)
        band_results = [
            self._sign(shingles, band)
            for band in range(min_similar_size.bit_length(), size.bit_length() + 1)
        ]
        min_matches = min(
            _compute_target_matches(self._differences(min_similar_size)),
            *(guaranteed_matches for _, guaranteed_matches in band_results),
        )
        return (
            np.concatenate([signatures for signatures, _ in band_results]).view(
                np.int64
            ),
            min_matches,
        )

    def _sign(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return the signatures for one band and the number guaranteed to match a similar set.

        An empty signature would collide with unrelated sets, so partitions that have one do not count toward the
        guarantee. Each set uses the shortest prefix of partitions it needs, so for any two sets the shorter prefix
        is contained in the longer. Empty signatures are kept only when a set runs out of partitions.
        """
        max_size = (1 << band) - 1
        band_max_distance = self._differences(max_size)
        max_distance = self._differences(min(len(shingles), max_size))
        num_partitions = math.ceil(
            _HEADROOM_FACTOR
            * (band_max_distance + _compute_target_matches(band_max_distance))
            / (self.tolerated + 1)
        )

        cell_edges = np.arange(
            num_partitions * self.cells + 1, dtype=np.uint64
        ) * np.uint64((2**64 - 1) // (num_partitions * self.cells))
        cell_offsets = shingles.searchsorted(cell_edges)
        cell_offsets[-1] = len(shingles)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])[
            cell_offsets
        ]
        subset_sums = (prefix_sums[1:] - prefix_sums[:-1]).reshape(
            num_partitions, self.cells
        ) @ self._subsets
        is_nonempty = (cell_offsets[1:] > cell_offsets[:-1]).reshape(
            num_partitions, self.cells
        ) @ self._subsets > 0

        guaranteed_matches = (self.tolerated + 1) * is_nonempty.all(
            axis=1
        ).cumsum() - max_distance
        prefix_length = min(
            int(guaranteed_matches.searchsorted(_compute_target_matches(max_distance)))
            + 1,
            num_partitions,
        )
        subset_ids = np.arange(
            band << 48, (band << 48) + is_nonempty[:prefix_length].size, dtype=np.uint64
        )
        signatures = subset_sums[:prefix_length].ravel() + _mix_hash(subset_ids)
        if guaranteed_matches[prefix_length - 1] < 1:
            return signatures, 1
        return signatures[is_nonempty[:prefix_length].ravel()], int(
            guaranteed_matches[prefix_length - 1]
        )

    def _differences(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    @cached_property
    def _subsets(self) -> np.ndarray:
        """A partition's cell-by-signature indicator matrix, with 1 where the signature includes the cell."""
        omitted_combinations = list(combinations(range(self.cells), self.tolerated))
        return np.array(
            [
                [cell not in omitted for omitted in omitted_combinations]
                for cell in range(self.cells)
            ],
            np.uint64,
        )


def _compute_target_matches(max_distance: int) -> int:
    return 1 + max_distance // _DIFFERENCES_PER_EXTRA_MATCH


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))
