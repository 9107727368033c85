"""Covering LSH masks for Hamming search, giving long keys and few hash tables with no false negatives.

Uses Pagh's construction ("Locality-sensitive hashing without false negatives", 2016). The bits are split into parts
whose ranks sum to ``radius + 1``, so a pair within the radius differs in fewer bits than the rank in at least one
part. Each part has ``rank`` base masks, and one hash table for the XOR of each non-empty subset of them. Excluding a
bit is one linear constraint on that subset, so at least one table excludes every bit in which the pair differs.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from funnelboard.llm.bit_vectors import VECTOR_BITS

# Any base masks give exact results. Of this many seeded draws, keep the one with the lowest random collision rate.
_NUM_RANDOM_DRAWS = 64


def count_covering_masks(radius: int, num_parts: int) -> int:
    """Return the number of masks that ``build_covering_masks`` produces."""
    return sum(2**rank - 1 for rank in _ranks(radius, num_parts))


def build_covering_masks(radius: int, num_parts: int) -> list[int]:
    """Build masks such that any ``radius`` bits are excluded by at least one. Each selects about half of a part."""
    rng, masks = random.Random(0), []
    for part, rank in enumerate(_ranks(radius, num_parts)):
        bits = range(
            VECTOR_BITS * part // num_parts, VECTOR_BITS * (part + 1) // num_parts
        )
        candidates = (
            _build_part_masks(bits, rank, rng) for _ in range(_NUM_RANDOM_DRAWS)
        )
        masks += min(
            candidates,
            key=lambda candidate: sum(0.5 ** mask.bit_count() for mask in candidate),
        )
    return masks


def group_by_common_bits(
    masks: Sequence[int], min_common_bits: int
) -> list[tuple[int, list[int]]]:
    """Greedily group masks sharing at least ``min_common_bits`` bits; return (common mask, mask indices) per group."""
    remaining, groups = dict(enumerate(masks)), []
    while remaining:
        index, common_mask = remaining.popitem()
        indices = [index]
        while remaining:
            num_common_bits, index = max(
                ((mask & common_mask).bit_count(), i) for i, mask in remaining.items()
            )
            if num_common_bits < min_common_bits:
                break
            common_mask &= remaining.pop(index)
            indices.append(index)
        groups.append((common_mask, indices))
    return groups


def _ranks(radius: int, num_parts: int) -> list[int]:
    return [(radius + 1 + part) // num_parts for part in range(num_parts)]


def _build_part_masks(bits: range, rank: int, rng: random.Random) -> list[int]:
    labels, masks = rng.sample(range(1, 2**rank), min(len(bits), 2**rank - 1)), [0]
    for base_index in range(rank):
        base_mask = sum(
            1 << bit for bit in bits if labels[bit % len(labels)] >> base_index & 1
        )
        masks += [mask ^ base_mask for mask in masks]
    return masks[1:]
