"""Partition a group of similar texts into cells, one per near-duplicate cluster, without missing a matching pair.

Two shingle sets match if and only if ``(100 + threshold_pct) * distance <= (100 - threshold_pct) * (size_a + size_b)``,
where ``distance`` is the size of their symmetric difference. This is a metric, so by the triangle inequality, the
distance from an outside text to a cell member is at least its distance to the cell's hub (pivot) minus the member's
distance to the hub. Shingles unique to the member raise this lower bound instead of lowering it. Rearranged with each
text's terms on one side, a match requires ``need <= reach``, where ``need`` is the outside text's side relative to
the hub and ``reach`` is the member's side.

The bound holds in both directions, so only the text with the larger reach has to be replicated to the other's cell.
A text is therefore replicated only to cells where its need is at most its own reach, which is rare across clusters.

These functions take one tile's matrix of pairwise intersection sizes, with the set sizes on the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# SETTLED members are connected to the cell's hub. Others are STRAY in their primary cell and VISITOR as replicas.
# Within a cell, STRAY members are compared with all members, and VISITOR members with SETTLED ones.
MEMBER_ROLES = STRAY, VISITOR, SETTLED = range(3)


def build_adjacency_matrix(overlaps: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``threshold_pct`` percent."""
    return 100 * overlaps >= threshold_pct * (
        overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
    )


def elect_hubs(overlaps: np.ndarray, threshold_pct: int) -> Iterator[int]:
    """Greedily select hubs by highest degree, breaking ties by lowest total distance to their neighbours.

    Each hub and its neighbours are removed before the next is selected, until no two remaining members are adjacent.
    """
    adjacency = build_adjacency_matrix(overlaps, threshold_pct)
    distances = _compute_hamming_distances(overlaps)
    while (degrees := adjacency.sum(axis=1)).max() > 1:
        hub = int(np.lexsort(((distances * adjacency).sum(axis=1), -degrees))[0])
        yield hub
        remaining = ~adjacency[hub]
        adjacency = adjacency & remaining & remaining[:, None]


def assign_members_to_cells(
    overlaps: np.ndarray,
    threshold_pct: int,
    num_hubs: int,
    unique_counts: np.ndarray,
    connected: np.ndarray,
) -> Iterator[tuple[int, int, int, int | None, int | None]]:
    """Yield (member, hub, role, need, reach) for each member's primary cell (reach only) and replicas (need only).

    The first ``num_hubs`` rows are the hubs. ``unique_counts`` is the number of shingles per row that occur in no
    other text in the group. ``connected[row, hub]`` is true if the two are known to be in the same connected component.
    """
    sizes = overlaps.diagonal()
    distances = _compute_hamming_distances(overlaps)[:, :num_hubs]
    for member in range(num_hubs, len(overlaps)):
        primary_hub = int(np.lexsort((distances[member], ~connected[member]))[0])
        reach = int(
            (100 + threshold_pct)
            * (distances[member, primary_hub] - 2 * unique_counts[member])
            + (100 - threshold_pct) * sizes[member]
        )
        yield member, primary_hub, (
            SETTLED if connected[member, primary_hub] else STRAY
        ), None, reach
        needs = (100 + threshold_pct) * distances[member] - (
            100 - threshold_pct
        ) * sizes[member]
        for hub in np.flatnonzero(needs <= reach).tolist():
            if hub != primary_hub:
                yield member, hub, SETTLED if connected[member, hub] else VISITOR, int(
                    needs[hub]
                ), None


def _compute_hamming_distances(overlaps: np.ndarray) -> np.ndarray:
    return overlaps.diagonal()[:, None] + overlaps.diagonal() - 2 * overlaps
