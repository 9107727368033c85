"""Test the search within near-duplicate clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from funnelboard.llm import rings, simhash
from funnelboard.llm.simhash import HammingSearch
from tests.llm.corpora import collect_sorted_by_id


def flip_random_bits(rng: random.Random, value: int, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(128), n_bits))


def make_fingerprint_classes(spark, values: set[int]):
    rows = [(f"{value:032x}", 1, doc_id) for doc_id, value in enumerate(values)]
    return (
        spark.createDataFrame(rows, "fingerprint string, copies long, first_id long")
        .coalesce(1)
        .cache()
    )


@pytest.mark.parametrize("radius", [5, 16])
def test_overlapping_hubs_do_not_drop_or_duplicate_pairs(
    spark, monkeypatch, radius: int
) -> None:
    # The values follow a path past three hubs and out of their range, so pairs straddle every boundary.
    rng = random.Random(radius)
    values = [
        flip_random_bits(rng, (1 << step) - 1, rng.randrange(4))
        for step in range(128)
        for _ in range(2)
    ]
    values += values[::7]
    hubs = [(1 << step) - 1 for step in (radius, 3 * radius, 2 * radius)]
    monkeypatch.setattr(simhash, "elect_hubs", lambda *_: hubs)
    monkeypatch.setattr(rings, "RING_SHARD", 3)
    rows = [(doc_id, f"{value:032x}") for doc_id, value in enumerate(values)]
    fingerprints_df = (
        spark.createDataFrame(rows, "doc_id long, fingerprint string")
        .coalesce(1)
        .cache()
    )

    neighbours = [
        [
            doc_id
            for doc_id, other in enumerate(values)
            if (value ^ other).bit_count() <= radius
        ]
        for value in values
    ]
    actual = [
        (row.n_near, row.first_near_id)
        for row in collect_sorted_by_id(HammingSearch(radius).annotate(fingerprints_df))
    ]
    assert actual == [(len(ids) - 1, ids[0]) for ids in neighbours]

    distances = (
        (left, right, (left ^ right).bit_count())
        for left, right in combinations(sorted(set(values)), 2)
    )
    expected = [
        (f"{left:032x}", f"{right:032x}", distance)
        for left, right, distance in distances
        if distance <= radius
    ]
    assert (
        sorted(map(tuple, HammingSearch(radius).pairs(fingerprints_df).collect()))
        == expected
    )


def test_tight_clusters_are_counted_without_pairwise_comparison(spark) -> None:
    rng = random.Random(1)
    centres = [rng.getrandbits(128) for _ in range(2)]
    clusters = [
        {flip_random_bits(rng, centre, rng.randrange(9)) for _ in range(1500)}
        for centre in centres
    ]
    outliers = {rng.getrandbits(128) for _ in range(1000)}
    classes = make_fingerprint_classes(spark, outliers.union(*clusters))

    hubs = rings.elect_hubs(classes, radius=16, min_size=128)
    assert sorted(hubs) == sorted(centres)
    ring_index = rings.PivotRingIndex(classes, hubs, radius=16)
    assert ring_index.outside.count() == len(outliers)
    assert ring_index.neighbours(with_certain=False).isEmpty()
    neighbour_counts = sorted(
        row.copies for row in ring_index.certain_totals().collect()
    )
    assert neighbour_counts == sorted(
        len(cluster) - 1 for cluster in clusters for _ in cluster
    )


def test_unrelated_fingerprints_produce_no_hubs(spark) -> None:
    rng = random.Random(2)
    assert (
        rings.elect_hubs(
            make_fingerprint_classes(
                spark, {rng.getrandbits(128) for _ in range(2000)}
            ),
            16,
            min_size=8,
        )
        == []
    )
