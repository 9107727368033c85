"""Test that covering tables find every near-duplicate pair while comparing few unrelated pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from funnelboard.llm import rings, simhash
from funnelboard.llm.covering import build_covering_masks, count_covering_masks
from funnelboard.llm.simhash import HammingSearch
from tests.llm.corpora import collect_sorted_by_id
from tests.llm.test_rings import make_fingerprint_classes, flip_random_bits


@pytest.mark.parametrize(
    ("radius", "parts"), [(0, 1), (5, 1), (16, 2), (16, 3), (16, 17)]
)
def test_at_least_one_mask_excludes_all_differing_bits(radius: int, parts: int) -> None:
    rng = random.Random(4)
    masks = build_covering_masks(radius, parts)
    assert len(masks) == count_covering_masks(radius, parts)
    for _ in range(5000):
        diff_bits = flip_random_bits(rng, 0, radius)
        assert not all(mask & diff_bits for mask in masks)


@pytest.mark.parametrize("distinct", [100_000, 1_000_000, 3_000_000])
def test_large_corpus_uses_few_tables_with_few_collisions(distinct: int) -> None:
    masks = HammingSearch().cheapest_for(distinct)._masks()
    assert len(masks) < 160
    assert sum(distinct / 2 ** mask.bit_count() for mask in masks) < 2 * len(masks)


def test_covering_tables_find_each_near_pair_once(spark, monkeypatch) -> None:
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 8)
    monkeypatch.setattr(rings, "HUB_SAMPLE", 0)
    rng = random.Random(6)
    search = HammingSearch(parts=3)
    fingerprints = [0, 2**128 - 1, *(rng.getrandbits(128) for _ in range(150))]
    fingerprints += [
        flip_random_bits(rng, value, bits)
        for value in fingerprints
        for bits in (16, 17)
    ]
    fingerprints += [flip_random_bits(rng, fingerprints[2], i % 10) for i in range(40)]
    rows = [(doc_id, f"{value:032x}") for doc_id, value in enumerate(fingerprints)]
    fingerprints_df = (
        spark.createDataFrame(rows, "doc_id long, fingerprint string")
        .coalesce(1)
        .cache()
    )

    neighbour_ids = [
        [
            other_id
            for other_id, other in enumerate(fingerprints)
            if (value ^ other).bit_count() <= 16
        ]
        for value in fingerprints
    ]
    actual = [
        (row.n_near, row.first_near_id)
        for row in collect_sorted_by_id(search.annotate(fingerprints_df))
    ]
    assert actual == [(len(ids) - 1, ids[0]) for ids in neighbour_ids]

    distances = (
        (left, right, (left ^ right).bit_count())
        for left, right in combinations(sorted(set(fingerprints)), 2)
    )
    expected = [
        (f"{left:032x}", f"{right:032x}", distance)
        for left, right, distance in distances
        if distance <= 16
    ]
    assert sorted(map(tuple, search.pairs(fingerprints_df).collect())) == expected


def test_elects_hub_for_small_cluster_in_large_corpus(spark, monkeypatch) -> None:
    monkeypatch.setattr(rings, "HUB_SAMPLE", 32)
    monkeypatch.setattr(rings, "SAMPLED_FINGERPRINTS", 400)
    rng = random.Random(9)
    centre = rng.getrandbits(128)
    fingerprints = {flip_random_bits(rng, centre, 4) for _ in range(150)} | {
        rng.getrandbits(128) for _ in range(6000)
    }
    assert rings.elect_hubs(
        make_fingerprint_classes(spark, fingerprints), radius=16, min_size=50
    ) == [centre]
