"""Test PartEnum's recall guarantee, and the Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelboard.llm import duckdb_sql, families, jaccard, queries
from funnelboard.llm.jaccard import JaccardJoin
from funnelboard.llm.partenum import PartEnum
from funnelboard.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)


def make_shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_edges(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    pairs = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(range(len(sets)), 2)
    )
    return [
        (left, right)
        for left, right, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(sets[left]) + len(sets[right]) - overlap)
    ]


def brute_force_components(sets: list[set], threshold_pct: int) -> list[int]:
    labels = list(range(len(sets)))
    for left, right in brute_force_edges(sets, threshold_pct):
        low, high = sorted((labels[left], labels[right]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_edge_case_texts() -> list[str | None]:
    """Generate near-duplicates, a sliding-window chain, long shared prefixes, exact duplicates and very short texts."""
    rng = random.Random(5)
    original = words(10, 120)
    chain_words = words(11, 400)
    near_duplicates = []
    for _ in range(200):
        edited = list(original)
        for _ in range(rng.randint(0, 5)):
            edited[rng.randrange(0, 120, 6)] = rng.choice(["left", "right"])
        near_duplicates.append(" ".join(edited[: rng.choice([120, 120, 110, 90])]))
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    shared_prefix_texts = [
        f"{random_text(12, 80)} {random_text(100 + seed // 2, 3 + seed % 30)}"
        for seed in range(100)
    ]
    short_texts = [
        " ".join(rng.choices("abC", k=rng.randint(1, 25))) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        EDGE_CASE_TEXTS[-1] + " end",
        *near_duplicates,
        *chain,
        *shared_prefix_texts,
        *short_texts,
        *[random_text(13, 30)] * 150,
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=1500, deadline=None, database=None)
@given(
    scheme=st.builds(
        PartEnum,
        st.sampled_from([50, 80, 90, 97]),
        st.integers(3, 4),
        st.integers(0, 2),
    ),
    common=st.integers(1, 40) | st.integers(1, 3000),
    lopsided=st.floats(0, 1),
    seed=st.integers(0, 2**32),
    crammed=st.booleans(),
)
def test_sets_at_threshold_share_required_signatures(
    scheme, common, lopsided, seed, crammed
) -> None:
    n_differences = common * (100 - scheme.percent) // scheme.percent
    elements = np.random.default_rng(seed).integers(
        2**64, size=common + n_differences, dtype=np.uint64
    )
    if crammed:
        elements[:common] >>= np.uint64(4)
    left_size = common + round(lopsided * n_differences)
    left = np.sort(elements[:left_size])
    right = np.sort(np.concatenate([elements[:common], elements[left_size:]]))
    (left_signatures, left_min_matches), (right_signatures, right_min_matches) = (
        scheme.signatures(left),
        scheme.signatures(right),
    )
    assert (
        not n_differences
        or len(np.intersect1d(left_signatures, right_signatures))
        >= max(left_min_matches, right_min_matches)
        >= 1
    )


def test_unrelated_sets_share_no_signature() -> None:
    sets = np.sort(
        np.random.default_rng(0).integers(2**64, size=(300, 200), dtype=np.uint64)
    )
    signatures = np.concatenate(
        [PartEnum(80).signatures(elements)[0] for elements in sets]
    )
    assert len(np.unique(signatures)) == len(signatures)


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(jaccard, "SCOUT_EVERY", 8)


def test_link_counts_match_brute_force(spark, small_blocks) -> None:
    texts = make_edge_case_texts()
    sets = [make_shingles(text, 5) for text in texts]
    degrees = Counter(node for edge in brute_force_edges(sets, 80) for node in edge)
    actual = collect_sorted_by_id(
        JaccardJoin(5, 80).link_counts(documents(spark, texts))
    )
    assert [row.n_links for row in actual] == [
        degrees[doc_id] for doc_id in range(len(texts))
    ]
    assert [row.component_id for row in actual] == brute_force_components(sets, 80)


def test_components_match_brute_force_without_broadcasting_ids(
    spark, monkeypatch, small_blocks
) -> None:
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    join = JaccardJoin(3, 90)
    texts = make_edge_case_texts()
    sets = [make_shingles(text, join.width) for text in texts]
    groups = join.groups(
        with_conflicting_columns(documents(spark, texts), "hood size digest twin_id")
    )

    expected = list(
        zip(
            range(len(sets)), map(len, sets), brute_force_components(sets, join.percent)
        )
    )
    assert [row[:3] for row in collect_sorted_by_id(groups.members)] == expected
    edges = groups.links.collect()
    assert len(edges) < 10 * len(texts)
    for left, right, similarity in edges:
        assert (
            similarity
            == len(sets[left] & sets[right]) / len(sets[left] | sets[right])
            >= join.percent / 100
        )


def make_template_variant(changed_slots: range | list[int]) -> list[str]:
    """Return a 300-word template with word ``6 * slot`` replaced for each slot in ``changed_slots``."""
    return [
        f"other{i}" if i / 6 in changed_slots else word
        for i, word in enumerate(words(30, 300))
    ]


def make_near_duplicate_clusters(cluster_size: int) -> list[str]:
    """Generate three near-duplicate clusters with an inter-cluster similarity of about 0.85 on three-word shingles."""
    rng, texts = random.Random(cluster_size), []
    for i in range(3 * cluster_size):
        edited = make_template_variant(range(1 + 4 * (i % 3), 5 + 4 * (i % 3)))
        edited[rng.randrange(300)] = f"own{i}"
        texts.append(" ".join(edited))
    return texts


def test_similar_clusters_scale_linearly_and_merge_through_bridge(
    spark, monkeypatch, small_blocks
) -> None:
    original_verify = JaccardJoin._verify_tiles
    tile_counts = Counter()

    def count_and_verify(join: JaccardJoin, tiles_df):
        tile_counts[cluster_size] += tiles_df.count()
        return original_verify(join, tiles_df)

    monkeypatch.setattr(JaccardJoin, "_verify_tiles", count_and_verify)
    # Each bridge document links to exactly one cluster and to the other bridge document.
    bridge_texts = [
        " ".join(make_template_variant(changed_slots))
        for changed_slots in ([1, 2, 3, 5], [1, 5, 6, 7])
    ]
    for cluster_size in (150, 300):
        texts = make_near_duplicate_clusters(cluster_size) + bridge_texts
        components = [
            row.component_id
            for row in collect_sorted_by_id(
                JaccardJoin(3, 90).groups(documents(spark, texts)).members
            )
        ]
        assert components == brute_force_components(
            [make_shingles(text, 3) for text in texts], 90
        )
        assert len(set(components)) == 2
    assert tile_counts[300] < 2.3 * tile_counts[150]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_pairs_are_colocated_in_either_members_primary_cell(
    percent: int,
) -> None:
    rng = np.random.default_rng(percent)
    for _ in range(200):
        incidence = rng.random((30, 60)) < rng.choice(
            [0.02, 0.3, 0.95], 60, p=[0.4, 0.05, 0.55]
        )
        overlaps = incidence.astype(int) @ incidence.T
        unique_counts = (incidence & (incidence.sum(axis=0) == 1)).sum(axis=1)
        assignments = list(
            families.assign_members_to_cells(
                overlaps, percent, 4, unique_counts, rng.random((30, 4)) < 0.2
            )
        )
        primary_cells = {
            member: (hub, radius)
            for member, hub, _, min_radius, radius in assignments
            if min_radius is None
        }
        min_radii = {
            (member, hub): -np.inf if min_radius is None else min_radius
            for member, hub, _, min_radius, _ in assignments
        }
        for pair in (
            np.argwhere(families.build_adjacency_matrix(overlaps, percent)[4:, 4:]) + 4
        ):
            probes = (
                (source, *primary_cells[target])
                for source, target in (pair, pair[::-1])
            )
            assert any(
                min_radii.get((source, hub), np.inf) <= radius
                for source, hub, radius in probes
            )


def test_deduplicate_uses_inclusive_threshold_and_handles_edge_case_ids(spark) -> None:
    base_words = words(20, 12)
    other_text = random_text(21, 30)
    rows = [
        (5, " ".join(base_words)),
        (-3, " ".join(base_words[:-1]).upper()),
        (9, " ".join(base_words[2:])),
        (7, "a lesser text"),
        (7, other_text),
        (7, other_text),
        (8, other_text),
        (None, other_text),
        (1, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "row count",
    )
    deduplicated = collect_sorted_by_id(JaccardJoin(3, 90).deduplicate(docs_df))
    assert [row[:2] for row in deduplicated] == [
        rows[1],
        (1, None),
        (2, None),
        (7, other_text),
        rows[2],
        (None, other_text),
    ]
    assert {row.row for row in deduplicated} == {"clash"}


def test_empty_input_returns_no_groups(spark) -> None:
    assert JaccardJoin().groups(documents(spark, [])).members.collect() == []


def test_sample_documents_match_sql(spark, sample_dir) -> None:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    assert_matches_sql(
        queries.similar_documents(spark, sample_dir),
        duckdb_sql.SIMILAR_DOCUMENTS,
        documents=table,
    )
