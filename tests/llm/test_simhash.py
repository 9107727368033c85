"""Test SimHash fingerprints against a bitwise majority vote, and block tables against a pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from funnelboard.llm import queries, rings, simhash
from funnelboard.llm.simhash import HammingSearch, fingerprints, hamming_similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint string"


def plain_fingerprint(text: str | None) -> str:
    # Spark hashes a row's values in order, seeding each with the previous hash. The initial seed is 42.
    seeds = [xxh64_intdigest(half.to_bytes(4, "little"), 42) for half in range(2)]
    votes = [0] * 128
    for term, count in Counter(
        re.findall(r"\S+", (text or "").lower(), re.ASCII)
    ).items():
        term_hash = xxh64_intdigest(term.encode(), seeds[0]) << 64 | xxh64_intdigest(
            term.encode(), seeds[1]
        )
        weight = len(term) * count.bit_length()
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return f"{sum(1 << bit for bit, vote in enumerate(votes) if vote > 0):032x}"


def reference_near_duplicate_pairs(texts: list[str]) -> list[tuple[int, int]]:
    """Return index pairs of distinct texts whose five-word shingles have a Jaccard similarity of at least 0.8."""
    shingles, inverted_index = {}, defaultdict(list)
    for text, index in {text: index for index, text in enumerate(texts)}.items():
        words = text.lower().split()
        shingles[index] = set(map(hash, zip(*(words[start:] for start in range(5)))))
        # Prefix filtering: any matching pair shares a shingle within the first fifth of each sorted set.
        for shingle in sorted(shingles[index])[: len(shingles[index]) // 5 + 1]:
            inverted_index[shingle].append(index)
    candidates = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    return [
        (a, b)
        for a, b in candidates
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]


def test_fingerprints_match_weighted_majority_vote(spark) -> None:
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "a b c", "a b c", "no id"], ids),
        "term weight _words",
    )
    fingerprints_df = fingerprints(docs.repartition(3))
    assert [row.fingerprint for row in collect_sorted_by_id(fingerprints_df)] == list(
        map(plain_fingerprint, [*EDGE_CASE_TEXTS, "a b c", "no id"])
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_similarity_decreases_as_more_words_change(spark) -> None:
    texts = [
        random_text(1, n_unchanged) + " " + random_text(2, 1000 - n_unchanged)
        for n_unchanged in (1000, 990, 500, 0)
    ]
    original = lit(plain_fingerprint(texts[0]))
    scored = fingerprints(documents(spark, texts)).select(
        "doc_id", hamming_similarity(col("fingerprint"), original)
    )
    identical, near_duplicate, half_changed, unrelated = (
        row[1] for row in collect_sorted_by_id(scored)
    )
    assert 1 == identical > near_duplicate > 0.9 > half_changed > unrelated


@pytest.mark.parametrize("hub_sample", [0, rings.HUB_SAMPLE])
@pytest.mark.parametrize("search", [HammingSearch(), HammingSearch(radius=2, blocks=3)])
def test_block_tables_find_exactly_the_fingerprints_within_radius(
    spark, monkeypatch, search, hub_sample: int
) -> None:
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 8)
    monkeypatch.setattr(rings, "HUB_SAMPLE", hub_sample)
    rng = random.Random(3)
    centres = [0, 2**128 - 1, rng.getrandbits(128)]
    values = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(128), n % 7))
        for n in range(240)
    ]
    rows = [
        *((doc_id, f"{value:032x}") for doc_id, value in enumerate(values)),
        (999, None),
    ]
    fingerprints_df = with_conflicting_columns(
        spark.createDataFrame(rows, FINGERPRINT_SCHEMA).coalesce(1), "n_near copies key"
    ).cache()

    distances = (
        (left, right, (left ^ right).bit_count())
        for left, right in combinations(sorted(set(values)), 2)
    )
    expected = [
        (f"{left:032x}", f"{right:032x}", distance)
        for left, right, distance in distances
        if distance <= search.radius
    ]
    assert sorted(map(tuple, search.pairs(fingerprints_df).collect())) == expected

    neighbours = [
        [
            doc_id
            for doc_id, other in enumerate(values)
            if (value ^ other).bit_count() <= search.radius
        ]
        for value in values
    ]
    actual = [
        (row.n_near, row.first_near_id)
        for row in collect_sorted_by_id(search.annotate(fingerprints_df))
    ]
    assert actual == [*((len(ids) - 1, ids[0]) for ids in neighbours), (0, None)]


def test_finds_pair_at_radius_regardless_of_which_blocks_match(spark) -> None:
    search = HammingSearch().sized_for(1000)
    rng = random.Random(5)
    block_starts = [128 * block // search.blocks for block in range(search.blocks)]
    values, expected = [], []
    for distance in (search.radius, search.radius + 1):
        for flipped_bits in combinations(block_starts, search.radius):
            value = rng.getrandbits(128)
            values += [
                value,
                value
                ^ sum(
                    1 << bit for bit in [*flipped_bits, flipped_bits[0] + 1][:distance]
                ),
            ]
            expected += [int(distance <= search.radius)] * 2
    fingerprints_df = spark.createDataFrame(
        [(doc_id, f"{value:032x}") for doc_id, value in enumerate(values)],
        FINGERPRINT_SCHEMA,
    )
    assert [
        row.n_near for row in collect_sorted_by_id(search.annotate(fingerprints_df))
    ] == expected


def test_fraction_of_pairs_compared_decreases_with_corpus_size(
    spark, monkeypatch
) -> None:
    assert [
        HammingSearch().sized_for(10**power).blocks for power in (0, 6, 7, 9, 11)
    ] == [18, 18, 19, 20, 21]
    # Lower the entry cost so that the tables grow at corpus sizes small enough to test.
    monkeypatch.setattr(simhash, "ENTRY_COST", 0.004)
    rng, fractions = random.Random(8), []
    for size in (300, 900):
        values = [rng.getrandbits(128) for _ in range(size - 3)]
        values += [
            value ^ sum(1 << bit for bit in rng.sample(range(128), 16))
            for value in values[:3]
        ]
        fingerprints_df = spark.createDataFrame(
            [(doc_id, f"{value:032x}") for doc_id, value in enumerate(values)],
            FINGERPRINT_SCHEMA,
        )
        expected = [
            sum((value ^ other).bit_count() <= 16 for other in values) - 1
            for value in values
        ]
        assert [
            row.n_near
            for row in collect_sorted_by_id(HammingSearch().annotate(fingerprints_df))
        ] == expected

        search = HammingSearch().sized_for(size)
        comparisons = search._tiles(search._classes(fingerprints_df)).selectExpr(
            "sum(size(members) * (size(others) - 1))"
        )
        fractions.append(comparisons.first()[0] / size / (size - 1))
    assert fractions[1] < fractions[0] / 5


def test_default_radius_recalls_90_percent_of_near_duplicates(spark, large_dir) -> None:
    near_duplicates = reference_near_duplicate_pairs(load_sample_texts(large_dir))
    fingerprints_df = queries.document_fingerprints(spark, large_dir)
    rows = collect_sorted_by_id(fingerprints_df)
    pairs = HammingSearch().pairs(fingerprints_df).collect()
    neighbours = {row.fingerprint: {row.fingerprint} for row in rows}
    for left, right, _ in pairs:
        neighbours[left].add(right)
        neighbours[right].add(left)
    assert (
        sum(
            rows[a].fingerprint in neighbours[rows[b].fingerprint]
            for a, b in near_duplicates
        )
        / len(near_duplicates)
        >= 0.9
    )
    doc_counts = Counter(row.fingerprint for row in rows)
    assert [row.n_near for row in rows] == [
        sum(map(doc_counts.get, neighbours[row.fingerprint])) - 1 for row in rows
    ]


def test_empty_input_produces_no_rows(spark) -> None:
    assert HammingSearch().annotate(fingerprints(documents(spark, []))).collect() == []
