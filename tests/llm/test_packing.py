"""Test the sequence packing plan and the assignment of document pieces to sequences."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelboard.llm import queries
from funnelboard.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from funnelboard.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_repeat_counts,
    enumerate_exact_patterns,
    plan_sequences,
)
from funnelboard.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)


def count_sequences(layouts) -> int:
    return sum(layout.count for layout in layouts)


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_enumerates_all_exact_fit_patterns_of_up_to_three_pieces() -> None:
    histogram = np.bincount([1, 2, 4, 5, 6, 7, 11, 12])
    lengths = [12, 11, 7, 6, 5, 4, 2, 1, 0]
    expected = [
        pattern
        for pattern in combinations_with_replacement(lengths, 3)
        if sum(pattern) == 12
    ]
    assert sorted(map(tuple, enumerate_exact_patterns(histogram).T.tolist())) == sorted(
        expected
    )


def test_patterns_use_all_lengths_unless_limited() -> None:
    histogram = np.bincount(range(1, 2501))
    assert len(np.unique(enumerate_exact_patterns(histogram))) == 2501
    assert len(np.unique(enumerate_exact_patterns(histogram, 1500))) == 1501


def test_least_squares_finds_packing_missed_by_best_fit() -> None:
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert fit_repeat_counts(
        enumerate_exact_patterns(histogram), histogram
    ) == pytest.approx([600])
    assert (
        count_sequences(plan_sequences(histogram)),
        count_sequences(pack_best_fit_decreasing(histogram)),
    ) == (600, 700)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(0, 30) | st.integers(0, 10**11), min_size=1, max_size=40))
def test_plan_assigns_each_piece_exactly_once(counts: list[int]) -> None:
    histogram = np.array([0, *counts])
    assigned_counts = [0] * (len(counts) + 1)
    for runs, count in plan_sequences(histogram):
        assert count > 0 and 0 < sum(
            length * n_pieces for length, n_pieces in runs
        ) <= len(counts)
        for length, n_pieces in runs:
            assigned_counts[length] += n_pieces * count
    assert assigned_counts == histogram.tolist()


def test_sample_documents_are_chunked_and_packed_efficiently(spark, sample_dir) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))
    expected = []
    for doc_id, encoding in enumerate(
        tokenizer.encode_batch(load_sample_texts(sample_dir), add_special_tokens=False)
    ):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    pieces = queries.packed_documents(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    assert (
        validate_and_count_sequences(pieces, 2048)
        <= 1.005 * sum(piece.length for piece in pieces) / 2048 + 1
    )


def test_edge_case_rows_round_trip_through_sequences(spark) -> None:
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "piece length ids"
    )
    pieces_df = chunk_documents(
        docs_df, Vocabulary.read(spark, queries.WORD_VOCABULARY), end_id=0, capacity=64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset rank slice row each"), capacity=64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    assert validate_and_count_sequences(pieces, 64) == len(sequences)
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        doc_ids
    )
    assert [bytes(piece.ids) for piece in pieces if piece.doc_id in (0, 1, 2)] == [
        bytes(4)
    ] * 3
    for piece in pieces:
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
        assert piece.rank == "clash"


def test_packing_is_independent_of_partitioning(spark) -> None:
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 7, id % 20 + 1) AS length"
    )
    assert sorted(pack_pieces(pieces_df, 20).collect()) == sorted(
        pack_pieces(pieces_df.repartition(5), 20).collect()
    )


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark) -> None:
    pieces_df = spark.range(2).selectExpr(
        "id AS doc_id", "0 AS piece", "id + 20 AS length"
    )
    assert pack_pieces(pieces_df.limit(0), 20).collect() == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, 20)
