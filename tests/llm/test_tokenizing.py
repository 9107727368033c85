"""Test encoder parity with the reference libraries, SentencePiece offsets, and per-section token counts."""

from __future__ import annotations

import base64
import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from funnelboard.llm import queries, vocabularies, word_memory
from funnelboard.llm.normalization import Normalizer, is_utf8_start_byte
from funnelboard.llm.pieces import PACKED_DTYPE, decode_pieces, encode_pieces
from funnelboard.llm.token_counts import (
    PARAGRAPH_END,
    ALLOCATION_RULES,
    SECTIONS_TYPE,
    _allocate_tokens,
    count_section_tokens,
    concat_fields,
)
from funnelboard.llm.vocabularies import (
    JsonEncoder,
    SentencePieceEncoder,
    RankEncoder,
    Vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    load_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\n\t.,'sA1é▁ ́​¨ﬁ①中\U0001f9ec\x00",
    "the",
    "ing",
    "<|endoftext|>",
    "Ｋeep",
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    | st.text()
    | st.sampled_from(EDGE_CASE_TEXTS[1:-1])
)
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


def content(name: str) -> bytes:
    return Path(tokenizer_path(name)).read_bytes()


@cache
def json_pair(name: str) -> tuple[JsonEncoder, Tokenizer]:
    return JsonEncoder(content(name)), Tokenizer.from_file(tokenizer_path(name))


@cache
def rank_pair() -> tuple[RankEncoder, tiktoken.Encoding]:
    lines = map(bytes.split, content(queries.BYTE_VOCABULARY).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test",
        pat_str=vocabularies.RANK_FILE_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return RankEncoder(content(queries.BYTE_VOCABULARY)), reference


@cache
def piece_variant(
    rules: str, squeeze: bool, byte_fallback: bool
) -> tuple[SentencePieceEncoder, Normalizer]:
    """Build a variant of the published model, optionally with a built-in character map and a user-defined symbol."""
    model = ModelProto.FromString(content(queries.PIECE_VOCABULARY))
    if rules:
        charsmap_path = (
            Path(sentencepiece.__file__).parent / "package_data" / f"{rules}.bin"
        )
        model.normalizer_spec.precompiled_charsmap = charsmap_path.read_bytes()
        model.pieces.add(piece="Ｋeep", type=ModelProto.SentencePiece.USER_DEFINED)
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return SentencePieceEncoder(model.SerializeToString()), Normalizer(model)


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
@HYPOTHESIS_SETTINGS
@given(text=TEXT_STRATEGY)
def test_cached_word_ids_match_full_text_encoding(name: str, text: str) -> None:
    encoder, reference = json_pair(name)
    assert (
        encoder.ids(text).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


@HYPOTHESIS_SETTINGS
@given(text=TEXT_STRATEGY.filter(lambda text: "<|endoftext|>" not in text))
def test_rank_encoder_ids_and_spans_match_tiktoken(text: str) -> None:
    encoder, reference = rank_pair()
    assert encoder.ids(text).tolist() == reference.encode_ordinary(text)
    starts, ends = encoder.spans(text)
    assert (
        starts.tolist()
        == reference.decode_with_offsets(reference.encode_ordinary(text))[1]
    )
    for token, start, end in zip(
        reference.decode_tokens_bytes(reference.encode_ordinary(text)), starts, ends
    ):
        assert token in text[start:end].encode()


def test_full_word_cache_stays_bounded_and_correct(monkeypatch) -> None:
    monkeypatch.setattr(vocabularies, "CACHED_WORDS", 100)
    encoder = JsonEncoder(content(queries.WORD_VOCABULARY))
    reference = json_pair(queries.WORD_VOCABULARY)[1]
    assert (
        encoder.ids(EDGE_CASE_TEXTS[-1]).tolist()
        == reference.encode(EDGE_CASE_TEXTS[-1], add_special_tokens=False).ids
    )
    assert len(encoder._known) <= 100


@pytest.mark.parametrize(("slot_bits", "words_at_once"), [(2, 50), (20, 2048)])
def test_cache_slot_collisions_and_overflow_preserve_ids(
    monkeypatch, slot_bits: int, words_at_once: int
) -> None:
    monkeypatch.setattr(word_memory, "SLOT_BITS", slot_bits)
    monkeypatch.setattr(word_memory, "WORDS_AT_ONCE", words_at_once)
    rank_encoder = RankEncoder(content(queries.BYTE_VOCABULARY))
    piece_encoder = SentencePieceEncoder(content(queries.PIECE_VOCABULARY))
    words = [
        char * length
        for char in ("a", "7", "\x00", "é", "\U0001f9ec", "\xa0", "\n")
        for length in range(40)
    ]
    for text in [
        *words,
        " ".join(words),
        "\n".join(words),
        "  ".join(reversed(words)),
        EDGE_CASE_TEXTS[-1],
    ] * 2:
        assert rank_encoder.ids(text).tolist() == rank_pair()[1].encode_ordinary(text)
        assert piece_encoder.ids(text).tolist() == piece_encoder.processor.encode(text)


@pytest.mark.parametrize(
    "variant", [("", False, True), ("nmt_nfkc", True, True), ("nfkc_cf", False, False)]
)
@HYPOTHESIS_SETTINGS
@given(text=TEXT_STRATEGY)
def test_normalization_and_alignment_match_sentencepiece(
    variant: tuple, text: str
) -> None:
    encoder, normalizer = piece_variant(*variant)
    byte_to_char = is_utf8_start_byte(text.encode() + b".").cumsum() - 1
    normalized, source_offsets = normalizer.normalize(text.encode())
    expected, expected_offsets = encoder.processor.normalize(text, with_offsets=True)
    assert normalized.decode() == expected
    if expected:
        assert (
            byte_to_char[source_offsets[is_utf8_start_byte(normalized + b".")]].tolist()
            == expected_offsets
        )

    ids, boundaries = encoder.aligned(text)
    assert ids.tolist() == encoder.ids(text).tolist() == encoder.processor.encode(text)
    spans = list(
        zip(byte_to_char[boundaries].tolist(), byte_to_char[boundaries[1:]].tolist())
    )
    assert spans == encoder.processor.encode_as_offset_mapping(text)["offsets"]


def test_piece_boundaries_cover_edge_case_texts(spark) -> None:
    model = Vocabulary.read(spark, queries.PIECE_VOCABULARY)
    reference = piece_variant("", False, True)[0].processor
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids boundaries decoded"
    )
    for row in collect_sorted_by_id(decode_pieces(encode_pieces(docs, model), model)):
        text = row.text or ""
        ids, boundaries = (
            np.frombuffer(packed, PACKED_DTYPE).tolist()
            for packed in (row.ids, row.boundaries)
        )
        assert ids == reference.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == reference.decode(ids)
        assert len(boundaries) == len(ids) + 1 and boundaries == sorted(boundaries)
        assert (boundaries[0], boundaries[-1]) == (0, len(text.encode()))
    assert encode_pieces(documents(spark, []), model).collect() == []
    assert (
        decode_pieces(spark.sql("SELECT binary(NULL) AS ids"), model).first().decoded
        == ""
    )


def test_round_trip_digests(spark, sample_dir) -> None:
    reference = piece_variant("", False, True)[0].processor
    encoded = reference.encode(
        load_sample_texts(sample_dir), add_bos=True, add_eos=True
    )
    for row, ids in zip(
        collect_sorted_by_id(queries.piece_round_trips(spark, sample_dir)),
        encoded,
        strict=True,
    ):
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(reference.decode(ids).encode()).hexdigest()
        )


def test_rejects_unsupported_vocabulary_formats(spark) -> None:
    with pytest.raises(ValueError, match="none of"):
        Vocabulary.read(spark, "README.md")
    with pytest.raises(ValueError, match="SentencePiece"):
        encode_pieces(
            documents(spark, []), Vocabulary.read(spark, queries.BYTE_VOCABULARY)
        )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("first", [2, 0, 0]), ("largest", [1, 1, 0]), ("last", [1, 0, 1])],
)
def test_token_spanning_sections_follows_allocation_rule(
    spark, rule: str, expected: list[int]
) -> None:
    """The tokens are "Hello" and " world"; the second overlaps three fields by 1, 3 and 2 characters."""
    row = spark.sql(
        "SELECT 7L AS doc_id, 'Hello ' AS a, 'wor' AS b, string(NULL) AS text, 'ld' AS c"
    )
    docs = concat_fields(row, ["a", "b", "text", "c"], separator="")
    counts = count_section_tokens(
        docs, Vocabulary.read(spark, queries.BYTE_VOCABULARY), rule
    ).collect()
    assert counts.pop(2)[2:] == ("text", 9, 9, 0, 0.0, 0, 2)
    assert [row.n_tokens for row in counts] == expected
    assert [row.token_share for row in counts] == pytest.approx(
        [1 + 1 / 6, 3 / 6, 2 / 6]
    )
    assert [row.n_crossing for row in counts] == [1, 1, 1]


def test_gaps_overlaps_and_null_sections(spark) -> None:
    sections = [("late", 13, 99), None, ("wide", None, 7), ("inside", 3, 7)]
    rows = [(1, "one two three four", sections), (None, "one", None)]
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, sections {SECTIONS_TYPE}"
    )
    counts = count_section_tokens(docs, Vocabulary.read(spark, queries.BYTE_VOCABULARY))
    assert [row[:6] for row in collect_sorted_by_id(counts)] == [
        (1, 2, "wide", 0, 7, 2),
        (1, 3, "inside", 7, 7, 0),
        (1, 0, "late", 13, 18, 1),
        (1, None, None, None, None, 1),
        (None, None, None, None, None, 1),
    ]


@pytest.mark.parametrize(
    "name", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY, queries.PIECE_VOCABULARY]
)
def test_section_counts_sum_to_document_total(spark, name: str) -> None:
    vocabulary = Vocabulary.read(spark, name)
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "sections counted start"
    )
    counts = count_section_tokens(docs, vocabulary, ending=PARAGRAPH_END)
    totals = counts.groupBy("doc_id", "doc_tokens").sum("n_tokens", "token_share")
    for row, text in zip(collect_sorted_by_id(totals), EDGE_CASE_TEXTS, strict=True):
        assert row[1:] == pytest.approx([len(vocabulary.encoder().ids(text or ""))] * 3)
    assert (
        count_section_tokens(docs.limit(0), vocabulary, ending=PARAGRAPH_END).collect()
        == []
    )


def test_paragraph_counts_match_per_token_reference(spark, sample_dir) -> None:
    actual = (
        queries.paragraph_token_counts(spark, sample_dir)
        .filter("doc_id < 40")
        .collect()
    )
    reference = json_pair("byte_bpe_50k.json")[1]
    for doc_id, text in enumerate(load_sample_texts(sample_dir)[:40]):
        paragraphs = sorted(row for row in actual if row.doc_id == doc_id)
        assert "".join(text[row.start : row.end] for row in paragraphs) == text
        expected = [0] * len(paragraphs)
        for start, end in reference.encode(text, add_special_tokens=False).offsets:
            expected[
                np.argmax(
                    [min(end, row.end) - max(start, row.start) for row in paragraphs]
                )
            ] += 1
        assert [row.n_tokens for row in paragraphs] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    steps=st.lists(st.tuples(st.integers(0, 4), st.integers(1, 6)), max_size=12),
    cuts=st.lists(st.tuples(st.integers(0, 30), st.booleans()), max_size=10),
    rule=st.sampled_from(ALLOCATION_RULES),
)
def test_token_allocation_matches_brute_force(
    steps: list, cuts: list, rule: str
) -> None:
    gaps, widths = np.array(steps, np.int64).reshape(-1, 2).T
    starts, cuts = gaps.cumsum(), sorted(cuts)
    ends = np.maximum.accumulate(starts + widths)
    spans = [
        (low, high)
        for (low, is_section), (high, _) in zip(cuts, cuts[1:])
        if is_section
    ]

    expected = np.zeros((len(spans), 3))
    for start, end in zip(starts, ends):
        overlaps = np.array(
            [max(min(end, high) - max(start, low), 0) for low, high in spans]
        )
        if len(span_indices := np.flatnonzero(overlaps)):
            expected[
                {
                    "first": span_indices[0],
                    "last": span_indices[-1],
                    "largest": overlaps.argmax(),
                }[rule],
                0,
            ] += 1
            expected[:, 1] += overlaps / overlaps.sum()
            expected[span_indices, 2] += overlaps[span_indices] < end - start
    assert np.allclose(
        np.reshape(_allocate_tokens(starts, ends, spans, rule), (-1, 3)), expected
    )
