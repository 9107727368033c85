"""Test BPE encoding and decoding against the tokenizers library, and merge trees against a naive scan."""

from __future__ import annotations

import json
import random
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from funnelboard.llm import bpe, merge_trees
from funnelboard.llm.merge_trees import MergeTable
from funnelboard.llm.queries import byte_pair_round_trips
from funnelboard.llm.vocabularies import Vocabulary
from funnelboard.llm.word_splitting import UnsupportedTokenizerError
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    load_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.llm.dialogues import sha256

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def load_tokenizer_config(name: str) -> dict:
    return json.loads(Path(tokenizer_path(name)).read_text())


def apply_merges_naively(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], merges[rank][2], *word[position + 2 :]]
    return word


@pytest.mark.parametrize("min_words", [1, 10**9], ids=["in step", "one by one"])
def test_merge_trees_pick_leftmost_lowest_rank_pair(
    monkeypatch, min_words: int
) -> None:
    monkeypatch.setattr(merge_trees, "MIN_WORDS_IN_STEP", min_words)
    rng = random.Random(0)
    for size in range(0, 40, 4):
        pairs = list(
            {
                (rng.randrange(2 + i // 3), rng.randrange(2 + i // 3))
                for i in range(size)
            }
        )
        # Shuffle so that a merge can produce a pair with a lower rank than its own.
        rng.shuffle(pairs)
        merges = [(*pair, rng.randrange(12)) for pair in pairs]
        words = [
            [rng.randrange(3) for _ in range(length)]
            for length in [*range(35), 62, 63, 200]
        ] + [[0] * 31]
        offsets = np.array([0, *accumulate(map(len, words))])
        tokens, merged_offsets = MergeTable(merges).merge(
            np.array(sum(words, [])), offsets
        )
        expected = [apply_merges_naively(word, merges) for word in words]
        assert [
            tokens[start:end].tolist() for start, end in pairwise(merged_offsets)
        ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_encoding_and_decoding_match_reference(spark, name: str) -> None:
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|><|startoftext|>a<|endoftext|>",
        "ab" * 100_000,
        "new ՘̣᫁ signs",
    ]
    reference = Tokenizer.from_file(tokenizer_path(name))
    vocabulary = Vocabulary.read(spark, name)
    docs_df = with_conflicting_columns(documents(spark, texts), "ids decoded other")
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (ids, reference.decode(ids, skip_special_tokens=False), "clash")
        for ids in expected_ids
    ]
    for result_df in (
        bpe.encode_and_decode(docs_df, vocabulary),
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary),
    ):
        assert [
            (row.ids, row.decoded, row.other) for row in collect_sorted_by_id(result_df)
        ] == expected
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []
    assert bpe.encode_and_decode(documents(spark, [None]), vocabulary).collect() == [
        (0, None, [], "")
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_unicode_normalisation_and_splitting_match_reference(name: str) -> None:
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x2F800, 0x30010),
        0xE0001,
        0x10FFFF,
    ]
    texts = [
        "".join(f"a{chr(code)}̣ {chr(code)}." for code in pair)
        for pair in batched(code_points, 2)
    ]
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast(
        texts, add_special_tokens=False
    )
    assert bpe.Codec(load_tokenizer_config(name)).encode(
        pa.array(texts)
    ).to_pylist() == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_arbitrary_ids_matches_reference(spark, name: str) -> None:
    rng = random.Random(1)
    reference = Tokenizer.from_file(tokenizer_path(name))
    id_lists = [
        [rng.randrange(limit) for _ in range(30)] for limit in [300, 60_000] * 50
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, -1, 70]])),
        "doc_id long, ids array<int>",
    )
    expected = [
        reference.decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, [], [70]]
    ]
    assert [
        row.decoded
        for row in collect_sorted_by_id(
            bpe.decode(encoded_df, Vocabulary.read(spark, name))
        )
    ] == expected


def test_sample_digests_match_reference(spark, sample_dir) -> None:
    reference = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES[0]))
    id_lists = (
        encoding.ids
        for encoding in reference.encode_batch(
            load_sample_texts(sample_dir), add_special_tokens=False
        )
    )
    expected = [
        (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, False)),
        )
        for ids in id_lists
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(byte_pair_round_trips(spark, sample_dir))
    ] == expected


def test_rejects_unsupported_tokenizers(spark) -> None:
    config = load_tokenizer_config(TOKENIZER_FILES[0])
    overrides = [
        {"normalizer": {"type": "Strip"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"decoder": {"type": "WordPiece"}},
        {"model": config["model"] | {"dropout": 0.1}},
    ]
    for override in overrides:
        with pytest.raises(UnsupportedTokenizerError):
            bpe.Codec(config | override)
    with pytest.raises(UnsupportedTokenizerError):
        bpe.encode(documents(spark, []), Vocabulary.read(spark, "piece_bpe_32k.model"))
