"""Byte-level BPE encoding and decoding from a ``tokenizers`` file, matching that library's output.

Each text is encoded in full by the task that reads it, regardless of length, so there is no shuffle. Merges are
applied once per distinct word in a batch, using the segment trees in ``merge_trees``. The file's truncation, padding
and special-token template settings are ignored.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from funnelboard.llm.corpus import sanitize_text
from funnelboard.llm.merge_trees import MergeTable
from funnelboard.llm.udfs import with_arrow_udf_columns
from funnelboard.llm.vocabularies import JsonEncoder, Vocabulary
from funnelboard.llm.word_splitting import (
    BYTE_TO_UNICODE,
    UnsupportedTokenizerError,
    WordSplitter,
    token_to_bytes,
)

_UNSUPPORTED_IN_MODEL = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_IN_ADDED_TOKENS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and add the token ids as an integer array column, ``ids``.

    Null or empty text yields an empty array. Added tokens map directly to their ids. If several pairs in a word tie
    for the lowest rank, the leftmost is merged first. Duplicate rows get identical ids, empty input yields empty
    output, and an existing ``ids`` column is overwritten.

    Raises:
        UnsupportedTokenizerError: If the tokenizer file requires a step that is not implemented.
    """
    codec(vocabulary)
    return with_arrow_udf_columns(
        docs,
        lambda texts: (codec(vocabulary).encode(texts),),
        "ids array<int>",
        sanitize_text(),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, overwriting any existing column of that name.

    Added tokens are kept. Null and out-of-vocabulary ids are skipped, and a null array is treated as empty.
    If the tokenizer file has no decoder, the raw token strings are joined with spaces.
    """
    codec(vocabulary)
    ids = coalesce(col("ids").cast("array<bigint>"), array())
    return with_arrow_udf_columns(
        encoded_df, lambda ids: (codec(vocabulary).decode(ids),), "decoded string", ids
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` followed by ``decode`` in the same Python worker."""

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = codec(vocabulary).encode(texts)
        return ids, codec(vocabulary).decode(ids)

    codec(vocabulary)
    return with_arrow_udf_columns(
        docs, round_trip, "ids array<int>, decoded string", sanitize_text()
    )


class Codec:
    """BPE encoder and decoder for Arrow arrays, configured from a tokenizer file's ``settings``."""

    def __init__(self, settings: dict) -> None:
        _validate_settings(settings)
        model = settings["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array([vocab[char] for char in BYTE_TO_UNICODE], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in BYTE_TO_UNICODE], np.int32
        )
        self._splitter = WordSplitter(settings)

        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        has_decoder = settings["decoder"] is not None
        tokens = {
            token_id: token_to_bytes(token) if has_decoder else token.encode()
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: token.encode() for token, token_id in self._added.items()}
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)], pa.binary()
        )
        self._separator = b"" if has_decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        words, added_ids, text_offsets = [], [], [0]
        for text in texts.to_pylist():
            segments = self._added_token.split(text)
            words += self._splitter.words(segments[0])
            for token, segment in zip(segments[1::2], segments[2::2]):
                added_ids.append([self._added[token]])
                words += [None, *self._splitter.words(segment)]
            text_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        id_lookup = pa.concat_arrays(
            [
                self._merged(dict_encoded.dictionary),
                pa.array(added_ids, pa.list_(pa.int32())),
            ]
        )
        indices = dict_encoded.indices.fill_null(-1).to_numpy(
            zero_copy_only=False, writable=True
        )
        indices[indices < 0] = np.arange(len(dict_encoded.dictionary), len(id_lookup))
        ids_by_word = id_lookup.take(indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, substituting replacement characters for invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            offsets = np.flatnonzero(tokens.is_valid()).searchsorted(offsets)
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _merged(self, words: pa.StringArray) -> pa.ListArray:
        offsets = np.concatenate([[0], pc.binary_length(words).to_numpy().cumsum()])
        word_bytes = np.frombuffer(words.buffers()[-1], np.uint8, offsets[-1])
        symbols = self._byte_ids[word_bytes]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._last_byte_ids[word_bytes[last_byte_indices]]
        tokens, offsets = self._merges.merge(symbols, offsets)
        return pa.ListArray.from_arrays(offsets, tokens)


@lru_cache(maxsize=4)
def codec(vocabulary: Vocabulary) -> Codec:
    """Return the codec for ``vocabulary``, cached per process."""
    if vocabulary.kind is not JsonEncoder:
        raise UnsupportedTokenizerError(
            "byte-pair encoding needs a tokenizers file, named *.json"
        )
    return Codec(json.loads(vocabulary.content.value))


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    unsupported = [name for name in _UNSUPPORTED_IN_MODEL if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_IN_ADDED_TOKENS
        if any(token[name] for token in settings["added_tokens"])
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise UnsupportedTokenizerError(f"not supported: {', '.join(unsupported)}")
