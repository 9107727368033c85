"""A common interface to three published tokenizer file formats, with each file broadcast to the executors once.

Encoding is delegated to the tokenizer libraries. Most words in a corpus repeat, so each worker caches token ids
per word, wherever that is known to give the same ids as encoding the whole text in one call.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)
from tokenizers import Tokenizer

from funnelboard.llm.normalization import SPACE_MARK, Normalizer, is_utf8_start_byte
from funnelboard.llm.word_memory import WordTokenCache

MAX_FILE_BYTES = 64 << 20
# Together these limits keep a worker's word cache under about 50 MB per ``tokenizers`` file.
CACHED_WORDS = 320_000
MAX_CACHED_WORD_LENGTH = 32

# Pre-tokenization pattern for byte-level BPE rank files.
RANK_FILE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A word with its leading whitespace. Splits only where a space or newline follows a non-whitespace character.
_SPACED_WORD = re.compile(r".[^ \n]*+(?:(?<=\s)[ \n][^ \n]*+)*+", re.DOTALL)
# For tokenizers that drop whitespace: matches the word only, with a trailing period or comma as a separate match.
_BARE_WORD = re.compile(r"[^ \n.,]++(?<=[a-z])|[^ \n]++")
_MARKED_WORD = re.compile(f"{SPACE_MARK}++[^{SPACE_MARK}]*+|[^{SPACE_MARK}]++")
_WHOLE_TEXT = re.compile(".+", re.DOTALL)
# Combines every kind of word ending with every kind of separator and word start.
_PROBE_TEXT = "".join(
    end + separator + start
    for end in ("the", "of.", "and,", "Σ", "1", "'", "中")
    for separator in (" ", "\n", "  ", "\n\n", " \n\t")
    for start in ("s", "The", "1", ".", "'", "\N{COMBINING ACUTE ACCENT}")
)
_BRACKETED = re.compile(r"[<\[][^\s.,]*[>\]]")


class Encoder(ABC):
    """Encodes whole texts as token ids.

    Attributes:
        is_byte: For each token id, whether it represents raw bytes rather than complete characters.
    """

    is_byte: np.ndarray

    @abstractmethod
    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``, without adding BOS or EOS tokens."""

    @abstractmethod
    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A partial-character token spans the whole character."""


class JsonEncoder(Encoder):
    """Encoder for a ``tokenizers`` file. Special token strings in the text map to their ids; truncation is disabled."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        strategies = (
            [(self._encode_bare, _BARE_WORD), (self._encode, _SPACED_WORD)]
            if self._parts_words()
            else []
        )
        encode, self._words = next(
            filter(self._passes_probe, strategies), (self._encode, _WHOLE_TEXT)
        )
        self._known = _WordIdCache(encode)

        vocabulary = self._tokenizer.get_vocab()
        self.is_byte = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_byte[
            [
                vocabulary[token]
                for byte in range(256)
                if (token := f"<0x{byte:02X}>") in vocabulary
            ]
        ] = True

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._known.__getitem__, self._words.findall(text))), np.int32
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.array(
            self._tokenizer.encode(text, add_special_tokens=False).offsets, np.int64
        ).reshape(-1, 2)
        return offsets[:, 0], offsets[:, 1]

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_bare(self, word: str) -> list[int]:
        """Encode a word. If it is all a-z, skip normalisation and pre-tokenization, which dominate the run time."""
        if word.isascii() and word.isalpha() and word.islower():
            return [token.id for token in self._model.tokenize(word)]
        return self._encode(word)

    def _parts_words(self) -> bool:
        """Check that the pre-tokenizer splits on word boundaries, so no merge or added token can span words."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or getattr(self._model, "dropout", None):
            return False
        if any(
            token.rstrip or not _BRACKETED.fullmatch(token.content)
            for token in added_tokens
        ):
            return False
        return all(
            _SPACED_WORD.fullmatch(_PROBE_TEXT[start:end])
            for _, (start, end) in pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)
        )

    def _passes_probe(
        self, strategy: tuple[Callable[[str], list[int]], re.Pattern[str]]
    ) -> bool:
        encode, pattern = strategy
        return [
            token for word in pattern.findall(_PROBE_TEXT) for token in encode(word)
        ] == self._encode(_PROBE_TEXT)


class RankEncoder(Encoder):
    """Encoder for a ``tiktoken`` rank file that uses the ``RANK_FILE_SPLIT`` pattern."""

    def __init__(self, content: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=RANK_FILE_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]
        byte_lengths = np.array([len(token) for token in tokens])
        self._memory = WordTokenCache(
            lambda words: encoding.encode_ordinary(words.decode()),
            byte_lengths,
            gaps=b" \n",
        )
        self._characters_begun = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in token) for token in tokens]
        )
        self._starts_midway = ~is_utf8_start_byte(
            b"".join(token[:1] or b" " for token in tokens)
        )
        self.is_byte = np.array(
            [token.decode(errors="ignore").encode() != token for token in tokens]
        )

    def ids(self, text: str) -> np.ndarray:
        return self._memory.ids(text.encode())

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids(text)
        char_counts = self._characters_begun.take(ids)
        ends = char_counts.cumsum()
        return ends - char_counts - self._starts_midway.take(ids), ends


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model. To track offsets, it normalises the text and the library only segments it."""

    def __init__(self, content: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=content)
        model = ModelProto.FromString(content)
        self._normalizer = Normalizer(model)
        self.is_byte = np.array([piece.type == piece.BYTE for piece in model.pieces])
        self._widths = np.where(
            self.is_byte, 1, [len(piece.piece.encode()) for piece in model.pieces]
        )
        can_cache_words = (
            model.trainer_spec.model_type == TrainerSpec.BPE
            and model.trainer_spec.byte_fallback
            and model.normalizer_spec.escape_whitespaces
            and self.processor.piece_to_id(SPACE_MARK) != self.processor.unk_id()
            and all(_MARKED_WORD.fullmatch(piece.piece) for piece in model.pieces)
        )
        # Cached words use plain spaces, which are two bytes shorter than ``SPACE_MARK``.
        unescaped_lengths = self._widths - [
            2 * piece.piece.count(SPACE_MARK) for piece in model.pieces
        ]
        self._memory = (
            WordTokenCache(self._segment_spaced, unescaped_lengths, gaps=b" ")
            if can_cache_words
            else None
        )

        model.normalizer_spec.CopyFrom(
            NormalizerSpec(add_dummy_prefix=False, remove_extra_whitespaces=False)
        )
        model.normalizer_spec.escape_whitespaces = False
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def ids(self, text: str) -> np.ndarray:
        return self._segment(self.processor.normalize(text))

    def aligned(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the ``len(ids) + 1`` byte offsets of the piece boundaries in ``text``."""
        normalized, source_offsets = self._normalizer.normalize(text.encode())
        ids = self._segment(normalized.decode())
        byte_lengths = self._widths.take(ids)
        if len(unk_positions := np.flatnonzero(ids == self.processor.unk_id())):
            pieces = self._segmenter.encode_as_pieces(normalized.decode())
            byte_lengths[unk_positions] = [
                len(pieces[position].encode()) for position in unk_positions
            ]
        return ids, source_offsets.take(np.concatenate([[0], byte_lengths.cumsum()]))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids, boundaries = self.aligned(text)
        boundaries = is_utf8_start_byte(text.encode() + b".").cumsum()[boundaries] - 1
        return boundaries[:-1], np.maximum(
            boundaries[1:], boundaries[:-1] + self.is_byte[ids]
        )

    def _segment(self, normalized: str) -> np.ndarray:
        if self._memory is None:
            return np.array(self._segmenter.encode(normalized), np.int32)
        return self._memory.ids(normalized.replace(SPACE_MARK, " ").encode())

    def _segment_spaced(self, words: bytes) -> list[int]:
        return self._segmenter.encode(words.replace(b" ", SPACE_MARK.encode()))


_ENCODERS = {
    ".json": JsonEncoder,
    ".tiktoken": RankEncoder,
    ".model": SentencePieceEncoder,
}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer file. Tasks call ``encoder()`` to load it."""

    kind: type[Encoder]
    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a tokenizer file from any Spark-readable path. A bare file name is looked up in ``$TOKENIZER_DIR``."""
        if not os.path.dirname(path):
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    f"give the full path of {path}, or set TOKENIZER_DIR to its folder"
                )
            path = f"{os.environ['TOKENIZER_DIR']}/{path}"
        if (encoder_cls := _ENCODERS.get(os.path.splitext(path)[1])) is None:
            raise ValueError(f"{path} is none of {', '.join(_ENCODERS)}")
        file_row = (
            spark.read.format("binaryFile")
            .load(path)
            .filter(f"length <= {MAX_FILE_BYTES}")
            .first()
        )
        if file_row is None:
            raise ValueError(f"{path} is empty or larger than {MAX_FILE_BYTES} bytes")
        content = bytes(file_row.content)
        return cls(
            encoder_cls,
            hashlib.sha256(content).hexdigest(),
            spark.sparkContext.broadcast(content),
        )

    def encoder(self) -> Encoder:
        """Return the encoder for this file, cached per process."""
        return _load_encoder(self)


@lru_cache(maxsize=8)
def _load_encoder(vocabulary: Vocabulary) -> Encoder:
    return vocabulary.kind(vocabulary.content.value)


class _WordIdCache(dict):
    """Caches packed token ids by word. When full, it evicts the newest quarter, since common words are seen early."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._encode(word)).tobytes()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                for _ in range(CACHED_WORDS // 4):
                    self.popitem()
            self[word] = ids
        return ids
