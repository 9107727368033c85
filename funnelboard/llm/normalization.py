"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")
_EMPTY_TRIE = [0] * 256


class CharacterMap:
    """A model's compiled replacement rules: a double-array byte trie followed by NUL-terminated replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = (
            np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").tolist() or _EMPTY_TRIE
        )
        self._replacements = charsmap[4 + trie_size :]

    def longest_rule(self, source: bytes, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and replacement for the longest prefix match in ``source[start:]``, or None."""
        node, longest_match = 0, None
        for position in range(start, len(source)):
            if (node := self._child(node, source[position])) is None:
                break
            if self._ends_rule(node):
                longest_match = position + 1, self._units[self._base(node)] & 0x7FFFFFFF
        if longest_match is None:
            return None
        end, replacement_offset = longest_match
        return (
            end,
            self._replacements[
                replacement_offset : self._replacements.index(0, replacement_offset)
            ],
        )

    def openings(self) -> list[bytes]:
        """Return regex patterns covering every possible rule start, so that other text can skip the trie lookup."""
        root_children = self._children(0)
        single_byte_rules = [
            byte for byte, node in root_children.items() if self._ends_rule(node)
        ]
        second_bytes = {
            byte for node in root_children.values() for byte in self._children(node)
        }
        return (
            [_build_byte_class_regex(single_byte_rules)] if single_byte_rules else []
        ) + (
            [
                _build_byte_class_regex(root_children)
                + _build_byte_class_regex(second_bytes)
            ]
            if second_bytes
            else []
        )

    def _base(self, node: int) -> int:
        unit = self._units[node]
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def _ends_rule(self, node: int) -> bool:
        return bool(self._units[node] & 0x100)

    def _child(self, node: int, byte: int) -> int | None:
        child = self._base(node) ^ byte
        return child if byte and self._units[child] & 0x800000FF == byte else None

    def _children(self, node: int) -> dict[int, int]:
        return {
            byte: child
            for byte in range(256)
            if (child := self._child(node, byte)) is not None
        }


class Normalizer:
    """Applies a SentencePiece model's normalisation spec, leaving user-defined symbols unchanged."""

    def __init__(self, model: ModelProto) -> None:
        spec = model.normalizer_spec
        self._squeezes_spaces = spec.remove_extra_whitespaces
        self._adds_space = spec.add_dummy_prefix
        self._space_goes_last = model.trainer_spec.treat_whitespace_as_suffix
        self._mark = SPACE_MARK.encode() if spec.escape_whitespaces else b" "
        self._rules = CharacterMap(spec.precompiled_charsmap)

        symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        symbol_patterns = (
            [
                b"(%s)"
                % b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
            ]
            if symbols
            else []
        )
        patterns = symbol_patterns + self._rules.openings()
        self._opening = re.compile(b"|".join(patterns)) if patterns else None

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and its source offsets: one per byte, plus the end offset."""
        text, offsets = self._replaced(source)
        if self._squeezes_spaces:
            text, offsets = _remove_extra_spaces(text, offsets)
        if not text:
            return text, offsets

        widths = np.where(
            np.frombuffer(text + b".", np.uint8) == _SPACE, len(self._mark), 1
        )
        text = text.replace(b" ", self._mark)
        offsets = offsets.repeat(widths)
        end = len(text)
        while self._squeezes_spaces and text.endswith(self._mark, 0, end):
            end -= len(self._mark)
        text, offsets = text[:end], offsets[: end + 1]

        if not self._adds_space:
            return text, offsets
        if self._space_goes_last:
            return text + self._mark, np.concatenate(
                [offsets, offsets[-1:].repeat(len(self._mark))]
            )
        start = self._after_leading_spaces(source) if self._squeezes_spaces else 0
        return self._mark + text, np.concatenate(
            [np.full(len(self._mark), start, np.int32), offsets]
        )

    def _after_leading_spaces(self, source: bytes) -> int:
        position = 0
        while True:
            end, normalized = self._rules.longest_rule(source, position) or (
                position + 1,
                source[position : position + 1],
            )
            if normalized != b" ":
                return position
            position = end

    def _replaced(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Apply the replacement rules and return the text with its source offsets.

        Unchanged bytes map to the start of their character, and replacement bytes to the start of the match.
        """
        char_offsets = np.arange(len(source) + 1, dtype=np.int32)
        if not source.isascii():
            char_offsets = np.maximum.accumulate(
                char_offsets * is_utf8_start_byte(source + b".")
            )
        parts, offsets, prev_end = [], [], 0
        for start, end, replacement in self._matches(source):
            parts += [source[prev_end:start], replacement]
            offsets += [
                char_offsets[prev_end:start],
                np.full(len(replacement), start, np.int32),
            ]
            prev_end = end
        return b"".join([*parts, source[prev_end:]]), np.concatenate(
            [*offsets, char_offsets[prev_end:]]
        )

    def _matches(self, source: bytes) -> Iterator[tuple[int, int, bytes]]:
        position = 0
        while self._opening and (match := self._opening.search(source, position)):
            start = match.start()
            rule = (
                (match.end(), match[0])
                if match.lastindex
                else self._rules.longest_rule(source, start)
            )
            if rule:
                yield start, *rule
            position = rule[0] if rule else start + 1


def is_utf8_start_byte(data: bytes) -> np.ndarray:
    """Return a boolean mask marking the first byte of each UTF-8 character."""
    return np.frombuffer(data, np.uint8) & 0xC0 != 0x80


def _remove_extra_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces from each character or replacement that follows a space or starts the text."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == _SPACE
    positions = np.arange(len(data))
    last_non_space = np.maximum.accumulate(np.where(is_space, -2, positions))
    segment_start = np.maximum.accumulate(
        np.where(np.diff(offsets[:-1], prepend=-1) > 0, positions, 0)
    )
    keep_mask = last_non_space >= segment_start - 1
    return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]


def _build_byte_class_regex(values: Iterable[int]) -> bytes:
    return b"[%s]" % re.escape(bytes(sorted(values)))
