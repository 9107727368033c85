"""Pre-tokenize text into the words that BPE merges apply to, as configured by a ``tokenizers`` file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cache, partial
from itertools import groupby

import regex
from tokenizers import Tokenizer

from funnelboard.llm.vocabularies import RANK_FILE_SPLIT

# Byte-level tokenizers map visible Latin-1 bytes to themselves, and the rest, in order, to characters from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_TO_LATIN_1 = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}

_CODE_POINT_LIMIT = 0x30000


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer file uses an unimplemented step, which would otherwise silently yield different ids."""


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level word or token to the raw bytes it represents."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


class WordSplitter:
    """Normalizer and pre-tokenizer built from the parsed JSON of a byte-level ``tokenizers`` file."""

    def __init__(self, settings: dict) -> None:
        self._normalizers = [
            _normalizer(step) for step in _steps(settings["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _word_pattern(_steps(settings["pre_tokenizer"], "pretokenizers"))
        )
        empty_model_settings = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(settings | empty_model_settings))

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it into words. The text must not contain added tokens.

        Python and ``tokenizers`` use different Unicode versions. If the text contains a letter, digit or mark
        recent enough to be affected, fall back to the much slower ``tokenizers`` implementation.
        """
        if not text.isascii() and _post_unicode_3_2_pattern().search(text):
            normalizer = self._library.normalizer
            pre_tokenizer = self._library.pre_tokenizer
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                text if normalizer is None else normalizer.normalize_str(text)
            )
            return [token_to_bytes(word).decode() for word, _ in pre_tokens]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text, concurrent=False)


def _steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [leaf for child in step[children_key] for leaf in _steps(child, children_key)]
        if children_key in step
        else [step]
    )


def _normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # This step lowercases each character independently, so a capital sigma never becomes a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": pattern, "content": content}:
            compiled_pattern = regex.compile(
                pattern.get("Regex") or regex.escape(pattern["String"])
            )
            return partial(
                compiled_pattern.sub, content.replace("\\", r"\\"), concurrent=False
            )
    raise UnsupportedTokenizerError(f"the normaliser {step['type']} is not supported")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return RANK_FILE_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise UnsupportedTokenizerError(f"the pre-tokenizer {steps} is not supported")


@cache
def _post_unicode_3_2_pattern() -> re.Pattern[str]:
    """Build a regex matching code points that are unassigned in Unicode 3.2.

    Symbols and punctuation are excluded because their handling does not depend on the Unicode version.
    """

    def is_stable(code: int) -> bool:
        return (
            unicodedata.ucd_3_2_0.category(chr(code)) != "Cn"
            or unicodedata.category(chr(code))[0] in "SP"
        )

    stable_spans = (
        list(codes)
        for stable, codes in groupby(range(_CODE_POINT_LIMIT), is_stable)
        if stable
    )
    return re.compile(
        "[^"
        + "".join(rf"\U{span[0]:08x}-\U{span[-1]:08x}" for span in stable_spans)
        + "]"
    )
