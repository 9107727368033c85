"""Per-worker cache of the token ids of recent words, with vectorized lookups of thousands of words at a time.

A dict lookup costs about as much per word as tokenizing it. This cache is a fixed-size, direct-mapped table (each
word has one possible slot), so lookups, comparisons and inserts are all array operations. Words are compared by
their bytes, never by hash alone, and words that do not fit in a slot are re-encoded every time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# A slot takes 64 bytes for vocabularies of up to 65,535 ids, so the table takes 64 MB.
SLOT_BITS = 20
WORDS_AT_ONCE = 2048

_KEY_BYTES = 32
_MAX_IDS_PER_SLOT = 15
# Key padding, indexed by word length. Uses 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
# Occupied positions in a slot, indexed by token count.
_USED_ID_MASKS = np.tri(_MAX_IDS_PER_SLOT + 1, _MAX_IDS_PER_SLOT, -1, bool)
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=_PADDING_MASKS.shape[1], dtype=np.uint64
) | np.uint64(1)
_IS_NON_SPACE_END_BYTE = ~np.isin(
    range(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class WordTokenCache:
    """Cache that returns the same token ids as ``encode`` for UTF-8 text, but only encodes uncached words.

    A word starts at each byte in ``gaps`` that follows a non-whitespace character. Tokens must not span these
    boundaries or depend on text beyond them. ``token_lengths`` holds the byte length of each token, indexed by id.
    """

    def __init__(
        self,
        encode: Callable[[bytes], list[int]],
        token_lengths: np.ndarray,
        gaps: bytes,
    ) -> None:
        self._encode, self._widths = encode, token_lengths
        self._is_gap = np.isin(range(256), list(gaps))
        id_dtype = np.min_scalar_type(len(token_lengths))
        slot_dtype = np.dtype(
            [
                ("key", np.uint64, _PADDING_MASKS.shape[1]),
                ("ids", id_dtype, _MAX_IDS_PER_SLOT),
                ("count", id_dtype),
            ]
        )
        self._table = np.zeros(1 << SLOT_BITS, slot_dtype)
        self._shift = np.uint64(64 - SLOT_BITS)

    def ids(self, text: bytes) -> np.ndarray:
        """Return the token ids for text of any length."""
        padded = text + bytes(_KEY_BYTES)
        data = np.frombuffer(text, np.uint8)
        windows = np.ndarray(len(text) + 1, f"V{_KEY_BYTES}", padded, strides=1)
        split_points = (
            self._is_gap.take(data[1:]) & _IS_NON_SPACE_END_BYTE.take(data[:-1])
        ).nonzero()[0] + 1
        bounds = np.concatenate([[0], split_points, [len(text)]])
        batches = (
            bounds[start : start + WORDS_AT_ONCE + 1]
            for start in range(0, len(split_points) + 1, WORDS_AT_ONCE)
        )
        return np.concatenate(
            [self._stretch_ids(data, windows, batch) for batch in batches],
            dtype=np.int32,
        )

    def _stretch_ids(
        self, data: np.ndarray, windows: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        lengths = bounds[1:] - bounds[:-1]
        keys = windows[bounds[:-1]].view(np.uint64).reshape(
            len(lengths), -1
        ) | _PADDING_MASKS.take(lengths, 0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> self._shift).view(np.int64)
        entries = self._table.take(slots)
        # View each key's four comparison results as one uint32, which is faster than a reduction.
        is_miss = ((entries["key"] != keys).view(np.uint32).ravel() != 0) | (
            lengths >= _KEY_BYTES
        )
        counts = np.where(is_miss, 0, entries["count"].astype(np.int64))
        cached_ids = (
            entries["ids"].ravel().compress(_USED_ID_MASKS.take(counts, 0).ravel())
        )
        if not len(misses := is_miss.nonzero()[0]):
            return cached_ids

        # Concatenating the uncached words in order preserves their boundaries.
        new_ids = np.array(
            self._encode(
                data[bounds[0] : bounds[-1]][is_miss.repeat(lengths)].tobytes()
            ),
            np.int32,
        )
        ends = (
            self._widths.take(new_ids)
            .cumsum()
            .searchsorted(lengths[misses].cumsum(), "right")
        )
        starts = np.concatenate([[0], ends[:-1]])
        counts[misses] = new_counts = ends - starts

        new_entries = np.empty(len(misses), self._table.dtype)
        new_entries["key"], new_entries["count"] = keys.take(misses, 0), new_counts
        new_entries["ids"] = np.append(new_ids, 0).take(
            starts[:, None] + np.arange(_MAX_IDS_PER_SLOT), mode="clip"
        )
        is_cacheable = (new_counts <= _MAX_IDS_PER_SLOT) & (
            lengths[misses] < _KEY_BYTES
        )
        self._table.put(slots[misses[is_cacheable]], new_entries.compress(is_cacheable))

        is_new_id = is_miss.repeat(counts)
        ids = np.empty(len(is_new_id), np.int32)
        ids[is_new_id], ids[~is_new_id] = new_ids, cached_ids
        return ids
