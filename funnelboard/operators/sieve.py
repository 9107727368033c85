"""Semi-joins and anti-joins against a key set that avoid shuffling non-matching rows."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from funnelboard.operators import skew

# Each Bloom filter block has ``_LANES`` longs, and a key sets one bit in each. At ``_KEYS_PER_BLOCK`` keys per block,
# the false positive rate is about 0.1%. It rises once the block count is capped by the broadcast limit.
_LANES = 8
_KEYS_PER_BLOCK = 32


class KeyFilter:
    """Filter rows by membership in ``keys``, a single-column DataFrame of at most ``size`` rows.

    ``keys`` may contain duplicates and should be cheap to re-read. A small key set is broadcast directly. For a large
    one, a Bloom filter is broadcast instead, and only rows that pass it are shuffled for the exact join.
    ``size`` is explicit because sorted keys compress so well that Spark would try to broadcast far too many of them.
    """

    def __init__(self, keys: DataFrame, size: int) -> None:
        self._keys = keys
        self._key = keys.columns[0]
        self._size = size

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set."""
        if skew.fits_broadcast(self._size):
            return df.join(broadcast(self._keys), self._key, "left_semi")
        return self._exactly(self._screened(df), "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key has no match in the key set."""
        if skew.fits_broadcast(self._size):
            return df.join(broadcast(self._keys), self._key, "left_anti")
        flagged_df = self._screened(df)
        return self._exactly(flagged_df, "left_anti").unionByName(
            flagged_df.filter("NOT _passes").drop("_passes")
        )

    def _exactly(self, flagged_df: DataFrame, how: str) -> DataFrame:
        return (
            flagged_df.filter("_passes")
            .drop("_passes")
            .join(self._keys.distinct().hint("merge"), self._key, how)
        )

    def _screened(self, df: DataFrame) -> DataFrame:
        num_blocks = min(self._size // _KEYS_PER_BLOCK + 1, max(skew.BROADCAST_ROWS, 1))
        block_id = pmod(xxhash64(self._key, lit(0)), lit(num_blocks)).alias("_block")
        bit_masks = {f"_lane_{lane}": self._bit(lane) for lane in range(_LANES)}
        bloom_filter = self._keys.groupBy(block_id).agg(
            *(bit_or(mask).alias(name) for name, mask in bit_masks.items())
        )
        might_contain = reduce(
            operator.and_,
            (col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items()),
        )
        joined_df = df.select("*", block_id).join(
            broadcast(bloom_filter), "_block", "left"
        )
        return joined_df.select(
            *df.columns, coalesce(might_contain, lit(False)).alias("_passes")
        )

    def _bit(self, lane: int) -> Column:
        return expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(`{self._key}`), {6 * lane}) & 63))"
        )
