"""Exact Hamming search within large near-duplicate clusters, which would otherwise skew the block tables.

Near-duplicates share a key in most tables and would be compared once in each. Large clusters are therefore removed
from the tables and partitioned into rings by distance from a pivot (``hub``). The triangle inequality resolves most
ring pairs without comparing fingerprints: inner rings always match each other, and rings far apart never do. The
remaining pairs are compared in tiles of bounded size.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from funnelboard.llm.bit_vectors import (
    VECTOR_BITS,
    VECTOR_SCHEMA,
    nested_array_literal,
    distance,
    from_hex,
    signed_halves,
)
from funnelboard.scratch import materialize

# Pivots are selected from a sample of this many fingerprints. Each needs at least ``MIN_VOTERS`` sampled fingerprints
# that support no other pivot. Pivots affect only partitioning, never the result. Keeping only the best-supported
# pivots bounds the size of the ring table.
HUB_SAMPLE = 1024
MIN_VOTERS = 4
MAX_PIVOTS = 256
# The sample grows by ``HUB_SAMPLE`` per this many fingerprints, up to a factor of ``MAX_SAMPLES``, so that the size
# of the undetected clusters left in the block tables does not grow with the corpus.
SAMPLED_FINGERPRINTS = 250_000
MAX_SAMPLES = 16
# Rings are split into shards of roughly this many fingerprints for comparison.
RING_SHARD = 512

_RINGS_PER_RADIUS = 8


def elect_hubs(fingerprints: DataFrame, radius: int, min_size: int) -> list[int]:
    """Return a bitwise-majority pivot for each cluster estimated to exceed ``min_size`` distinct fingerprints."""
    n_distinct = fingerprints.count()
    max_distance = _max_member_distance(radius)
    if n_distinct <= min_size:
        return []
    sample_size = HUB_SAMPLE * min(n_distinct // SAMPLED_FINGERPRINTS + 1, MAX_SAMPLES)
    sampled_rows = (
        fingerprints.select("fingerprint")
        .orderBy(xxhash64("fingerprint"))
        .limit(sample_size)
        .collect()
    )
    unassigned, support = [int(row.fingerprint, 16) for row in sampled_rows], Counter()
    min_support = max(MIN_VOTERS, min_size * len(sampled_rows) / n_distinct)
    while unassigned:
        seed = unassigned.pop()
        cluster = {
            seed,
            *(
                value
                for value in unassigned
                if (value ^ seed).bit_count() <= max_distance
            ),
        }
        if len(cluster) >= min_support:
            pivot = sum(
                1 << bit
                for bit in range(VECTOR_BITS)
                if 2 * sum(value >> bit & 1 for value in cluster) > len(cluster)
            )
            unassigned = [
                value
                for value in unassigned
                if value not in cluster and (value ^ pivot).bit_count() > max_distance
            ]
            support[pivot] += len(cluster)
    return [pivot for pivot, _ in support.most_common(MAX_PIVOTS)]


class PivotRingIndex:
    """Index of ``fingerprints`` (distinct ``fingerprint``, ``copies``, ``first_id``) around arbitrary ``pivots``.

    Each fingerprint is assigned to the first pivot in range and replicated to every earlier pivot whose members it
    could match. A matching pair is therefore found once, at the first pivot that either side is assigned to.

    Attributes:
        outside: Fingerprints not assigned to any pivot. This index does not find matches between two of them.
    """

    def __init__(self, fingerprints: DataFrame, pivots: list[int], radius: int) -> None:
        self._radius = radius
        max_distance = _max_member_distance(radius)
        vector = col("own")
        pivot_vectors = nested_array_literal(
            list(map(signed_halves, pivots)), f"array<{VECTOR_SCHEMA}>"
        )
        assignments = (
            fingerprints.withColumn(
                "own", from_hex(col("fingerprint"), "copies", "first_id")
            )
            .withColumn(
                "distances",
                transform(pivot_vectors, lambda pivot: distance(vector, pivot)),
            )
            .withColumn(
                "home",
                array_position(
                    transform("distances", lambda dist: dist <= max_distance), True
                ),
            )
        )
        self.outside = materialize(
            assignments.filter("home = 0").select(fingerprints.columns), "outside"
        )

        candidate_distances = expr(
            "slice(distances, 1, int(if(home = 0, size(distances), home)))"
        )
        entries = assignments.select(
            "own", posexplode(candidate_distances).alias("hub", "bits")
        ).filter(f"bits <= {max_distance + radius}")
        entries = entries.withColumn("ring", ceil(col("bits") / _ring_width(radius)))
        rings = entries.groupBy("hub", "ring").agg(
            ceil(count("*") / RING_SHARD).alias("shards"),
            F.min("bits").alias("nearest"),
            F.max("bits").alias("furthest"),
            F.sum(vector.copies).alias("copies"),
            F.min(vector.first_id).alias("first_id"),
        )
        self._rings = broadcast(materialize(rings, "rings"))
        shard_id = pmod(xxhash64(vector.high, vector.low), col("shards")).alias("shard")
        shards = entries.join(self._rings, ["hub", "ring"]).groupBy(
            "hub", "ring", "nearest", "furthest", shard_id
        )
        self._shards = materialize(
            shards.agg(collect_list(vector).alias("members")), "ring-shards"
        )

    def neighbours(self, with_certain: bool) -> DataFrame:
        """Return rows of a fingerprint (``own``) and a batch of its matches (``near``), listing each match once.

        If ``with_certain`` is false, the guaranteed matches counted by ``certain_totals`` are excluded.
        """
        max_distance = _max_member_distance(self._radius)
        is_candidate = expr(
            f"least(one.nearest, other.nearest) <= {max_distance}"
            f" AND greatest(one.nearest - other.furthest, other.nearest - one.furthest) <= {self._radius}"
        )
        condition = is_candidate if with_certain else is_candidate & ~self._all_near()
        left_shards = self._facing(self._shards, condition).selectExpr(
            *("hub", "one.ring", "shard", "other.ring AS facing_ring"),
            *("explode(sequence(0, other.shards - 1)) AS facing", "members"),
        )
        # Force a sort-merge join: Spark would estimate the broadcast size from the shards before replication.
        right_shards = left_shards.toDF(
            "hub", "facing_ring", "facing", "ring", "shard", "others"
        ).hint("merge")
        tiles = left_shards.join(
            right_shards, ["hub", "ring", "shard", "facing_ring", "facing"]
        )

        def find_matches(vector: Column) -> Column:
            matches = F.filter(
                "others", lambda other: distance(vector, other).between(1, self._radius)
            )
            return struct(vector.alias("own"), matches.alias("near"))

        return tiles.select(
            inline(
                F.filter(
                    transform("members", find_matches),
                    lambda entry: size(entry.near) > 0,
                )
            )
        )

    def certain_totals(self) -> DataFrame:
        """Return total ``copies`` (excluding ``own``) and minimum ``first_id`` over rings guaranteed to match ``own``."""
        totals = self._facing(self._rings, self._all_near()).groupBy("hub", "one.ring")
        totals = totals.agg(
            F.sum("other.copies").alias("copies"),
            F.min("other.first_id").alias("first_id"),
        )
        members = self._shards.join(broadcast(totals), ["hub", "ring"]).withColumn(
            "own", explode("members")
        )
        own_copies = when(
            2 * col("furthest") <= self._radius, col("own.copies")
        ).otherwise(0)
        return members.select(
            "own", (col("copies") - own_copies).alias("copies"), "first_id"
        )

    def _facing(self, df: DataFrame, condition: Column) -> DataFrame:
        return df.alias("one").join(self._rings.alias("other"), "hub").filter(condition)

    def _all_near(self) -> Column:
        return col("one.furthest") + col("other.furthest") <= self._radius


def _ring_width(radius: int) -> int:
    return max(radius // _RINGS_PER_RADIUS, 1)


def _max_member_distance(radius: int) -> int:
    """Return about 1.5 * ``radius``, rounded down to whole rings so that members and replicas never share a ring."""
    return 3 * radius // 2 // _ring_width(radius) * _ring_width(radius)
