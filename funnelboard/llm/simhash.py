"""SimHash fingerprinting and near-duplicate search, using only built-in Spark functions.

Fingerprinting follows Charikar (2002); the search follows Manku, Jain and Das Sarma ("Detecting
near-duplicates for web crawling", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    inline,
    inline_outer,
    lit,
    lower,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from funnelboard.llm.bit_vectors import (
    VECTOR_BITS,
    HALF_FIELDS,
    VECTOR_SCHEMA,
    nested_array_literal,
    distance,
    from_hex,
    signed_halves,
    to_hex,
)
from funnelboard.llm.covering import (
    group_by_common_bits,
    build_covering_masks,
    count_covering_masks,
)
from funnelboard.llm.rings import PivotRingIndex, elect_hubs
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize

# Gives over 90% recall on near-duplicates: texts whose five-word shingles have a Jaccard similarity of at least 0.8.
NEAR_DUPLICATE_RADIUS = 16
# Fingerprints in the same hash bucket are compared in shards of about this size.
SHARD_FINGERPRINTS = 128
# Estimated cost of inserting a fingerprint into a hash table, measured in comparisons.
ENTRY_COST = 25
# Table masks are literals in the query plan, so their number is capped. The cap never affects the result.
MAX_TABLES = 25_000
# Approximate upper bound on the hash table entries sorted by one task.
ENTRIES_PER_TASK = 2_000_000

# Each long packs the counters for two bits, 32 apart. Total weight is at most the text length, so they cannot overflow.
_LANES = 32
_LANE_BITS = 1 << _LANES | 1
# Covering-code tables share a shuffle if their keys have this many bits in common.
_LEAD_BITS = 6


def extract_weighted_terms(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each text's distinct lowercase words as ``term`` and ``weight``, or one row of nulls if it has none.

    The weight is the word's length (a proxy for rarity) times the bit length of its term frequency. It needs
    no corpus statistics, so fingerprints are comparable across corpora.
    """
    words = sort_array(array_remove(split(lower("text"), r"\s+"), ""))
    run_ends = "filter(sequence(1, greatest(size(_words), 1)), i -> NOT get(_words, i - 1) <=> get(_words, i))"
    term_counts = "transform(_ends, (last, i) -> struct(get(_words, last - 1), last - coalesce(get(_ends, i - 1), 0)))"
    return (
        docs.select(*keys, coalesce(words, array()).alias("_words"))
        .withColumn("_ends", expr(run_ends))
        .select(*keys, inline_outer(expr(term_counts)).alias("term", "_count"))
        .select(
            *keys,
            "term",
            expr("length(term) * floor(log2(2L * _count + 1))").alias("weight"),
        )
    )


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return ``keys`` and a SimHash ``fingerprint`` of 32 hex digits, with each bit set by weighted majority vote.

    Ties give 0, so a null or empty text hashes to all zeros. Texts are never truncated. Rows with the same keys,
    including null keys, are aggregated together, so duplicating a document has no effect. Other columns are ignored.
    Votes are aggregated map-side, so only one row per document is shuffled.
    """
    hashes = {
        f"_{half}": xxhash64(lit(seed), "term") for seed, half in enumerate(HALF_FIELDS)
    }
    vote_sums = [
        expr(
            f"sum((shiftrightunsigned(_{half}, {lane}) & {_LANE_BITS}L) * _weight) AS _{half}_{lane}"
        )
        for half in HALF_FIELDS
        for lane in range(_LANES)
    ]

    def pack_majority_bits(half: str) -> Column:
        bits = (
            f"shiftleft(bigint(2 * (shiftright(_{half}_{lane}, {shift}) & {2**_LANES - 1}L) > _total), {lane + shift})"
            for lane in range(_LANES)
            for shift in (0, _LANES)
        )
        return expr(
            f"aggregate(array({', '.join(bits)}), 0L, (word, bit) -> word | bit)"
        )

    votes = extract_weighted_terms(docs, keys).withColumns(
        {**hashes, "_weight": coalesce("weight", lit(0))}
    )
    vote_totals = votes.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *vote_sums)
    return vote_totals.select(
        *keys, to_hex(*map(pack_majority_bits, HALF_FIELDS)).alias("fingerprint")
    )


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, just over 0.5 for unrelated ones."""
    return 1 - distance(from_hex(first), from_hex(second)) / VECTOR_BITS


@dataclass(frozen=True)
class HammingSearch:
    """Finds all fingerprints within Hamming distance ``radius`` of each other.

    The bits are split into ``blocks``. Two neighbours differ in at most ``radius`` blocks, so they collide in a hash
    table keyed on ``blocks - radius`` of the matching ones. One table is built for every such combination.
    Fingerprints are deduplicated before the search, and hot buckets are compared shard by shard. A near-duplicate
    cluster large enough to skew most tables is searched once, in ``PivotRingIndex``. Null fingerprints never
    match.

    More blocks give the same result with longer keys, which means fewer false candidates but more tables. With
    ``parts``, the key bits come from a covering code instead, which needs far fewer tables for long keys. If neither
    is set, the lowest-cost configuration for the number of distinct fingerprints is used.
    """

    radius: int = NEAR_DUPLICATE_RADIUS
    blocks: int | None = None
    parts: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.radius
            < (VECTOR_BITS if self.blocks is None else self.blocks)
            <= VECTOR_BITS
        ):
            raise ValueError(
                "there must be more blocks than the radius, and no more than bits"
            )
        if self.parts is not None and (
            self.blocks is not None or self.parts not in self._possible_parts()
        ):
            raise ValueError(
                f"parts must be one of {self._possible_parts()}, and cannot be given with blocks"
            )

    def cheapest_for(self, n_distinct: int) -> HammingSearch:
        """Return this search with the lowest-cost ``blocks`` or ``parts`` for ``n_distinct`` fingerprints.

        Covering codes are considered only for keys as long as three blocks or more. At the default radius, the code
        uses 157 tables with keys of about 22 bits, whereas 19 blocks need 969 tables for 20 bits. From about
        250 million fingerprints, it uses 766 tables with 32-bit keys.
        """
        if self.blocks or self.parts:
            return self
        covering_searches = (
            replace(self, parts=parts) for parts in self._possible_parts()
        )
        candidates = (
            search
            for search in covering_searches
            if search._key_bits() >= 3 * VECTOR_BITS / (self.radius + 3)
        )
        return min(
            [self.sized_for(n_distinct), *candidates],
            key=lambda search: search._cost(n_distinct),
        )

    def sized_for(self, n_distinct: int) -> HammingSearch:
        """Return this search with the block count that minimises the cost of inserts and comparisons.

        Keys span at least two blocks where possible, since fingerprints from one language are far from uniform.
        At the default radius, keys grow to three blocks at about 3 million fingerprints and four at 140 million.
        """
        if self.blocks or self.parts:
            return self
        min_blocks = min(self.radius + 2, VECTOR_BITS)
        block_counts = (
            blocks
            for blocks in range(min_blocks, VECTOR_BITS + 1)
            if math.comb(blocks, self.radius) <= MAX_TABLES
        )
        return min(
            (replace(self, blocks=blocks) for blocks in block_counts),
            key=lambda search: search._cost(n_distinct),
        )

    def pairs(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return each pair of distinct neighbouring fingerprints once, as ``fingerprint``, ``other``, ``distance``."""
        matches, ring_index = self._search(self._classes(fingerprints_df))
        if ring_index:
            matches = matches.unionByName(ring_index.neighbours(with_certain=True))
        matches = matches.select("own", explode("near").alias("other"))
        left, right = col("own"), col("other")
        return matches.select(
            to_hex(left.high, left.low).alias("fingerprint"),
            to_hex(right.high, right.low).alias("other"),
            distance(left, right).alias("distance"),
        ).filter("fingerprint < other")

    def annotate(self, fingerprints_df: DataFrame) -> DataFrame:
        """Add the near-duplicate columns ``n_near`` and ``first_near_id``.

        ``n_near`` counts the other rows within the radius. ``first_near_id`` is the minimum ``doc_id`` among those rows
        and the row itself. ``fingerprints_df`` needs ``doc_id`` and ``fingerprint``, and should be cheap to rescan.
        """
        distinct_df = self._classes(fingerprints_df)
        matches, ring_index = self._search(distinct_df)
        match_counts = _aggregate_matches(matches)
        if ring_index:
            ring_counts = _aggregate_matches(ring_index.neighbours(with_certain=False))
            match_counts = match_counts.unionByName(ring_counts).unionByName(
                ring_index.certain_totals()
            )
        match_counts = match_counts.withColumn(
            "fingerprint", to_hex(col("own.high"), col("own.low"))
        ).drop("own")
        totals = distinct_df.unionByName(match_counts).groupBy("fingerprint")
        totals = totals.agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
        annotated = lookup_join(
            fingerprints_df.drop("n_near", "first_near_id"),
            materialize(totals, "near"),
            ["fingerprint"],
            "left",
        )
        return annotated.fillna(0, "n_near")

    def _classes(self, fingerprints_df: DataFrame) -> DataFrame:
        grouped = fingerprints_df.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint"
        )
        return materialize(
            grouped.agg(count("*").alias("copies"), F.min("doc_id").alias("first_id")),
            "classes",
        )

    def _search(
        self, distinct_df: DataFrame
    ) -> tuple[DataFrame, PivotRingIndex | None]:
        """Return the hash table matches and, if there is a large cluster, a ring index covering all other matches."""
        pivots = elect_hubs(distinct_df, self.radius, SHARD_FINGERPRINTS)
        ring_index = (
            PivotRingIndex(distinct_df, pivots, self.radius) if pivots else None
        )
        return (
            self._neighbours(ring_index.outside if ring_index else distinct_df),
            ring_index,
        )

    def _neighbours(self, distinct_df: DataFrame) -> DataFrame:
        """Return rows of a fingerprint (``own``) and some of its neighbours (``near``), listing each neighbour once."""
        if not (self.blocks or self.parts):
            return self.cheapest_for(distinct_df.count())._neighbours(distinct_df)
        key_mask = _masks_to_vectors(self._masks())[col("table")]

        def is_new_neighbour(query: Column, candidate: Column) -> Column:
            def differs(mask: Column) -> Column:
                high, low = (
                    query[half].bitwiseXOR(candidate[half]).bitwiseAND(mask[half])
                    for half in HALF_FIELDS
                )
                return high.bitwiseOR(low) != 0

            is_first_collision = self._has_not_met(differs) & ~differs(key_mask)
            hamming_distance = distance(query, candidate)
            return (
                (hamming_distance <= self.radius)
                & is_first_collision
                & (hamming_distance > 0)
            )

        def has_later_neighbour(query: Column, position: Column) -> Column:
            return exists(
                F.slice("members", position + 2, size("members")),
                partial(is_new_neighbour, query),
            )

        def attach_neighbours(query: Column) -> Column:
            return struct(
                query.alias("own"),
                F.filter("others", partial(is_new_neighbour, query)).alias("near"),
            )

        # Nearly all tiles contain no matches, and comparing each unordered pair once is enough to prune them.
        tiles = self._tiles(
            distinct_df, has_pair=size(F.filter("members", has_later_neighbour)) > 0
        )
        return tiles.select(
            inline(
                F.filter(
                    transform("members", attach_neighbours), lambda x: size(x.near) > 0
                )
            )
        )

    def _has_not_met(self, differs: Callable[[Column], Column]) -> Column:
        """Check that a pair colliding in this ``table`` did not collide in any earlier table."""
        if self.parts:
            return forall(
                F.slice(_masks_to_vectors(self._masks()), 1, col("table")), differs
            )
        # A pair that matches on a block this table skips has already collided in an earlier table.
        masks = _masks_to_vectors(self._mask([block]) for block in range(self.blocks))
        skipped_blocks = [
            [block for block in range(table[-1]) if block not in table]
            for table in self._tables()
        ]
        return forall(
            nested_array_literal(skipped_blocks, "array<array<int>>")[col("table")],
            lambda block: differs(masks[block]),
        )

    def _tiles(
        self, distinct_df: DataFrame, has_pair: Column | None = None
    ) -> DataFrame:
        """Split each bucket of a ``table`` into tiles: bounded ``members`` and ``others`` arrays covering all pairs.

        Most buckets fit in one tile with two identical arrays. Such a tile is dropped in the task that built it unless
        ``has_pair`` is true. Only the remaining tiles and the shards of hot buckets are materialised and redistributed,
        so the hash tables are built just once.
        """
        # A window sorts the many small buckets once; a groupBy would sort and serialise them twice.
        bucket_window = Window.partitionBy("key", "lead", "table").orderBy("table")
        unbounded_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        buckets = self._entries(distinct_df).select(
            *("table", "key", count("*").over(unbounded_window).alias("size")),
            (row_number().over(bucket_window) - 1).alias("place"),
            collect_list("own")
            .over(bucket_window.rowsBetween(0, SHARD_FINGERPRINTS - 1))
            .alias("members"),
        )
        buckets = buckets.filter(
            f"size > 1 AND place % {SHARD_FINGERPRINTS} = 0"
        ).selectExpr(
            *("table", "key", "members"),
            *(
                f"place DIV {SHARD_FINGERPRINTS} AS shard",
                f"ceil(size / {SHARD_FINGERPRINTS}) AS shards",
            ),
        )
        buckets = materialize(
            (
                buckets
                if has_pair is None
                else buckets.filter((col("shards") > 1) | has_pair)
            ),
            "shards",
        )

        unsharded = buckets.filter("shards = 1")
        shards = buckets.filter("shards > 1")
        shards = shards.select(
            "table",
            "key",
            "shard",
            expr("explode(sequence(0, shards - 1)) AS facing"),
            "members",
        )
        # Force a sort-merge join, or Spark would decide whether to broadcast from the size before the explode.
        right_shards = shards.toDF("table", "key", "facing", "shard", "others").hint(
            "merge"
        )
        tiles = shards.join(right_shards, ["table", "key", "shard", "facing"])
        tiles = tiles.select("table", "members", "others")
        return tiles.unionByName(
            unsharded.selectExpr("table", "members", "members AS others")
        )

    def _entries(self, distinct_df: DataFrame) -> DataFrame:
        """Return each fingerprint (``own``) with its ``key`` in every ``table``, partitioned by key prefix (``lead``).

        Each fingerprint is shuffled once per prefix, then exploded into the tables that share that prefix.
        """
        masks = self._masks()
        prefix_groups = self._leads()
        tables_by_prefix = [
            [
                {"table": table, "mask": signed_halves(masks[table])}
                for table in table_ids
            ]
            for _, table_ids in prefix_groups
        ]
        tables = nested_array_literal(
            tables_by_prefix, f"array<array<struct<table: int, mask: {VECTOR_SCHEMA}>>>"
        )
        prefix_masks = _masks_to_vectors(bits for bits, _ in prefix_groups)
        # Set an explicit partition count, or AQE would coalesce partitions based on their size before the explode.
        n_partitions = int(
            distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(
            n_partitions, distinct_df.count() * len(masks) // ENTRIES_PER_TASK
        )
        entry_cols = [*HALF_FIELDS, "copies", "first_id"]
        masked_halves = [
            col(half).bitwiseAND(col("mask")[half]) for half in HALF_FIELDS
        ]
        return (
            distinct_df.select(
                from_hex(col("fingerprint"), "copies", "first_id").alias("own")
            )
            .select("own.*")
            .select(*entry_cols, posexplode(prefix_masks).alias("first", "mask"))
            .select(*entry_cols, "first", F.hash("first", *masked_halves).alias("lead"))
            .repartition(n_partitions, "lead")
            .select(*entry_cols, "lead", inline(tables[col("first")]))
            .select(
                struct(*entry_cols).alias("own"),
                "lead",
                "table",
                xxhash64("table", *masked_halves).alias("key"),
            )
        )

    def _possible_parts(self) -> list[int]:
        return [
            parts
            for parts in range(1, self.radius + 2)
            if count_covering_masks(self.radius, parts) <= MAX_TABLES
        ]

    def _key_bits(self) -> float:
        return (
            VECTOR_BITS / self.parts / 2
            if self.parts
            else VECTOR_BITS * (self.blocks - self.radius) / self.blocks
        )

    def _cost(self, n_distinct: int) -> float:
        n_tables = (
            count_covering_masks(self.radius, self.parts)
            if self.parts
            else math.comb(self.blocks, self.radius)
        )
        return n_tables * (ENTRY_COST + n_distinct / 2 ** self._key_bits())

    def _masks(self) -> list[int]:
        """Return the key bitmask of each table."""
        return (
            build_covering_masks(self.radius, self.parts)
            if self.parts
            else list(map(self._mask, self._tables()))
        )

    def _leads(self) -> list[tuple[int, list[int]]]:
        """Return each key prefix mask with the indices of the tables that share it."""
        if self.parts:
            return group_by_common_bits(self._masks(), _LEAD_BITS)
        prefix_groups = [
            (self._mask([first_block]), []) for first_block in range(self.radius + 1)
        ]
        for table_id, table in enumerate(self._tables()):
            prefix_groups[table[0]][1].append(table_id)
        return prefix_groups

    def _tables(self) -> list[tuple[int, ...]]:
        """Return the key blocks of each table, in lexicographic order."""
        return list(combinations(range(self.blocks), self.blocks - self.radius))

    def _mask(self, blocks: Iterable[int]) -> int:
        """Return the bitmask for ``blocks``. Masking out the other bits avoids having to permute the fingerprint."""
        return sum(
            (1 << VECTOR_BITS * (block + 1) // self.blocks)
            - (1 << VECTOR_BITS * block // self.blocks)
            for block in blocks
        )


def _masks_to_vectors(masks: Iterable[int]) -> Column:
    return nested_array_literal(
        list(map(signed_halves, masks)), f"array<{VECTOR_SCHEMA}>"
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    copies_expr = (
        "aggregate(near.copies, 0L, (total, copies) -> total + copies) AS copies"
    )
    return matches.selectExpr(
        "own", copies_expr, "array_min(near.first_id) AS first_id"
    )
