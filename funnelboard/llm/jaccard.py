"""Exact Jaccard similarity self-join on word shingles, with connected components over the matching pairs.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Bucket documents by PartEnum signature, so that every similar pair shares a bucket.
3. Merge overlapping buckets into neighbourhoods, so that a text is shuffled once rather than once per pair.
4. Verify each neighbourhood in tiles of bounded size, each of which returns a spanning forest of its edges.

Candidate pairs are never enumerated. A neighbourhood that does not fit in one tile is oversized. Its members take
linear work if they are connected to its hub or have too many exclusive shingles to match any other member. If many
others remain, additional hubs are selected from them and ``families`` partitions the neighbourhood into one cell
per hub. Only members without a hub, and those on the boundary between two cells, need pairwise block comparisons.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from funnelboard.llm.corpus import deduplicate_by_id, split_by_ids
from funnelboard.llm.families import (
    MEMBER_ROLES,
    SETTLED,
    STRAY,
    elect_hubs,
    build_adjacency_matrix,
    assign_members_to_cells,
)
from funnelboard.llm.partenum import PartEnum, build_shingle_set
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.operators.graphs import connected_components
from funnelboard.operators.skew import MAX_HOT_KEYS, fits_broadcast, lookup_join
from funnelboard.scratch import materialize

# Target block size, in members or bytes of text, whichever limit is reached first.
BLOCK_MEMBERS = 128
BLOCK_BYTES = 4 << 20
# A bucket is hot if it has SAMPLED_MEMBERS or more in a 1-in-SCOUT_EVERY sample. This only affects row routing.
SCOUT_EVERY = 32
SAMPLED_MEMBERS = 3
# Number of blocks of unattached members sampled to select additional hubs. This also only affects row routing.
HUB_SELECTION_BLOCKS = 2

_MAX_MATRIX_CELLS = 1 << 22
_EDGE_SCHEMA = (
    "hood long, doc_id long, partner_id long, similarity double, root_id long"
)
_ASSIGNMENT_SCHEMA = "hood long, doc_id long, hub long, role int, need long, reach long"
_SHINGLE_SUMMARY_SCHEMA = "hood long, shard long, shingles array<bigint>, holders array<bigint>, sizes array<bigint>"
_CANONICAL_PAIR_EXPRS = (
    "least(doc_id, partner_id) AS doc_id",
    "greatest(doc_id, partner_id) AS partner_id",
)


@dataclass(frozen=True)
class SimilarityGroups:
    """The result of a similarity join.

    Attributes:
        members: One row per document, with ``doc_id``, ``n_shingles``, ``twin_id`` (the smallest id with an
            identical shingle set) and ``component_id`` (the smallest id in its connected component).
        links: Verified edges between representative documents (``doc_id``, ``partner_id``, ``similarity``).
            Contains enough edges to connect every component, or all edges if ``every_link`` is set.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    A text that is null or has no words has an empty set and matches nothing. Texts are compared in full,
    regardless of length, using 64-bit shingle hashes. Rows are deduplicated by ``doc_id``, keeping the maximum
    text, and rows with a null ``doc_id`` are excluded. Other columns are ignored.

    Connected components need only a subset of the edges. Set ``every_link`` to return all edges between distinct
    shingle sets; their number can be quadratic in the size of a near-duplicate group.
    """

    width: int = 5
    percent: int = 80
    every_link: bool = False

    def groups(self, docs: DataFrame) -> SimilarityGroups:
        """Return each document's connected component and the edges that form the components."""
        text = coalesce(col("text"), lit("")).cast("binary").alias("text")
        docs = deduplicate_by_id(
            docs.where("doc_id IS NOT NULL").select(col("doc_id").cast("long"), text)
        )
        representatives = materialize(self._twins(docs), "shingle-sets")
        _, distinct_docs = split_by_ids(
            docs, representatives.where("doc_id <> twin_id")
        )
        edges = self._verified(
            docs, _assign_neighbourhoods(self._buckets(distinct_docs))
        )

        components = materialize(
            connected_components(edges.selectExpr("doc_id AS a", "root_id AS b")),
            "components",
        )
        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        component_ids = lookup_join(components, min_ids, ["component"]).selectExpr(
            "node AS twin_id", "smallest"
        )
        members = lookup_join(
            representatives, component_ids, ["twin_id"], "left", components.count()
        )
        return SimilarityGroups(
            members.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(smallest, twin_id) AS component_id",
                "twin_id",
            ),
            edges.selectExpr(*_CANONICAL_PAIR_EXPRS, "similarity").distinct(),
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the ``members`` from ``groups`` with ``n_links``, the number of other documents each one matches."""
        result = replace(self, every_link=True).groups(docs)
        members = materialize(result.members, "members")
        copy_counts = materialize(
            members.groupBy(col("twin_id").alias("other")).count(), "copies"
        )
        directed_edges = result.links.selectExpr(
            "stack(2, doc_id, partner_id, partner_id, doc_id) AS (twin_id, other)"
        )
        neighbour_counts = lookup_join(directed_edges, copy_counts, ["other"]).select(
            "twin_id", "count"
        )
        totals = neighbour_counts.union(
            copy_counts.selectExpr("other", "count - 1")
        ).groupBy("twin_id")
        return lookup_join(
            members,
            materialize(totals.agg(F.sum("count").alias("n_links")), "link-counts"),
            ["twin_id"],
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, plus all rows with a null id."""
        docs = deduplicate_by_id(docs)
        _, deduplicated = split_by_ids(
            docs, self.groups(docs).members.where("doc_id <> component_id")
        )
        return deduplicated

    def _twins(self, docs: DataFrame) -> DataFrame:
        def compute_fingerprint(text: bytes) -> tuple[int, bytes]:
            shingles = build_shingle_set(text, self.width)
            return len(shingles), xxh3_128_digest(shingles)

        fingerprints = with_udf_columns(
            docs, compute_fingerprint, "n_shingles long, digest binary", col("text")
        )
        fingerprints = materialize(fingerprints.drop("text"), "set-digests")
        duplicate_digests = (
            fingerprints.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .where("copies > 1")
        )
        duplicate_digests = materialize(
            duplicate_digests, "repeated-sets", max_rows=fingerprints.count()
        )
        joined = lookup_join(fingerprints, duplicate_digests, ["digest"], "left")
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS twin_id"
        )

    def _buckets(self, docs: DataFrame) -> DataFrame:
        """Return the buckets of each ``doc_id``, keyed by a member id (``lead``), with their total size (``company``).

        Similar documents share at least ``quorum`` signatures, so each can drop its ``quorum - 1`` largest buckets
        and the pair will still share one. This prunes most buckets that are caused only by boilerplate.
        """
        scheme = PartEnum(self.percent)

        def compute_signatures(text: bytes) -> tuple[np.ndarray, int]:
            return scheme.signatures(build_shingle_set(text, self.width))

        def explode_signatures(df: DataFrame) -> DataFrame:
            df = with_udf_columns(
                df,
                compute_signatures,
                "signatures array<bigint>, quorum int",
                col("text"),
            )
            return df.select(
                "doc_id",
                "quorum",
                explode(coalesce("signatures", array())).alias("signature"),
            )

        bucket_estimates = (
            explode_signatures(docs.where(xxhash64("doc_id") % SCOUT_EVERY == 0))
            .groupBy("signature")
            .agg(
                F.min("doc_id").alias("lead"), (count("*") * SCOUT_EVERY).alias("size")
            )
            .where(col("size") >= SAMPLED_MEMBERS * SCOUT_EVERY)
        )
        hot_buckets = broadcast(
            materialize(
                bucket_estimates.orderBy(desc("size"), "signature").limit(MAX_HOT_KEYS),
                "large",
            )
        )

        # Hot buckets get their lead and size from the broadcast, so their rows can be salted across all tasks.
        salted_key = when(isnull("lead"), col("signature")).otherwise(
            xxhash64("signature", "doc_id")
        )
        bucket_window = Window.partitionBy("spread")
        shared_buckets = (
            explode_signatures(docs)
            .join(hot_buckets, "signature", "left")
            .select("doc_id", "quorum", "lead", "size", salted_key.alias("spread"))
            .select(
                "doc_id",
                "quorum",
                coalesce("lead", F.min("doc_id").over(bucket_window)).alias("lead"),
                coalesce("size", count("*").over(bucket_window)).alias("size"),
            )
            .where("size > 1")
        )
        size_window = Window.partitionBy("doc_id").orderBy(desc("size"), "lead")
        retained = shared_buckets.withColumn(
            "place", row_number().over(size_window)
        ).where("place >= quorum")
        return materialize(
            retained.groupBy("doc_id", "lead").agg(F.sum("size").alias("company")),
            "buckets",
        )

    def _verified(self, docs: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
        """Return the verified edges in each neighbourhood, first comparing each block with itself and the hub."""
        candidates, _ = split_by_ids(docs, neighbourhoods)
        row_count = neighbourhoods.count()
        assignments = (
            broadcast(neighbourhoods) if fits_broadcast(row_count) else neighbourhoods
        )
        members = materialize(candidates.join(assignments, "doc_id"), "candidates")
        hub = max_by("doc_id", struct("company", "doc_id")).alias("hub")
        shard_count = ceil(F.sum(length("text")) / BLOCK_BYTES).alias("shards")
        stats = members.groupBy("hood").agg(
            hub, _count_blocks(lit(True)).alias("blocks"), shard_count
        )
        stats = materialize(stats, "hubs", max_rows=row_count)

        edges = self._verify_tiles(
            _replicate_hubs_to_tiles(
                lookup_join(members, stats, ["hood"]), expr("doc_id = hub")
            )
        )
        oversized = stats.where("blocks > 1")
        if not (oversized_count := oversized.count()):
            return edges
        oversized_members = lookup_join(
            members, oversized, ["hood"], max_rows=oversized_count
        )
        return edges.unionByName(
            self._verify_crowds(oversized_members, edges, oversized_count)
        )

    def _verify_crowds(
        self, members: DataFrame, edges: DataFrame, oversized_count: int
    ) -> DataFrame:
        """Find edges between unattached members (not yet connected to the hub) and the rest of their neighbourhood."""
        attached = edges.selectExpr(
            "hood", "doc_id", "root_id AS hub", "true AS attached"
        ).distinct()
        members = lookup_join(
            members, self._private_shingles(members), ["hood", "doc_id"], "left"
        )
        members = members.where(
            f"size IS NULL OR 100 * (size - private) >= {self.percent}L * size"
        )
        members = lookup_join(
            members, attached, ["hood", "doc_id", "hub"], "left"
        ).fillna(0, "private")
        needs_verification = lit(self.every_link) | expr(
            "attached IS NULL AND doc_id <> hub"
        )
        role = when(needs_verification, STRAY).otherwise(SETTLED).alias("role")
        members = materialize(
            members.select("hood", "hub", "blocks", "doc_id", "text", "private", role),
            "crowds",
        )

        hubs = self._further_hubs(members.where(col("role") == STRAY), oversized_count)
        if hubs is None:
            return self._verify_cells(members)
        multi_hub_keys = hubs.select("hood").distinct()
        single_hub, multi_hub = (
            lookup_join(members, multi_hub_keys, ["hood"], how, oversized_count)
            for how in ("left_anti", "left_semi")
        )
        multi_hub = lookup_join(
            multi_hub, hubs.withColumn("elected", lit(True)), ["hood", "doc_id"], "left"
        )
        tiled = _replicate_hubs_to_tiles(
            multi_hub, expr("elected IS NOT NULL OR doc_id = hub")
        )
        cells = multi_hub.select("hood", "doc_id", "text").join(
            self._cell_places(tiled), ["hood", "doc_id"]
        )
        cells = cells.select(
            xxhash64("hood", "hub").alias("hood"), "doc_id", "text", "role"
        )
        return self._verify_tiles(tiled).unionByName(
            self._verify_cells(cells.unionByName(single_hub.select(cells.columns)))
        )

    def _further_hubs(
        self, unattached: DataFrame, oversized_count: int
    ) -> DataFrame | None:
        """Select a hub for each cluster of unattached members, or return None if no hubs are found.

        Only neighbourhoods with more than one block of unattached members are considered.
        """

        def select_hubs(sample: pa.Table) -> list[tuple]:
            hubs = elect_hubs(self._common_shingles(sample), self.percent)
            return [
                (sample["hood"][hub].as_py(), sample["doc_id"][hub].as_py())
                for hub in hubs
            ]

        block_counts = (
            unattached.groupBy("hood")
            .agg(_count_blocks(lit(True)).alias("strays"))
            .where("strays > 1")
        )
        block_counts = materialize(
            block_counts, "stray-blocks", max_rows=oversized_count
        )
        if block_counts.isEmpty():
            return None
        sample = lookup_join(
            unattached, block_counts, ["hood"], max_rows=oversized_count
        ).where(_hash_to_block("strays") < HUB_SELECTION_BLOCKS)
        hubs = materialize(
            _apply_per_group(sample, ["hood"], select_hubs, "hood long, doc_id long"),
            "further-hubs",
        )
        return None if hubs.isEmpty() else hubs

    def _cell_places(self, tiled: DataFrame) -> DataFrame:
        """Return each member's ``role`` in every cell, keyed by ``hub``, that it belongs to or may have a match in."""

        def assign_cells(tile: pa.Table) -> list[tuple]:
            tile = _sort_roots_first(tile)
            neighbourhood_id = tile["hood"][0].as_py()
            ids = tile["doc_id"].to_pylist()
            hub_count = sum(tile["is_root"].to_pylist())
            intersections = self._common_shingles(tile)
            roots = np.arange(len(tile))
            for node, _, root in (
                []
                if self.every_link
                else _build_spanning_forest(
                    build_adjacency_matrix(intersections, self.percent)
                )
            ):
                roots[node] = root
            connected = roots[:, None] == roots[:hub_count]
            tile_assignments = assign_members_to_cells(
                intersections,
                self.percent,
                hub_count,
                tile["private"].to_numpy(),
                connected,
            )
            return [
                (neighbourhood_id, ids[member], ids[hub], *rest)
                for member, hub, *rest in tile_assignments
            ]

        assignments = materialize(
            _apply_per_group(tiled, ["hood", "tile"], assign_cells, _ASSIGNMENT_SCHEMA),
            "cell-places",
        )
        cells = materialize(
            assignments.groupBy("hood", "hub").agg(F.max("reach").alias("farthest")),
            "cells",
        )
        in_range = lookup_join(assignments, cells, ["hood", "hub"]).where(
            "need IS NULL OR need <= farthest"
        )
        return in_range.select("hood", "doc_id", "hub", "role")

    def _verify_cells(self, members: DataFrame) -> DataFrame:
        """Compare ``STRAY`` blocks with each other, and every block with the blocks of a different ``role``."""
        role = col("role")
        block_counts = members.groupBy("hood").agg(
            array([_count_blocks(role == value) for value in MEMBER_ROLES]).alias(
                "sizes"
            )
        )
        # Encode the role in the block id: block_id % len(MEMBER_ROLES) == role.
        block_id = _hash_to_block("filled") * len(MEMBER_ROLES) + role

        def get_partner_blocks(other_role: int) -> Column:
            block_count = col("sizes")[other_role]
            block_ids = sequence(
                lit(other_role),
                block_count * len(MEMBER_ROLES) - 1,
                lit(len(MEMBER_ROLES)),
            )
            return when(
                (block_count > 0) & ((role == STRAY) | (role != other_role)), block_ids
            ).otherwise(array())

        partner_blocks = concat(*map(get_partner_blocks, MEMBER_ROLES))
        tile_ids = transform(
            partner_blocks,
            lambda other: shiftleft(least(block_id, other), 32)
            + greatest(block_id, other),
        )
        with_counts = lookup_join(members, block_counts, ["hood"]).withColumn(
            "filled", col("sizes")[role]
        )
        return self._verify_tiles(
            with_counts.select(
                "*", explode(tile_ids).alias("tile"), (role == SETTLED).alias("is_root")
            )
        )

    def _private_shingles(self, members: DataFrame) -> DataFrame:
        """Return the set ``size`` and exclusive shingle count (``private``) of each member with exclusive shingles.

        A shingle is exclusive if only one member of the neighbourhood contains it. Each block pre-aggregates its
        shingles and emits one row per shard of the hash range.
        """

        def summarize_block(block: pa.Table) -> pa.Table:
            return _summarize_block_shingles(
                block,
                [
                    build_shingle_set(text, self.width)
                    for text in block["text"].to_pylist()
                ],
            )

        exclusive_counts = (
            members.select(
                "hood",
                _hash_to_block("blocks").alias("block"),
                "shards",
                "doc_id",
                "text",
            )
            .groupBy("hood", "block")
            .applyInArrow(summarize_block, _SHINGLE_SUMMARY_SCHEMA)
            .groupBy("hood", "shard")
            .applyInArrow(
                _count_exclusive_shingles,
                "hood long, doc_id long, size long, count long",
            )
            .groupBy("hood", "doc_id", "size")
            .agg(F.sum("count").alias("private"))
        )
        return materialize(
            exclusive_counts, "private-shingles", max_rows=members.count()
        )

    def _verify_tiles(self, tiled: DataFrame) -> DataFrame:
        """Return the edges in each ``tile``, or a spanning forest rooted at ``is_root`` members where possible."""

        def verify_tile(tile: pa.Table) -> list[tuple]:
            tile = _sort_roots_first(tile)
            neighbourhood_id = tile["hood"][0].as_py()
            ids = tile["doc_id"].to_pylist()
            intersections = self._common_shingles(tile)
            unions = (
                intersections.diagonal()[:, None]
                + intersections.diagonal()
                - intersections
            )
            select_edges = (
                _list_all_edges if self.every_link else _build_spanning_forest
            )
            return [
                (
                    neighbourhood_id,
                    ids[node],
                    ids[other],
                    intersections[node, other] / unions[node, other],
                    ids[root],
                )
                for node, other, root in select_edges(
                    build_adjacency_matrix(intersections, self.percent)
                )
            ]

        tiled = tiled.select("hood", "tile", "is_root", "doc_id", "text")
        return materialize(
            _apply_per_group(tiled, ["hood", "tile"], verify_tile, _EDGE_SCHEMA),
            "links",
        )

    def _common_shingles(self, tile: pa.Table) -> np.ndarray:
        return _compute_intersection_sizes(
            [build_shingle_set(text, self.width) for text in tile["text"].to_pylist()]
        )


def _apply_per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], list[tuple]],
    schema_ddl: str,
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(pa.array(func(group), row_type))

    return df.groupBy(keys).applyInArrow(apply, schema)


def _replicate_hubs_to_tiles(members: DataFrame, is_hub: Column) -> DataFrame:
    """Assign each member to its block's ``tile`` and replicate the hubs to every tile."""
    tile_ids = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_hash_to_block("blocks"))
    )
    return members.select("*", explode(tile_ids).alias("tile"), is_hub.alias("is_root"))


def _sort_roots_first(tile: pa.Table) -> pa.Table:
    return tile.take(
        np.lexsort((tile["doc_id"].to_numpy(), ~tile["is_root"].to_numpy()))
    )


def _assign_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Merge buckets into neighbourhoods and return (``hood``, ``doc_id``, ``company``) rows.

    Each bucket is assigned as a whole to the smallest ``lead`` across all of its members' buckets.
    """
    with_min_lead = buckets.withColumn(
        "nearest", F.min("lead").over(Window.partitionBy("doc_id"))
    )
    assignments = with_min_lead.groupBy("lead").agg(
        F.min("nearest").alias("hood"), count("*").alias("members")
    )
    row_count = buckets.count()
    assigned_buckets = lookup_join(
        buckets,
        materialize(
            assignments.where("members > 1"), "bucket-homes", max_rows=row_count
        ),
        ["lead"],
    )
    members = assigned_buckets.groupBy("hood", "doc_id").agg(
        F.sum("company").alias("company")
    )
    return materialize(members, "neighbourhoods", max_rows=row_count)


def _count_blocks(counted: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the rows where ``counted`` is true."""
    weight = least(
        greatest(length("text"), lit(BLOCK_BYTES // BLOCK_MEMBERS)), lit(BLOCK_BYTES)
    )
    return ceil(F.sum(when(counted, weight).otherwise(0)) / BLOCK_BYTES)


def _hash_to_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id", "hood"), col(blocks))


def _summarize_block_shingles(
    block: pa.Table, shingle_sets: list[np.ndarray]
) -> pa.Table:
    """Group a block's distinct shingles by shard, each with the id and set size of a document that contains it.

    The size is 0 if the shingle occurs in more than one document.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles, first_indices, counts = np.unique(
        np.concatenate(shingle_sets), return_index=True, return_counts=True
    )
    flat_columns = {
        "shingles": shingles.view(np.int64),
        "holders": block["doc_id"].to_numpy().repeat(sizes)[first_indices],
        "sizes": np.where(counts == 1, sizes.repeat(sizes)[first_indices], 0),
    }
    shards, starts = np.unique(
        (shingles >> 32) * block["shards"][0].as_py() >> 32, return_index=True
    )
    offsets = np.append(starts, len(shingles)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in flat_columns.items()
    }
    return pa.table(
        {
            "hood": pa.repeat(block["hood"][0], len(shards)),
            "shard": shards.astype(np.int64),
            **list_columns,
        }
    )


def _count_exclusive_shingles(shard: pa.Table) -> pa.Table:
    """Count, per document, the shingles in a shard that occur in no other document."""
    shingles, doc_ids, sizes = (
        shard[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "holders", "sizes")
    )
    _, first_indices, block_counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    exclusive_indices = first_indices[(block_counts == 1) & (sizes[first_indices] > 0)]
    unique_ids, first_per_doc, counts = np.unique(
        doc_ids[exclusive_indices], return_index=True, return_counts=True
    )
    neighbourhood_ids = pa.repeat(shard["hood"][0], len(unique_ids))
    return pa.table(
        {
            "hood": neighbourhood_ids,
            "doc_id": unique_ids,
            "size": sizes[exclusive_indices[first_per_doc]],
            "count": counts,
        }
    )


def _compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose, in column chunks."""
    sizes = [len(shingle_set) for shingle_set in shingle_sets]
    elements = np.concatenate(shingle_sets)
    order = elements.argsort()
    is_duplicate = elements[order[1:]] == elements[order[:-1]]
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    row_indices = np.arange(len(shingle_sets)).repeat(sizes)[
        order[equals_prev | equals_next]
    ]
    column_indices = (~equals_prev[equals_prev | equals_next]).cumsum() - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // len(shingle_sets)
    column_count = column_indices.max(initial=-1) + 1
    for start in range(0, column_count, chunk_size):
        low, high = column_indices.searchsorted([start, start + chunk_size])
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, column_count - start)), np.float32
        )
        incidence[row_indices[low:high], column_indices[low:high] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _build_spanning_forest(linked: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (node, parent, root) for each non-root node, by breadth-first search from each tree's lowest index."""
    unvisited, forest = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if unvisited[root]:
            unvisited[root] = False
            queue = [root]
            for parent in queue:
                children = np.flatnonzero(linked[parent] & unvisited).tolist()
                unvisited[children] = False
                queue += children
                forest += [(child, parent, root) for child in children]
    return forest


def _list_all_edges(linked: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (node, other node, root) for every edge, plus the spanning forest, which maps each node to its root."""
    forest = _build_spanning_forest(linked)
    roots = {node: root for node, _, root in forest}
    return forest + [
        (node, other, roots[node])
        for node, other in np.argwhere(np.tril(linked, -1)).tolist()
    ]
