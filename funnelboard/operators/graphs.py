"""Iterative graph algorithms that handle any depth in a logarithmic number of passes.

Each pass is materialized to shared scratch storage, so losing an executor costs at most one pass. Joins use
``skew.lookup_join``, and a node's neighbours are never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lit,
    min_by,
    row_number,
    when,
    xxhash64,
)

from funnelboard.operators.skew import fits_broadcast, lookup_join
from funnelboard.scratch import materialize


def find_roots(links: DataFrame) -> DataFrame:
    """Find the ``root`` and its distance in ``steps`` for each (``node``, ``parent``) link by pointer jumping.

    Each node has at most one parent; roots have none. Both outputs are null if the path leads to a cycle.
    Each pass doubles the distance covered, so once a pass resolves no new nodes, the rest all lead to cycles.
    """
    initial_state = links.selectExpr(
        "node", "parent AS ancestor", "1L AS steps", "false AS rooted"
    )
    state = materialize(initial_state, "links")
    node_count = state.count()
    unresolved_count = node_count
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        ancestors = state.toDF("ancestor", "next_ancestor", "next_steps", "next_rooted")
        updated = lookup_join(
            state.filter("NOT rooted"), ancestors, ["ancestor"], "left", node_count
        ).selectExpr(
            "node",
            "coalesce(next_ancestor, ancestor) AS ancestor",
            "steps + coalesce(next_steps, 0) AS steps",
            "coalesce(next_rooted, true) AS rooted",
        )
        state = materialize(updated.unionByName(state.filter("rooted")), "links")
        unresolved_count, prev_unresolved_count = (
            state.filter("NOT rooted").count(),
            unresolved_count,
        )
    return state.selectExpr(
        "node", "IF(rooted, ancestor, NULL) AS root", "IF(rooted, steps, NULL) AS steps"
    )


def build_shared_key_edges(
    members: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``node`` values that share ``keys``, at most one per input row.

    Nodes link to the smallest node in their salt bucket, and those hubs link to the smallest hub in the group.
    """
    salted_window = Window.partitionBy(*keys, salt_column).orderBy("node")
    non_hub_salt = when(row_number().over(salted_window) > 1, col(salt_column))
    return (
        members.withColumns(
            {"hub": first("node").over(salted_window), salt_column: non_hub_salt}
        )
        .select(col("node").alias("a"), first("hub").over(salted_window).alias("b"))
        .filter("a <> b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the (``a``, ``b``) edges with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each node merges into the neighbour with the smallest hash, shrinking the graph by a constant
    factor per pass regardless of its diameter. Fully contracted components are excluded from later passes.
    """
    edges = materialize(_deduplicate_edges(edges), "edges")
    contractions: list[tuple[DataFrame, int]] = []
    while max_nodes := 2 * edges.count():
        leaders = materialize(
            _select_leaders(edges, pass_no=len(contractions)),
            "leaders",
            max_rows=max_nodes,
        )
        contractions.append((leaders, max_nodes))
        for endpoint in ("a", "b"):
            edges_with_leader = lookup_join(
                edges, leaders.toDF(endpoint, "leader"), [endpoint], max_rows=max_nodes
            )
            edges = edges_with_leader.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        edges = materialize(_deduplicate_edges(edges), "edges", max_rows=max_nodes)

    components = edges.toDF("node", "component")
    max_component_rows = 0
    for leaders, max_nodes in reversed(contractions):
        joined = lookup_join(
            leaders,
            components.toDF("leader", "component"),
            ["leader"],
            "left",
            max_component_rows,
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
        max_component_rows = max_nodes
        if not fits_broadcast(max_component_rows):
            components = materialize(components, "components")
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the node with the smallest rank key among itself and its neighbours.

    Each ranking is used for two passes, enough to contract a hub of any degree. The first ranking is by node
    ID, which contracts the groups from ``build_shared_key_edges`` directly into their hubs.
    """

    def rank_key(column: str) -> Column:
        return col(column) if pass_no < 2 else xxhash64(lit(pass_no // 2), column)

    candidate_leader = when(rank_key("a") <= rank_key("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), candidate_leader.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", rank_key("leader")).alias("leader"))
    )
