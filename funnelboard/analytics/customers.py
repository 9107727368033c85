"""Customer analytics: reorder chains, identity resolution, early churn and demand hotspots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    struct,
    when,
)

from funnelboard.columns import TERMINATE
from funnelboard.functions.clock import (
    follows_within,
    truncate_to_month,
    format_year_month,
    seconds_between,
)
from funnelboard.functions.geo import parse_degree_hundredths, is_placeholder_position
from funnelboard.functions.labels import is_non_empty
from funnelboard.operators.funnel import filter_in_scope
from funnelboard.operators.graphs import (
    connected_components,
    build_shared_key_edges,
    find_roots,
)
from funnelboard.operators.skew import SlicedWindow, lookup_join, salt, group_aggregate
from funnelboard.scratch import materialize
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

MIN_PHONE_DIGITS = 8

# Cell id = column * stride + row. The stride exceeds the grid height in cells, so ids sort
# in (column, row) order and neighbouring cells are at fixed offsets.
_GRID_COLUMN_STRIDE = 100_000


def compute_churn_by_channel(
    orders: DataFrame, spec: ReportSpec, within: timedelta
) -> DataFrame:
    """Count services terminated ``within`` the given time of first activation, by activation month and channel."""
    completed_orders = orders.filter(
        is_non_empty(col("service_id")) & col("ps_ts").isNotNull()
    )
    first_activation = F.min(
        struct("ps_ts", col("channel_name").isNull(), "channel_name")
    )
    activations = materialize(
        filter_in_scope(completed_orders, spec)
        .groupBy("service_id")
        .agg(first_activation.alias("first"))
        .select("service_id", "first.ps_ts", "first.channel_name"),
        "activations",
    )
    terminations = completed_orders.filter(col("order_type") == TERMINATE).select(
        "service_id", col("ps_ts").alias("ended")
    )
    churned = (
        lookup_join(terminations, activations, ["service_id"])
        .filter(
            (col("ended") > col("ps_ts")) & follows_within("ps_ts", "ended", within)
        )
        .groupBy(*activations.columns)
        .agg(F.min("ended").alias("ended"))
    )
    # After the union, every service has one row with a null ``ended``; churned services have a second with it set.
    return (
        activations.unionByName(churned, allowMissingColumns=True)
        .groupBy(truncate_to_month("ps_ts").alias("month"), "channel_name")
        .agg(
            count_if(col("ended").isNull()).alias("activated"),
            count("ended").alias("churned"),
            avg(seconds_between("ps_ts", "ended").cast("double")).alias("mean_seconds"),
        )
        .select(
            format_year_month("month").alias("periode"),
            "channel_name",
            "activated",
            "churned",
            (col("churned") / col("activated")).alias("churn_rate"),
            (col("mean_seconds") / timedelta(days=1).total_seconds()).alias(
                "mean_days"
            ),
        )
    )


def early_churn(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return early churn of new services (within 30 days by default) by month and channel, as a sales quality metric."""
    return compute_churn_by_channel(Tables(spark, data_dir).orders, spec, within)


def resolve_reorder_chains(orders: DataFrame) -> DataFrame:
    """Resolve each order's root order (first attempt), attempt number and chain size.

    An order that references itself or a purged order is a root. An order whose chain leads into a cycle is flagged
    ``looped`` and gets null for all three values. Only reorders are included in the graph traversal.
    """
    nodes = materialize(
        orders.filter(col("order_id").isNotNull())
        .groupBy(col("order_id").alias("node"))
        .agg(F.min("order_id_prev").alias("parent")),
        "attempts",
    )
    edges = lookup_join(
        nodes.filter("parent <> node"), nodes.selectExpr("node AS parent"), ["parent"]
    )
    root_window = SlicedWindow.unordered(["root"], "node")
    retries = materialize(
        root_window.add(find_roots(edges), retries=group_aggregate(F.sum, lit(1))),
        "attempts",
    )
    # A root has no parent edge, so its chain size is taken from its direct children.
    roots = (
        retries.filter("steps = 1")
        .selectExpr("root AS node", "root", "0L AS steps", "retries")
        .distinct()
    )
    return (
        nodes.join(retries.unionByName(roots), "node", "left")
        .withColumn("looped", col("retries").isNotNull() & col("root").isNull())
        .selectExpr(
            "node AS order_id",
            "IF(looped, NULL, coalesce(root, node)) AS root_order_id",
            "IF(looped, NULL, int(coalesce(steps, 0) + 1)) AS attempt_no",
            "IF(looped, NULL, coalesce(retries, 0) + 1) AS chain_orders",
            "looped",
        )
    )


def reorder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order back to its first attempt to show how many attempts a sale takes."""
    return resolve_reorder_chains(Tables(spark, data_dir).orders)


def cluster_orders(orders: DataFrame) -> DataFrame:
    """Cluster orders by customer, using connected components over shared service ids, accounts and phone numbers.

    Phone numbers are normalized to digits. Those that are too short or repeat a single digit are ignored as
    placeholders. The cluster id is the smallest ``order_id`` in the cluster.
    """
    identifiers = ["service_id", "customer_account_id", "no_handphone"]
    nodes = orders.filter(col("order_id").isNotNull()).select(
        col("order_id").alias("node"), *identifiers
    )
    digits = col("no_handphone")
    is_valid_phone = (length(digits) >= MIN_PHONE_DIGITS) & (
        replace(digits, digits.substr(1, 1)) != ""
    )
    node_identifiers = (
        nodes.withColumn("no_handphone", regexp_replace("no_handphone", "[^0-9]", ""))
        .distinct()
        .select(
            "node",
            salt("node", *identifiers).alias("part"),
            posexplode(
                array("service_id", "customer_account_id", when(is_valid_phone, digits))
            ).alias("kind", "value"),
        )
        .filter(is_non_empty(col("value")))
    )
    clusters = SlicedWindow.unordered(["component"], "node").add(
        connected_components(
            build_shared_key_edges(node_identifiers, ["value", "kind"], "part")
        ),
        least=group_aggregate(F.min, col("node")),
        size=group_aggregate(F.sum, lit(1)),
    )
    return (
        nodes.select("node")
        .distinct()
        .join(clusters, "node", "left")
        .selectExpr(
            "node AS order_id",
            "coalesce(least, node) AS cluster_id",
            "coalesce(size, 1) AS cluster_orders",
        )
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders by customer to distinguish new customers from returning ones."""
    return cluster_orders(Tables(spark, data_dir).orders)


def find_hotspots(sales: DataFrame, min_rows: int) -> DataFrame:
    """Cluster 0.01-degree grid cells with at least ``min_rows`` orders into hotspots by side or corner adjacency.

    A hotspot is identified by its minimum (x, y) cell. Invalid coordinates and the (0, 0) placeholder are excluded.
    """
    cells = materialize(
        sales.filter(~is_placeholder_position())
        .groupBy(
            parse_degree_hundredths(col("longitude"), 180).alias("cell_x"),
            parse_degree_hundredths(col("latitude"), 90).alias("cell_y"),
        )
        .agg(count("*").alias("order_rows"))
        .dropna()
        .filter(col("order_rows") >= min_rows)
        .withColumn(
            "node", col("cell_x").cast("long") * _GRID_COLUMN_STRIDE + col("cell_y")
        ),
        "cells",
    )
    forward_neighbours = [
        col("node") + offset
        for offset in (
            1,
            _GRID_COLUMN_STRIDE - 1,
            _GRID_COLUMN_STRIDE,
            _GRID_COLUMN_STRIDE + 1,
        )
    ]
    candidate_edges = cells.select(
        col("node").alias("a"), explode(array(*forward_neighbours)).alias("b")
    )
    components = connected_components(
        candidate_edges.join(cells.selectExpr("node AS b"), "b", "left_semi")
    )
    hotspots = SlicedWindow.unordered(["component"], "node").add(
        cells.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        ),
        least=group_aggregate(F.min, struct("cell_x", "cell_y")),
        hotspot_cells=group_aggregate(F.sum, lit(1)),
        hotspot_rows=group_aggregate(F.sum, col("order_rows")),
    )
    hotspot_id_exprs = ["least.cell_x AS hotspot_x", "least.cell_y AS hotspot_y"]
    return hotspots.selectExpr(
        "cell_x",
        "cell_y",
        "order_rows",
        *hotspot_id_exprs,
        "hotspot_cells",
        "hotspot_rows",
    )


def demand_hotspots(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    min_rows: int = 3,
) -> DataFrame:
    """Return contiguous areas of high order density, regardless of territory boundaries."""
    return find_hotspots(
        filter_in_scope(Tables(spark, data_dir).orders, spec), min_rows
    )
