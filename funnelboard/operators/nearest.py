"""Exact nearest-neighbour search over geographic coordinates, with no distance limit.

Anchors are aggregated into a hierarchical grid. At each level, cells that cannot contain a position's nearest
anchor are pruned, so each position is compared with a few cells per level rather than every anchor in a city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, sqrt, struct

from funnelboard.functions.geo import haversine_metres, to_cartesian
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize

# Subdivisions of a cell per axis at each level. Cells at the finest level are about a millimetre wide.
SPLITS_PER_AXIS = 8
LEVELS = 11
TOP_CELL_DEGREES = 16
# Stop refining and compare anchors directly once no candidate cell contains more than this many.
LEAF_ANCHORS = 64

_AXES = ("x", "y", "z")
_TOLERANCE_M = 1e-6


def find_nearest_anchors(
    places: DataFrame, anchors: DataFrame, margin_m: float = 0.0
) -> DataFrame:
    """Join each distinct ``place`` to the rows of ``anchors`` with the nearest distinct ``anchor``.

    Anchors up to ``margin_m`` further away are also included. ``distance_m`` is always the minimum distance.
    """
    place_window = Window.partitionBy("place")
    frontier = places.select("place", _grid_cell(col("place"), -1).alias("cell"))
    for level in range(LEVELS):
        cells = materialize(_summarize_cells(anchors, level), "cells")
        point = to_cartesian(col("place"))
        axis_distances = (
            greatest(col(f"low_{axis}") - coord, coord - col(f"high_{axis}"), lit(0))
            for axis, coord in zip(_AXES, point)
        )
        # Chord distance ranks anchors in the same order as great-circle distance.
        lower_bound = sqrt(sum(distance**2 for distance in axis_distances))
        upper_bound = sqrt(
            sum(
                (coord - anchor_coord) ** 2
                for coord, anchor_coord in zip(point, to_cartesian(col("example")))
            )
        )
        candidates = (
            lookup_join(
                frontier.selectExpr("place", "cell AS parent"), cells, ["parent"]
            )
            .select(
                "place",
                "cell",
                "anchors",
                lower_bound.alias("at_least"),
                upper_bound.alias("at_most"),
            )
            .withColumn(
                "reach", F.min("at_most").over(place_window) + margin_m + _TOLERANCE_M
            )
        )
        frontier = materialize(
            candidates.filter("at_least <= reach").select("place", "cell", "anchors"),
            "frontier",
        )
        if frontier.filter(col("anchors") > LEAF_ANCHORS).isEmpty():
            break

    indexed_anchors = anchors.withColumn("cell", _grid_cell(col("anchor"), level))
    return (
        lookup_join(frontier.select("place", "cell"), indexed_anchors, ["cell"])
        .withColumn("own_m", haversine_metres(col("place"), col("anchor")))
        .withColumn("distance_m", F.min("own_m").over(place_window))
        .filter(col("own_m") <= col("distance_m") + margin_m)
        .select("place", *anchors.columns, "distance_m")
    )


def _grid_cell(place: Column, level: int) -> Column:
    """Return the grid cell containing ``place``. Level -1 is a single cell covering the whole earth."""
    degrees = TOP_CELL_DEGREES / SPLITS_PER_AXIS**level if level >= 0 else 1024
    return struct(
        *(floor((place[name] + 180) / degrees).alias(name) for name in ("lon", "lat"))
    )


def _summarize_cells(anchors: DataFrame, level: int) -> DataFrame:
    """Return each non-empty cell with its parent, anchor count, a representative anchor and the anchors' bounding box."""
    anchor = col("anchor")
    bbox_aggs = [
        agg_func(coord).alias(f"{side}_{axis}")
        for axis, coord in zip(_AXES, to_cartesian(anchor))
        for side, agg_func in (("low", F.min), ("high", F.max))
    ]
    cells = anchors.groupBy(
        _grid_cell(anchor, level - 1).alias("parent"),
        _grid_cell(anchor, level).alias("cell"),
    )
    return cells.agg(
        count("*").alias("anchors"), F.min(anchor).alias("example"), *bbox_aggs
    )
