"""Join order counts to the territory hierarchy.

The STO code is the only join key. It must match exactly, and null codes never match. Orders are aggregated
upstream, so both sides of the join are about the size of the hierarchy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, lit

from funnelboard.columns import COUNT_COLUMNS, HIERARCHY_COLUMNS


def get_distinct_paths(territory: DataFrame, region: str | None = None) -> DataFrame:
    """Return the distinct (branch, WOK, STO) paths, optionally filtered to one region."""
    filtered_df = (
        territory if region is None else territory.filter(col("regional") == region)
    )
    return filtered_df.select(*HIERARCHY_COLUMNS).distinct()


def find_idle_paths(paths: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the paths whose STO has no row in ``sales``."""
    return paths.join(sales.select("sto").distinct(), "sto", "left_anti").select(
        *HIERARCHY_COLUMNS
    )


def zero_fill(counts: DataFrame, paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-count row for each path whose STO is missing from ``counts``, so its targets are still included.

    ``idle`` flags the added rows. If ``by`` is given, both inputs must have those columns and missing STOs are
    detected per group. A window is used because an anti-join would aggregate the orders a second time.
    """
    zero_counts = paths.selectExpr(
        "*", *(f"0L AS {name}" for name in COUNT_COLUMNS), "true AS idle"
    )
    combined_df = counts.withColumn("idle", lit(False)).unionByName(zero_counts)
    return (
        combined_df.withColumn(
            "_no_sales", bool_and("idle").over(Window.partitionBy(*by, "sto"))
        )
        .filter(~col("idle") | col("_no_sales") | col("sto").isNull())
        .drop("_no_sales")
    )


def join_territory(counts: DataFrame, territory: DataFrame) -> DataFrame:
    """Add ``territory_branch``, ``territory_wok`` and ``territory_sto`` from the hierarchy across all regions.

    Rows with an unmatched STO are kept with nulls. An STO with two paths produces two rows and is double-counted;
    ``quality.audits`` detects these cases.
    """
    paths = get_distinct_paths(territory).toDF(
        *(f"territory_{name}" for name in HIERARCHY_COLUMNS)
    )
    return counts.join(paths, col("sto") == col("territory_sto"), "left")
