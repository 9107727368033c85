"""Queries for scorecards and related territory metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping, lit, when

from funnelboard.columns import MILESTONES, HIERARCHY_COLUMNS
from funnelboard.functions.numbers import percent
from funnelboard.operators.funnel import (
    compute_daily_counts,
    compute_funnel_counts,
    get_region_sales,
    sum_aggs,
    with_report_columns,
)
from funnelboard.operators.scorecard import (
    LEVELS,
    sort_by_hierarchy,
    select_level,
    score,
    build_scorecards,
)
from funnelboard.operators.targets import compute_wok_targets
from funnelboard.operators.territory import (
    find_idle_paths,
    get_distinct_paths,
    zero_fill,
)
from funnelboard.settings import DEFAULT_DAY, DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables


def cards_for(
    tables: Tables,
    days: Sequence[date],
    spec: ReportSpec,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Build the scorecards (see ``operators.scorecard``) for ``days`` from the source tables."""
    return build_scorecards(
        tables.orders, tables.territory, tables.targets, days, spec, levels
    )


def get_nationwide_sales(orders: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return sales for all regions, normalizing the report region's aliases to ``spec.regional``."""
    region = when(col("region").isin(*spec.region_labels), spec.regional).otherwise(
        col("region")
    )
    return with_report_columns(
        orders.filter(col("order_type") == spec.order_type), spec
    ).withColumn("region", region)


def wok_scorecard(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each WOK's funnel counts by product segment for ``day``, with targets and attainment."""
    return sort_by_hierarchy(
        select_level(cards_for(Tables(spark, data_dir), [day], spec, ["wok"]), "wok")
    )


def branch_scorecard(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the ``wok_scorecard`` measures for each branch. Targets are rounded and zeroed at branch level."""
    return sort_by_hierarchy(
        select_level(
            cards_for(Tables(spark, data_dir), [day], spec, ["branch"]), "branch"
        )
    )


def all_region_scorecards(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build the WOK scorecard for every region in the territory table, in a single scan of the orders."""
    tables = Tables(spark, data_dir)
    regional = col("regional")
    paths = tables.territory.filter(
        (regional == spec.regional) | ~regional.isin(*spec.region_labels)
    ).distinct()
    sales = get_nationwide_sales(tables.orders, spec).withColumnRenamed(
        "region", "regional"
    )
    counts = compute_funnel_counts(sales, ["regional", *HIERARCHY_COLUMNS], day).join(
        paths.select("regional").distinct(), "regional"
    )
    filled_counts = zero_fill(counts, paths, by=["regional"]).withColumn(
        "business_date", lit(day)
    )
    scorecards = score(
        filled_counts,
        tables.territory,
        tables.targets,
        ["wok"],
        by=["regional", "business_date"],
    )
    return select_level(scorecards, "wok", by=["regional"])


def idle_territories(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the region's STOs that have never had a sale."""
    tables = Tables(spark, data_dir)
    return find_idle_paths(
        get_distinct_paths(tables.territory, spec.regional),
        get_region_sales(tables.orders, spec),
    )


def target_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up string-typed STO targets to integer daily targets per WOK, month and day type."""
    tables = Tables(spark, data_dir)
    return compute_wok_targets(tables.territory, tables.targets)


def funnel_conversion(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute daily PS as a percentage of IO and of RE, at region, branch and WOK level.

    A rate can exceed 100% because the milestones on a given day mostly belong to different orders.
    """
    counts = compute_daily_counts(
        get_region_sales(Tables(spark, data_dir).orders, spec), LEVELS, MILESTONES
    )
    return (
        counts.withColumn("region", lit(spec.total_label))
        .unpivot(
            ["business_date", *MILESTONES], ["region", *LEVELS], "level", "territory"
        )
        .groupBy("business_date", "level", "territory")
        .agg(*sum_aggs(MILESTONES))
        .withColumns(
            {"ps_per_io": percent("ps", "io"), "ps_per_re": percent("ps", "re")}
        )
    )


def volume_rank(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rank STOs and branches by all-time sales count; ties share a rank and leave a gap."""
    sales_per_sto = (
        get_region_sales(Tables(spark, data_dir).orders, spec)
        .groupBy(*HIERARCHY_COLUMNS)
        .count()
    )
    level = when(grouping("sto") == 0, "sto").otherwise("branch")
    rank = F.rank().over(Window.partitionBy("level").orderBy(desc("order_rows")))
    return (
        sales_per_sto.groupingSets([HIERARCHY_COLUMNS, ["branch"]], *HIERARCHY_COLUMNS)
        .agg(level.alias("level"), F.sum("count").alias("order_rows"))
        .select(
            "level", *HIERARCHY_COLUMNS, "order_rows", rank.cast("long").alias("rnk")
        )
    )
