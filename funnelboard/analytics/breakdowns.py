"""Monthly results by territory, channel, product and sales agent.

Subtotals are rolled up from the finest-grained aggregate rather than from the orders, so each order is processed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    grouping_id,
    lit,
    row_number,
    when,
)

from funnelboard.columns import COUNT_COLUMNS, MILESTONES, HIERARCHY_COLUMNS
from funnelboard.functions.clock import truncate_to_month, format_year_month
from funnelboard.functions.labels import is_non_empty, podium_tier, product_segment
from funnelboard.functions.numbers import coalesce_zero, percent
from funnelboard.operators.funnel import (
    event_count_aggs,
    explode_milestones,
    get_region_sales,
    sum_aggs,
)
from funnelboard.plans.scorecards import get_nationwide_sales
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables


def aggregate_monthly_counts(
    sales: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Count milestones by ``periode`` and ``keys``, assigning each milestone to the month in which it occurred."""
    return (
        explode_milestones(sales, list(dict.fromkeys([*keys, "segment"])))
        .groupBy(truncate_to_month("milestone_ts").alias("periode"), *keys)
        .agg(*event_count_aggs(count_cols))
        .withColumn("periode", format_year_month("periode"))
    )


def build_hierarchy_rollup(sales: DataFrame) -> DataFrame:
    """Roll up monthly counts to the STO, WOK, branch, region and national levels, identified by ``level``."""
    keys = ["region", *HIERARCHY_COLUMNS]
    level = lit([*reversed(keys), "national"])[bit_count(grouping_id())]
    return (
        aggregate_monthly_counts(sales, keys)
        .groupingSets(
            [["periode", *keys[:depth]] for depth in range(len(keys) + 1)],
            "periode",
            *keys,
        )
        .agg(level.alias("level"), *sum_aggs(COUNT_COLUMNS))
        .select("periode", "level", *keys, *COUNT_COLUMNS)
    )


def national_hierarchy_rollup(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return monthly funnel counts for all regions, with subtotals from STO to national level."""
    return build_hierarchy_rollup(
        get_nationwide_sales(Tables(spark, data_dir).orders, spec)
    )


def build_channel_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of monthly totals and PS per IO over branch, channel and segment.

    The ``all_*`` flags distinguish a rolled-up dimension from a null in the data.
    """
    grouping_flags = {
        "branch": "all_branches",
        "channel_name": "all_channels",
        "segment": "all_segments",
    }
    return (
        aggregate_monthly_counts(sales, list(grouping_flags), MILESTONES)
        .cube("periode", *grouping_flags)
        .agg(
            *(
                (grouping(name) == 1).alias(flag)
                for name, flag in grouping_flags.items()
            ),
            *sum_aggs(MILESTONES),
        )
        .filter(col("periode").isNotNull())
        .withColumn("ps_per_io", percent("ps", "io"))
    )


def channel_funnel_cube(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return monthly funnel counts and conversion by branch, sales channel and segment, with all subtotals."""
    return build_channel_cube(get_region_sales(Tables(spark, data_dir).orders, spec))


def aggregate_product_activations(sales: DataFrame, spec: ReportSpec) -> DataFrame:
    """Count monthly activations per raw product name, with their share and the sum of the parseable prices."""
    product_col = "product_commercial_name"
    price = when(
        col("price_package").rlike(r"\A\d{1,9}\z"),
        col("price_package").try_cast("long"),
    )
    return (
        sales.filter(col("ps_ts").isNotNull())
        .select(
            truncate_to_month("ps_ts").alias("month"), product_col, price.alias("price")
        )
        .groupBy("month", product_col)
        .agg(
            count("*").alias("ps"),
            count("price").alias("priced_rows"),
            F.sum("price").alias("price_total"),
        )
        .select(
            format_year_month("month").alias("periode"),
            product_col,
            product_segment(col(product_col), spec.ezw_keywords).alias("segment"),
            "ps",
            (col("ps") / F.sum("ps").over(Window.partitionBy("month"))).alias("share"),
            "priced_rows",
            coalesce_zero("price_total").alias("price_total"),
        )
    )


def product_segment_mix(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the segment, activation count, share of activations and price total per month and product name."""
    return aggregate_product_activations(
        get_region_sales(Tables(spark, data_dir).orders, spec), spec
    )


def rank_top_agents(sales: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` agents per month and branch by distinct activated services, breaking ties by ``sf_code``."""
    # Count active days with a day-of-month bitmask to avoid a second distinct aggregate.
    day_bit = expr("shiftleft(1L, day(ps_ts))")
    agents = (
        sales.filter(
            col("ps_ts").isNotNull()
            & is_non_empty(col("sf_code"))
            & is_non_empty(col("service_id"))
        )
        .groupBy(truncate_to_month("ps_ts").alias("month"), "branch", "sf_code")
        .agg(
            F.min("sf_name").alias("sf_name"),
            count_distinct("service_id").alias("services"),
            bit_count(bit_or(day_bit)).cast("long").alias("active_days"),
        )
    )
    rank_window = Window.partitionBy("month", "branch").orderBy(
        desc("services"), "sf_code"
    )
    return (
        agents.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .withColumns(
            {
                "periode": format_year_month("month"),
                "tier": podium_tier(col("position")),
            }
        )
        .select(
            "periode",
            "branch",
            "position",
            "sf_code",
            "sf_name",
            "services",
            "active_days",
            "tier",
        )
    )


def sales_agent_leaderboard(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC, top: int = 10
) -> DataFrame:
    """Return the sales agents with the most activated services in each branch and month."""
    return rank_top_agents(get_region_sales(Tables(spark, data_dir).orders, spec), top)
