"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from funnelboard.functions.clock import (
    date_array_literal,
    to_calendar_date,
    to_date_in_period,
)
from funnelboard.functions.numbers import lenient_double, coalesce_zero
from funnelboard.operators.funnel import filter_in_scope
from funnelboard.operators.grids import fill_grid
from funnelboard.operators.skew import task_group
from funnelboard.scratch import new_scratch_path
from funnelboard.settings import DEFAULT_PERIOD, DEFAULT_SPEC, DateRange, ReportSpec
from funnelboard.sinks.parquet import replace_table
from funnelboard.sources.tables import Tables

WINDOW_DAYS = (1, 7, 28)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A sketch of 2 ** 14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Using _COUNTERS_PER_SHARE / share counters keeps the count error below a fifth of the threshold.
_COUNTERS_PER_SHARE = 20


def service_sketches(sales: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of service IDs per ``branch`` and ``io_date``."""
    # Hash the IDs first because the sketch ignores empty strings.
    return (
        sales.filter("io_ts IS NOT NULL AND service_id IS NOT NULL")
        .groupBy("branch", to_calendar_date("io_ts").alias("io_date"))
        .agg(hll_sketch_agg(xxhash64("service_id"), _SKETCH_BITS).alias("sketch"))
    )


def estimate_rolling_distinct(sketches: DataFrame, period: DateRange) -> DataFrame:
    """Merge sketches to estimate distinct services per branch and date for each trailing window in ``WINDOW_DAYS``."""
    age = col("age")
    estimates = (
        coalesce_zero(
            hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch"))))
        ).alias(f"services_{days}d")
        for days in WINDOW_DAYS
    )
    sparse_counts = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(WINDOW_DAYS) - 1))))
        .groupBy(
            "branch",
            to_date_in_period(date_add("io_date", age), period).alias("business_date"),
        )
        .agg(*estimates)
    )
    return fill_grid(
        sparse_counts, ["branch"], "business_date", date_array_literal(period.days)
    )


def approx_distinct_services(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches and estimate each branch's distinct services with orders over 1, 7 and 28 days."""
    path = f"{output_dir or new_scratch_path(spark, 'estimates')}/service_sketches"
    sketches = service_sketches(filter_in_scope(Tables(spark, data_dir).orders, spec))
    return estimate_rolling_distinct(replace_table(sketches, path), period)


def estimate_duration_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of ``order_duration`` per order type at branch and national level."""
    hours = lenient_double(col("order_duration"))
    return (
        orders.filter(col("order_duration").isNotNull())
        .select("branch", "order_type", hours.alias("hours"))
        .groupingSets(
            [["branch", "order_type"], ["order_type"]], "branch", "order_type"
        )
        .agg(
            when(grouping("branch") == 0, "branch")
            .otherwise("national")
            .alias("level"),
            count("*").alias("order_rows"),
            percentile_approx("hours", list(QUANTILES.values()), _RANK_ACCURACY).alias(
                "values"
            ),
        )
        .select(
            "level",
            "branch",
            "order_type",
            "order_rows",
            *(col("values")[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_order_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order-to-close hours by order type, per branch and nationwide."""
    return estimate_duration_quantiles(Tables(spark, data_dir).orders)


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return values that occur in at least ``share`` of rows, with their estimated ``count`` and the row ``total``.

    There are no false negatives, and values below half of ``share`` are never returned. Runs in a single pass
    with a fixed number of counters per task.
    """
    num_counters = int(_COUNTERS_PER_SHARE / share)
    num_candidates = int(2 / share)
    partial_sketches = df.groupBy(task_group()).agg(
        expr(f"approx_top_k_accumulate({column}, {num_counters})").alias("sketch"),
        count("*").alias("rows"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    # Group by a constant so empty input yields no rows. The cutoff is midway between share / 2 and share.
    return (
        partial_sketches.groupBy(lit(column))
        .agg(top_k.alias("top"), F.sum("rows").alias("total"))
        .select(inline("top").alias(column, "count"), "total")
        .filter(col("count") >= col("total") * share * 0.75)
    )


def approx_fallout_hotspots(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate which fibre distribution boxes each account for at least ``share`` of all blocked installations."""
    orders = Tables(spark, data_dir).orders
    fallout_orders = orders.filter(
        col("fallout_ts").isNotNull() & ~col("odp_name").isin("", "-")
    )
    return find_heavy_hitters(fallout_orders, "odp_name", share).toDF(
        "odp_name", "fallouts", "total_fallouts"
    )
