"""Funnel analytics for orders after IO: conversion rates, lead times, open backlog and loss reasons."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from funnelboard.columns import CANCELLED, MILESTONES
from funnelboard.functions.clock import (
    date_array_literal,
    to_calendar_date,
    follows_within,
    to_ordinal_seconds,
)
from funnelboard.functions.labels import is_non_empty, normalize_code
from funnelboard.operators.funnel import get_region_sales, sum_aggs
from funnelboard.operators.grids import fill_grid
from funnelboard.operators.skew import SlicedWindow, sum_before, group_aggregate
from funnelboard.settings import DEFAULT_PERIOD, DEFAULT_SPEC, DateRange, ReportSpec
from funnelboard.sources.tables import Tables

HORIZON_HOURS = (24, 72, 168)
MILESTONE_PAIRS = (("io", "re"), ("re", "ps"), ("io", "ps"))
PERCENTILES = (50, 90, 99)

# Maps each backlog age bucket to its minimum age in days.
AGE_BUCKETS = {"age_0_1": 0, "age_2_3": 2, "age_4_7": 4, "age_8_plus": 8}


def compute_cohort_conversion(sales: DataFrame) -> DataFrame:
    """Count the orders in each IO date and WOK cohort that reached RE, PS, and PS within each horizon."""
    reached_counts = (
        count_if(col(f"{name}_ts") >= col("io_ts")).alias(f"reached_{name}")
        for name in ("re", "ps")
    )
    horizon_counts = (
        count_if(follows_within("io_ts", "ps_ts", timedelta(hours=hours))).alias(
            f"ps_{hours}h"
        )
        for hours in HORIZON_HOURS
    )
    return (
        sales.filter(col("io_ts").isNotNull())
        .groupBy(to_calendar_date("io_ts").alias("io_date"), "wok")
        .agg(count("*").alias("io"), *reached_counts, *horizon_counts)
        .withColumn("ps_rate", col("reached_ps") / col("io"))
    )


def cohort_conversion(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each daily IO cohort's conversion to RE and PS, which same-day ratios do not capture."""
    return compute_cohort_conversion(
        get_region_sales(Tables(spark, data_dir).orders, spec)
    )


def compute_lead_time_percentiles(sales: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of lead times in whole seconds, by WOK, segment and milestone pair.

    Negative durations are counted but excluded from the statistics. Percentiles come from a histogram whose
    cumulative sum uses a sliced window, so no group's values have to fit in a single task.
    """
    keys = ["wok", "segment", "leg"]
    milestone_times = sales.select(
        "wok",
        "segment",
        *(to_ordinal_seconds(f"{name}_ts").alias(name) for name in MILESTONES),
    )
    durations = [
        (col(end) - col(start)).alias(f"{start}_{end}")
        for start, end in MILESTONE_PAIRS
    ]
    seconds = col("seconds")
    valid_count = col("measured")
    histogram = (
        milestone_times.unpivot(["wok", "segment"], durations, "leg", "seconds")
        .filter(seconds.isNotNull())
        .groupBy(*keys, greatest(seconds, lit(-1)).alias("seconds"))
        .agg(count("*").alias("rows"))
        .withColumn("measured", when(seconds >= 0, col("rows")).otherwise(0))
    )
    cumulative_histogram = SlicedWindow(keys, ["seconds"], floor(seconds / 3600)).add(
        histogram,
        below=sum_before(valid_count),
        total=group_aggregate(F.sum, valid_count),
    )

    def percentile_agg(percentile: int) -> Column:
        reaches_percentile = (valid_count > 0) & (
            (col("below") + valid_count) * 100 >= col("total") * percentile
        )
        return F.min(when(reaches_percentile, seconds)).alias(f"p{percentile}_seconds")

    return cumulative_histogram.groupBy(*keys).agg(
        F.sum(valid_count).alias("measured_rows"),
        F.sum(col("rows") - valid_count).alias("negative_rows"),
        try_divide(
            F.sum(seconds.cast("double") * valid_count), F.sum(valid_count)
        ).alias("mean_seconds"),
        *map(percentile_agg, PERCENTILES),
    )


def milestone_lead_times(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return exact percentiles of the lead time between milestones, by WOK and product segment."""
    return compute_lead_time_percentiles(
        get_region_sales(Tables(spark, data_dir).orders, spec)
    )


def count_open_orders_by_age(sales: DataFrame, period: DateRange) -> DataFrame:
    """Count the orders that have reached IO but neither PS nor cancellation by the end of each day.

    To avoid exploding an order into one row per open day, it contributes +1 on the day it enters an age bucket
    and -1 on the day it leaves. A running sum over the calendar then gives the daily counts.
    """
    cancelled_at = when(
        col("process_state") == CANCELLED, coalesce("last_update", "io_ts")
    )
    order_intervals = (
        sales.filter(col("io_ts").isNotNull())
        .groupBy(
            "wok",
            to_calendar_date("io_ts").alias("opened"),
            to_calendar_date(coalesce("ps_ts", cancelled_at)).alias("closed"),
        )
        .count()
    )

    def build_interval(bucket: str, start_age: int, end_age: int | None) -> Column:
        entry_date = date_add("opened", start_age)
        exit_date = (
            col("closed")
            if end_age is None
            else least("closed", date_add("opened", end_age))
        )
        return struct(
            lit(bucket).alias("band"),
            entry_date.alias("enters"),
            exit_date.alias("leaves"),
        )

    ages = list(AGE_BUCKETS.values())
    bucket_intervals = order_intervals.select(
        "wok",
        "count",
        inline(array(*map(build_interval, AGE_BUCKETS, ages, [*ages[1:], None]))),
    )
    # Orders that close before entering a bucket get a count of 0, so their WOK still appears in the output.
    deltas = bucket_intervals.withColumn(
        "count", expr("IF(leaves <= enters, 0, count)")
    ).selectExpr(
        "wok", "band", "stack(2, enters, count, leaves, -count) AS (day, change)"
    )
    effective_date = when(col("day") <= period.last, greatest("day", lit(period.first)))
    daily_deltas = deltas.groupBy("wok", effective_date.alias("business_date")).agg(
        *(
            F.sum(when(col("band") == bucket, col("change"))).alias(bucket)
            for bucket in AGE_BUCKETS
        )
    )
    running_window = Window.partitionBy("wok").orderBy("business_date")
    return (
        fill_grid(
            daily_deltas, ["wok"], "business_date", date_array_literal(period.days)
        )
        .withColumns(
            {bucket: F.sum(bucket).over(running_window) for bucket in AGE_BUCKETS}
        )
        .select(
            "business_date",
            "wok",
            sum(map(col, AGE_BUCKETS)).alias("open_orders"),
            *AGE_BUCKETS,
        )
    )


def daily_open_backlog(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the end-of-day count of open orders between IO and PS, by WOK and age bucket."""
    return count_open_orders_by_age(
        get_region_sales(Tables(spark, data_dir).orders, spec), period
    )


def rank_loss_reasons(sales: DataFrame) -> DataFrame:
    """Count cancelled and blocked orders by branch and normalized category, ranked by descending frequency."""
    unpivot_expr = expr(f"""stack(2,
            'cancel', process_state = '{CANCELLED}', cancel_category,
            'fallout', fallout_ts IS NOT NULL, fallout_category
        ) AS (kind, is_loss, category)""")
    raw_counts = (
        sales.select("branch", "ps_ts", unpivot_expr)
        .filter("is_loss")
        .groupBy("branch", "kind", "category")
        .agg(count("*").alias("losses"), count("ps_ts").alias("recovered"))
    )
    normalized = normalize_code(col("category"))
    group_window = Window.partitionBy("branch", "kind")
    loss_sum = F.sum("losses")
    rank_window = group_window.orderBy(desc("losses"), "category")
    return (
        raw_counts.groupBy(
            "branch",
            "kind",
            when(is_non_empty(normalized), normalized)
            .otherwise("UNKNOWN")
            .alias("category"),
        )
        .agg(*sum_aggs(["losses", "recovered"]))
        .withColumn("position", row_number().over(rank_window))
        .withColumn(
            "cumulative_share", loss_sum.over(rank_window) / loss_sum.over(group_window)
        )
    )


def funnel_loss_reasons(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return ranked cancellation and fallout reasons per branch, with cumulative shares."""
    return rank_loss_reasons(get_region_sales(Tables(spark, data_dir).orders, spec))
