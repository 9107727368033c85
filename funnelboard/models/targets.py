"""Propose initial targets for next month based on each STO's historical performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, median

from funnelboard.columns import MILESTONES
from funnelboard.functions.clock import date_array_literal, day_type
from funnelboard.operators.funnel import compute_calendar_counts, get_region_sales
from funnelboard.operators.territory import get_distinct_paths
from funnelboard.settings import DEFAULT_SPEC, DateRange, ReportSpec
from funnelboard.sources.tables import Tables

DEFAULT_BASELINE_PERIOD = DateRange(date(2024, 5, 1), date(2024, 5, 31))

# A day is an outlier if the region's IO deviates from the median for its day type by more than this fraction.
OUTLIER_TOLERANCE = 0.25


def compute_baseline_rates(
    sales: DataFrame, stos: DataFrame, basis: DateRange
) -> DataFrame:
    """Compute mean daily IH counts per STO in ``stos`` and day type over ``basis``, excluding outlier days.

    The same outlier days (outages, campaigns) are excluded for every STO, so the means sum to the WOK's rate, as
    fractional targets must. Medians of low-volume STOs would not.
    """
    count_cols = [f"{name}_ih" for name in MILESTONES]
    daily_counts = (
        stos.withColumn("business_date", explode(date_array_literal(basis.days)))
        .join(
            compute_calendar_counts(sales, ["sto"], basis.days, count_cols),
            ["sto", "business_date"],
            "left",
        )
        .fillna(0, subset=count_cols)
    )
    daily_total = col("total")
    median_total = col("usual")
    return (
        daily_counts.withColumn("flag_days", day_type("business_date"))
        .withColumn("total", F.sum("io_ih").over(Window.partitionBy("business_date")))
        .withColumn(
            "usual", median(daily_total).over(Window.partitionBy("sto", "flag_days"))
        )
        .filter(F.abs(daily_total - median_total) <= median_total * OUTLIER_TOLERANCE)
        .groupBy("sto", "flag_days")
        .agg(
            count("*").alias("ordinary_days"),
            *(avg(name).alias(name) for name in count_cols),
        )
    )


def proposed_sto_targets(
    spark: SparkSession,
    data_dir: str,
    basis: DateRange = DEFAULT_BASELINE_PERIOD,
    stretch: float = 0.1,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Propose weekday and weekend targets for each STO in the region: its baseline daily rate times ``1 + stretch``."""
    tables = Tables(spark, data_dir)
    stos = (
        get_distinct_paths(tables.territory, spec.regional)
        .select("sto")
        .dropna()
        .distinct()
    )
    target_cols = (
        (col(f"{name}_ih") * (1 + stretch)).alias(f"target_{name}")
        for name in MILESTONES
    )
    rates = compute_baseline_rates(get_region_sales(tables.orders, spec), stos, basis)
    return rates.select(
        col("sto").alias("territory"), "flag_days", "ordinary_days", *target_cols
    )
