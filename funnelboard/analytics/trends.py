"""Volume trends: week-on-week change, intraday profiles and anomaly detection against a rolling baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    hour,
    lag,
    lit,
    transform,
    try_divide,
    unix_date,
    when,
)

from funnelboard.functions.clock import day_type
from funnelboard.functions.numbers import array_median
from funnelboard.operators.funnel import (
    compute_calendar_counts,
    explode_milestones,
    get_region_sales,
)
from funnelboard.operators.grids import fill_grid
from funnelboard.settings import DEFAULT_PERIOD, DEFAULT_SPEC, DateRange, ReportSpec
from funnelboard.sources.tables import Tables

BASELINE_DAYS = 28
DEFAULT_MONITORING_PERIOD = DateRange(date(2024, 4, 29), DEFAULT_PERIOD.last)


def compute_rolling_weekly_trend(sales: DataFrame, period: DateRange) -> DataFrame:
    """Compute daily IO and PS counts per STO, with rolling seven-day sums and week-on-week change."""
    metrics = ("io", "ps")
    sto_window = Window.partitionBy("sto").orderBy("business_date")
    rolling_sums = {
        f"{name}_7d": F.sum(name).over(sto_window.rowsBetween(-6, 0))
        for name in metrics
    }
    weekly_changes = {
        f"{name}_change": try_divide(
            f"{name}_7d", lag(f"{name}_7d", 7).over(sto_window)
        )
        - 1
        for name in metrics
    }
    return (
        compute_calendar_counts(sales, ["sto"], period.reaching_back(13).days, metrics)
        .withColumns(rolling_sums)
        .withColumns(weekly_changes)
        .filter(col("business_date") >= period.first)
    )


def rolling_funnel_trend(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Report each STO's daily IO and PS over a period, with rolling seven-day sums and week-on-week change."""
    return compute_rolling_weekly_trend(
        get_region_sales(Tables(spark, data_dir).orders, spec), period
    )


def compute_hourly_profile(sales: DataFrame) -> DataFrame:
    """Compute hourly event counts and their cumulative share by branch, day type and milestone."""
    keys = ["branch", "flag_days", "milestone"]
    hourly_counts = (
        explode_milestones(sales, ["branch"])
        .withColumn("flag_days", day_type("milestone_ts"))
        .groupBy(*keys, hour("milestone_ts").alias("hour_of_day"))
        .agg(F.count("*").alias("event_count"))
    )
    day_window = Window.partitionBy(*keys)
    event_sum = F.sum("event_count")
    return fill_grid(
        hourly_counts, keys, "hour_of_day", expr("sequence(0, 23)")
    ).withColumn(
        "cumulative_share",
        event_sum.over(day_window.orderBy("hour_of_day")) / event_sum.over(day_window),
    )


def intraday_pace_profile(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report the typical share of daily milestones reached by each hour, as a baseline for hourly attainment."""
    return compute_hourly_profile(
        get_region_sales(Tables(spark, data_dir).orders, spec)
    )


def score_io_anomalies(
    sales: DataFrame, period: DateRange, threshold: float = 4
) -> DataFrame:
    """Score each WOK's daily IO against days of the same type in the preceding ``BASELINE_DAYS``.

    The score is the deviation from their median divided by their median absolute deviation (floored at 1), so a past
    outage or campaign does not mask the next one. Scores beyond +/- ``threshold`` are flagged ``high`` or ``low``.
    """
    baseline_window = (
        Window.partitionBy("wok", day_type("business_date"))
        .orderBy(unix_date("business_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_counts = col("recent")
    median = col("usual")
    score = col("score")
    return (
        compute_calendar_counts(
            sales, ["wok"], period.reaching_back(BASELINE_DAYS).days, ["io"]
        )
        .withColumn("recent", collect_list("io").over(baseline_window))
        .filter(col("business_date") >= period.first)
        .withColumn("usual", array_median(baseline_counts))
        .withColumn(
            "spread",
            array_median(
                transform(baseline_counts, lambda count: F.abs(count - median))
            ),
        )
        .withColumn("score", (col("io") - median) / greatest("spread", lit(1.0)))
        .withColumn(
            "verdict",
            when(score > threshold, "high")
            .when(score < -threshold, "low")
            .otherwise("normal"),
        )
        .drop("recent")
    )


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_MONITORING_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Flag days when a WOK's IO deviates sharply from its baseline, such as after a failed load or a campaign."""
    return score_io_anomalies(
        get_region_sales(Tables(spark, data_dir).orders, spec), period
    )
