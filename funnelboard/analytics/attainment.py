"""Attainment over time: month-to-date progress, streaks, leaderboard rank changes and underperforming STOs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    greatest,
    lag,
    last_day,
    lit,
    row_number,
    try_divide,
    when,
)

from funnelboard.functions.clock import (
    WEEKDAYS,
    WEEKEND,
    is_in_period,
    truncate_to_month,
)
from funnelboard.functions.labels import PODIUM_PLACES, status_band
from funnelboard.functions.numbers import percent
from funnelboard.operators.funnel import get_region_sales, sum_aggs
from funnelboard.operators.leaderboard import build_leaderboards
from funnelboard.operators.targets import parse_targets
from funnelboard.plans.scorecards import cards_for
from funnelboard.settings import (
    DEFAULT_DAY,
    DEFAULT_PERIOD,
    DEFAULT_SPEC,
    DateRange,
    ReportSpec,
)
from funnelboard.sources.tables import Tables


def compute_mtd_attainment(wok_scorecards: DataFrame) -> DataFrame:
    """Compute month-to-date IH counts against target for each date. The scorecards must cover whole months."""
    month_window = Window.partitionBy(
        "wok", "metric", truncate_to_month("business_date")
    )
    mtd_window = month_window.orderBy("business_date")
    remaining_target = greatest(col("month_target") - col("mtd_actual"), lit(0))
    days_left = datediff(last_day("business_date"), "business_date")
    unpivot_expr = "stack(2, 'io', io_ih, target_io, 'ps', ps_ih, target_ps) AS (metric, actual, target)"
    return (
        wok_scorecards.selectExpr("*", unpivot_expr)
        .select(
            "business_date",
            "wok",
            "metric",
            F.sum("actual").over(mtd_window).alias("mtd_actual"),
            F.sum("target").over(mtd_window).alias("mtd_target"),
            F.sum("target").over(month_window).alias("month_target"),
        )
        .withColumn("mtd_attainment", percent("mtd_actual", "mtd_target"))
        .withColumn("needed_per_day", try_divide(remaining_target, days_left))
    )


def month_to_date_attainment(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return month-to-date IO and PS attainment per WOK, with the daily rate needed to reach the monthly target."""
    scorecards = cards_for(
        Tables(spark, data_dir), period.whole_months().days, spec, ["wok"]
    )
    return compute_mtd_attainment(scorecards).filter(
        col("business_date").between(period.first, period.last)
    )


def find_band_streaks(wok_scorecards: DataFrame, spec: ReportSpec) -> DataFrame:
    """Find the maximal runs of consecutive dates on which a WOK's PS attainment stayed in the same band."""
    band = when(col("target_ps") == 0, "no_target").otherwise(
        status_band(col("drr_ps"), spec)
    )
    band_window = Window.partitionBy("wok", "band").orderBy("business_date")
    # Gaps and islands: the date minus the row number is constant within a streak, so it serves as the group key.
    streak_key = date_sub("business_date", row_number().over(band_window))
    return (
        wok_scorecards.withColumn("band", band)
        .withColumn("streak", streak_key)
        .groupBy("wok", "band", "streak")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            *sum_aggs(["ps_ih", "target_ps"]),
        )
        .select(
            "wok",
            "first_date",
            "last_date",
            "band",
            "streak_days",
            "ps_ih",
            "target_ps",
        )
    )


def attainment_streaks(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the streaks of consecutive days on which each WOK was red, amber, green or had no PS target."""
    return find_band_streaks(
        cards_for(Tables(spark, data_dir), period.days, spec, ["wok"]), spec
    )


def compute_rank_changes(leaderboards: DataFrame) -> DataFrame:
    """Return daily leaderboard positions with the day-over-day rank change and month-to-date podium days."""
    keys = ["level", "metric", "territory"]
    daily_window = Window.partitionBy(*keys).orderBy("business_date")
    mtd_window = Window.partitionBy(*keys, truncate_to_month("business_date")).orderBy(
        "business_date"
    )
    position = col("position")
    return leaderboards.select(
        "business_date",
        *keys,
        position,
        (lag(position).over(daily_window) - position).alias("places_gained"),
        count(when(position <= PODIUM_PLACES, 1))
        .over(mtd_window)
        .cast("int")
        .alias("podium_days"),
    )


def leaderboard_movement(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return day-over-day rank changes for each branch and WOK on the IO and PS leaderboards."""
    return compute_rank_changes(
        build_leaderboards(cards_for(Tables(spark, data_dir), period.days, spec))
    )


def compute_monthly_shortfalls(
    sales: DataFrame, stos: DataFrame, targets: DataFrame, day: date
) -> DataFrame:
    """Compute the shortfall of each STO in ``stos`` against its unrounded PS target for the month of ``day``."""
    month = DateRange(day, day).whole_months()
    weekend_days = sum(d.weekday() >= 5 for d in month.days)
    day_type = col("flag_days")
    day_count = when(day_type == WEEKDAYS, len(month.days) - weekend_days).when(
        day_type == WEEKEND, weekend_days
    )
    monthly_targets = (
        parse_targets(targets)
        .filter(col("periode") == f"{day:%Y%m}")
        .groupBy(col("territory").alias("sto"))
        .agg(F.sum(col("target_ps") * day_count).alias("month_target"))
    )
    activations = sales.filter(is_in_period("ps_ts", month) & (col("segment") == "ih"))
    return (
        stos.join(
            activations.groupBy("sto").agg(count("*").alias("ps_ih")), "sto", "left"
        )
        .join(monthly_targets, "sto", "left")
        .fillna(0, subset=["ps_ih", "month_target"])
        .withColumn("shortfall", col("month_target") - col("ps_ih"))
    )


def sto_shortfall_drivers(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
    top: int = 3,
) -> DataFrame:
    """Return the ``top`` STOs per WOK with the largest PS target shortfall in the month of ``day``."""
    tables = Tables(spark, data_dir)
    region_territories = tables.territory.filter(
        (col("regional") == spec.regional) & col("sto").isNotNull()
    )
    stos = region_territories.select("wok", "sto").distinct()
    rank_window = Window.partitionBy("wok").orderBy(desc("shortfall"), "sto")
    return (
        compute_monthly_shortfalls(
            get_region_sales(tables.orders, spec), stos, tables.targets, day
        )
        .filter(col("shortfall") > 0)
        .select(
            "wok",
            row_number().over(rank_window).alias("position"),
            "sto",
            "ps_ih",
            "month_target",
            "shortfall",
        )
        .filter(col("position") <= top)
    )
