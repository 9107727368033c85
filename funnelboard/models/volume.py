"""Daily IO forecasts per WOK: a week-ahead forecast and an intraday nowcast of the closing count.

Orders are scanned once and aggregated by WOK and day. Both models are computed from those counts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    median,
    struct,
    try_divide,
    unix_date,
)

from funnelboard.functions.clock import (
    offset_from_midnight,
    date_array_literal,
    to_calendar_date,
    day_type,
    is_in_period,
    interval_literal,
)
from funnelboard.functions.numbers import coalesce_zero
from funnelboard.operators.funnel import filter_in_scope
from funnelboard.operators.grids import fill_grid
from funnelboard.scratch import materialize
from funnelboard.settings import DEFAULT_SPEC, DateRange, ReportSpec
from funnelboard.sources.tables import Tables

DEFAULT_TRAINING_PERIOD = DateRange(date(2024, 4, 1), date(2024, 5, 19))
DEFAULT_FORECAST_PERIOD = DateRange(date(2024, 5, 20), date(2024, 5, 26))
DEFAULT_NOWCAST_PERIOD = DateRange(date(2024, 5, 20), date(2024, 6, 3))

# Lags, in weeks, used to estimate the trend slope.
_GROWTH_LAGS = (1, 2, 3, 4)
# Smoothing prior: the expected order count at which the observed pace and the forecast have equal weight.
_PRIOR_ORDERS = 20


def forecast_days(daily_counts: DataFrame, training: DateRange) -> DataFrame:
    """Return the rows after the ``training`` period with ``forecast_io`` and ``baseline_io`` added.

    ``daily_counts`` must have ``io`` for every ``wok`` and ``business_date``. The regional total is modelled
    with separate linear trends for weekdays and weekends, fitted with medians to be robust to outages and
    campaign days. Each WOK is allocated its historical share; WOKs with no training orders are excluded.
    """
    features = daily_counts.withColumns(
        {"flag_days": day_type("business_date"), "day": unix_date("business_date")}
    )
    training_df = features.filter(
        col("business_date").between(training.first, training.last)
    )
    totals = training_df.groupBy("flag_days", "day").agg(F.sum("io").alias("total"))

    total = col("total")
    weekday_window = Window.partitionBy(col("day") % 7).orderBy("day")
    lag_slopes = [
        (total - lag(total, weeks).over(weekday_window)) / (7 * weeks)
        for weeks in _GROWTH_LAGS
    ]
    slopes = (
        totals.select("flag_days", array(*lag_slopes).alias("growths"))
        .select("flag_days", explode("growths").alias("growth"))
        .groupBy("flag_days")
        .agg(coalesce_zero(median("growth")).alias("slope"))
    )
    trends = (
        totals.join(slopes, "flag_days")
        .groupBy("flag_days", "slope")
        .agg(median(total - col("slope") * col("day")).alias("level"))
    )
    wok_stats = (
        training_df.join(totals, ["flag_days", "day"])
        .groupBy("wok")
        .agg(
            avg("io").alias("baseline_io"),
            try_divide(F.sum("io"), F.sum(total)).alias("share"),
        )
        .filter(col("baseline_io") > 0)
        .withColumnRenamed("wok", "trained_wok")
    )
    return (
        features.filter(col("business_date") > training.last)
        .join(wok_stats, col("wok").eqNullSafe(col("trained_wok")))
        .join(trends, "flag_days", "left")
        .selectExpr(
            *daily_counts.columns,
            "baseline_io",
            "greatest(coalesce(share * (level + slope * day), baseline_io), 0D) AS forecast_io",
        )
    )


def daily_io_forecast(
    spark: SparkSession,
    data_dir: str,
    training: DateRange = DEFAULT_TRAINING_PERIOD,
    period: DateRange = DEFAULT_FORECAST_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return forecast, actual and baseline (training mean) IO per WOK for each day in ``period``."""
    daily_counts = _io_per_day(
        filter_in_scope(Tables(spark, data_dir).orders, spec),
        training,
        period,
        cutoffs=[],
    )
    forecast = forecast_days(daily_counts, training)
    return forecast.select(
        "wok",
        "business_date",
        col("io").alias("actual_io"),
        "baseline_io",
        "forecast_io",
    )


def nowcast_days(
    sales: DataFrame, training: DateRange, period: DateRange, cutoffs: list[timedelta]
) -> DataFrame:
    """Predict each WOK's full-day IO as of each cutoff on each day in ``period``.

    The prediction is the observed count plus the portion of the forecast expected after the cutoff. That
    portion is scaled by the observed-to-expected ratio, first for the region and then for the WOK. Both
    ratios are smoothed towards 1, so observations gain weight as the expected count grows.
    """
    daily_counts = _io_per_day(sales, training, period, cutoffs)
    cutoff_structs = (
        struct(
            interval_literal(cutoff).alias("cutoff"),
            col(f"by_{index}").alias("io_so_far"),
        )
        for index, cutoff in enumerate(cutoffs)
    )
    exploded_cutoffs = inline(array(*cutoff_structs))
    flag_days = day_type("business_date").alias("flag_days")
    historical_pace = (
        daily_counts.filter(col("business_date") <= training.last)
        .select("io", flag_days, exploded_cutoffs)
        .groupBy("flag_days", "cutoff")
        .agg(try_divide(F.sum("io_so_far"), F.sum("io")).alias("pace"))
    )
    # Assume a uniform arrival rate over 24 hours for day types with no training orders.
    pace = coalesce(
        "pace", col("cutoff").cast("long") / timedelta(days=1).total_seconds()
    )
    observed = col("io_so_far")
    expected = col("forecast_io") * pace
    region_window = Window.partitionBy("business_date", "cutoff")
    region_factor = (F.sum(observed).over(region_window) + _PRIOR_ORDERS) / (
        F.sum(expected).over(region_window) + _PRIOR_ORDERS
    )
    wok_factor = (observed + _PRIOR_ORDERS) / (expected * region_factor + _PRIOR_ORDERS)
    return (
        forecast_days(daily_counts, training)
        .select(
            "wok", "business_date", "io", "forecast_io", flag_days, exploded_cutoffs
        )
        .join(historical_pace, ["flag_days", "cutoff"], "left")
        .select(
            "wok",
            (col("business_date").cast("timestamp_ntz") + col("cutoff")).alias("as_of"),
            observed,
            col("io").alias("final_io"),
            (
                observed + (col("forecast_io") - expected) * region_factor * wok_factor
            ).alias("predicted_io"),
        )
    )


def closing_nowcast(
    spark: SparkSession,
    data_dir: str,
    training: DateRange = DEFAULT_TRAINING_PERIOD,
    period: DateRange = DEFAULT_NOWCAST_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Predict each WOK's closing IO count as of each hourly run."""
    return nowcast_days(
        filter_in_scope(Tables(spark, data_dir).orders, spec),
        training,
        period,
        spec.intraday_cutoffs,
    )


def _io_per_day(
    sales: DataFrame, training: DateRange, period: DateRange, cutoffs: list[timedelta]
) -> DataFrame:
    """Count ``io`` per WOK for every day in both ranges; ``by_<n>`` is the cumulative count at cutoff n."""
    if period.first <= training.last:
        raise ValueError("the predicted period must start after the training period")
    io_ts = col("io_ts")
    cutoff_aggs = (
        count_if(io_ts <= offset_from_midnight(io_ts, cutoff)).alias(f"by_{n}")
        for n, cutoff in enumerate(cutoffs)
    )
    counts = (
        sales.filter(is_in_period(io_ts, training) | is_in_period(io_ts, period))
        .groupBy("wok", to_calendar_date(io_ts).alias("business_date"))
        .agg(count("*").alias("io"), *cutoff_aggs)
    )
    return materialize(
        fill_grid(
            counts,
            ["wok"],
            "business_date",
            date_array_literal(training.days + period.days),
        ),
        "daily-io",
    )
