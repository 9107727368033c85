"""Derive the business date of each report run and map timestamps to the first run that covers them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, date_sub, hour, lag, lit, minute

from funnelboard.functions.clock import (
    offset_from_midnight,
    to_calendar_date,
    day_type,
    interval_literal,
    end_of_day,
    format_year_month,
    timestamp_ntz_literal,
)
from funnelboard.operators.skew import broadcast_if_small
from funnelboard.settings import ReportSpec


def create_single_run(spark: SparkSession, run_ts: datetime) -> DataFrame:
    """Create a single-row run table with a ``run_id`` derived from the start time."""
    run_id = lit(int(f"{run_ts:%Y%m%d%H%M%S}"))
    return spark.range(1, numPartitions=1).select(
        run_id.alias("run_id"), timestamp_ntz_literal(run_ts).alias("run_ts")
    )


def filter_runs_by_kind(runs: DataFrame, kind: str) -> DataFrame:
    """Return the runs of the given kind, either ``scheduled`` or ``manual``."""
    return runs.filter(col("run_kind") == kind)


def with_report_times(runs: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add ``as_of`` (the run time in the data time zone) and the first and last second of the run date."""
    return runs.withColumns(
        {
            "as_of": col("run_ts") - interval_literal(spec.clock_lead),
            "day_start": offset_from_midnight("run_ts", timedelta(0)),
            "day_end": offset_from_midnight("run_ts", timedelta(days=1, seconds=-1)),
        }
    )


def build_run_calendar(runs: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add ``is_closing``, ``business_date``, that date's target join keys and the ``with_report_times`` columns."""
    closing_time = spec.closing_run
    is_closing = (hour("run_ts") == closing_time.hour) & (
        minute("run_ts") == closing_time.minute
    )
    business_date = date_sub(to_calendar_date("run_ts"), is_closing.cast("int"))
    dated_runs = runs.withColumns(
        {
            "is_closing": is_closing,
            "business_date": business_date,
            "periode": format_year_month(business_date),
            "flag_days": day_type(business_date),
        }
    )
    return with_report_times(dated_runs, spec)


def with_next_cutoff(df: DataFrame, ts_col: str, cutoffs: DataFrame) -> DataFrame:
    """Add ``cutoff``: the first ``cutoffs.cutoff`` at or after ``ts_col``, or the end of the day if that is earlier.

    This as-of join uses an equi-join on the date, so each row is compared only with cutoffs on the same day.
    """
    previous_cutoff = lag("cutoff").over(Window.partitionBy("_day").orderBy("cutoff"))
    intervals = cutoffs.select(
        "cutoff", to_calendar_date("cutoff").alias("_day")
    ).withColumn("_previous", previous_cutoff)
    event_ts = col(ts_col)
    in_interval = (
        (to_calendar_date(event_ts) == col("_day"))
        & (event_ts <= col("cutoff"))
        & (col("_previous").isNull() | (event_ts > col("_previous")))
    )
    return (
        df.join(broadcast_if_small(intervals), in_interval, "left")
        .withColumn("cutoff", coalesce("cutoff", end_of_day(event_ts)))
        .drop("_day", "_previous")
    )
