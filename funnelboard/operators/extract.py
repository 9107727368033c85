"""Detail extract of each day's new orders, deduplicated by service."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct

from funnelboard.functions.clock import clock_text, to_calendar_date
from funnelboard.functions.numbers import lenient_double
from funnelboard.operators.funnel import filter_by_milestone_day, filter_in_scope
from funnelboard.settings import ReportSpec
from funnelboard.sources.pruning import with_pruning_filters
from funnelboard.sources.schemas import ORDER_COLUMNS


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format all timestamp (to the second) and date columns as strings, preserving nulls."""
    datetime_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("timestamp_ntz", "timestamp", "date")
    ]
    return df.withColumns({name: clock_text(name) for name in datetime_columns})


def select_extract_columns(
    orders: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Select ``columns``, formatting dates and timestamps as strings and parsing ``order_duration`` as a double.

    The default columns include PII (names, phone numbers and addresses). Pass a subset for wider distribution.
    """
    formatted = format_timestamps(orders.selectExpr(*columns))
    if "order_duration" in columns:
        formatted = formatted.withColumn(
            "order_duration", lenient_double(col("order_duration"))
        )
    return formatted


def get_latest_per_service(orders: DataFrame) -> DataFrame:
    """Return the most recently updated order for each IO date and ``service_id``.

    Ties are broken by the highest ``order_id``, then by the greatest values in column order, so the result
    is deterministic. Null service IDs form one group. That group is large, but Spark keeps only the top
    row per group in each task before the shuffle.
    """
    dedup_window = Window.partitionBy(to_calendar_date("io_ts"), "service_id").orderBy(
        desc("last_update"), desc("order_id"), desc("_row")
    )
    return (
        orders.select(
            "io_ts", "service_id", "last_update", "order_id", struct("*").alias("_row")
        )
        .withColumn("_place", row_number().over(dedup_window))
        .filter(col("_place") == 1)
        .select("_row.*")
    )


def get_sales_by_io_date(orders: DataFrame, day: date, spec: ReportSpec) -> DataFrame:
    """Return the region's sales that reached IO on ``day``, with all columns.

    An initial five-column scan finds the matching files and the order ID and event date ranges. These prune
    the full scan, so all 133 columns are decoded only for the relevant data.
    """
    return with_pruning_filters(
        filter_by_milestone_day(filter_in_scope(orders, spec), "io", day),
        ["order_id", "event_date"],
    )


def daily_extract(
    orders: DataFrame,
    day: date,
    spec: ReportSpec,
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Return the region's sales that reached IO on ``day``, deduplicated by service."""
    return select_extract_columns(
        get_latest_per_service(get_sales_by_io_date(orders, day, spec)), columns
    )


def build_dated_extracts(orders: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build the full ``daily_extract`` for every IO date in ``orders``, adding an ``io_date`` column."""
    io_orders = filter_in_scope(orders, spec).filter(col("io_ts").isNotNull())
    return select_extract_columns(get_latest_per_service(io_orders)).withColumn(
        "io_date", to_calendar_date("io_ts")
    )
