"""The report's intermediate results, exposed as standalone queries.

Use these to debug a published figure by inspecting the rows at each step, from the order table to the
formatted cell.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from funnelboard.columns import MILESTONES, HIERARCHY_COLUMNS
from funnelboard.functions.numbers import lenient_double, format_percent_label
from funnelboard.operators.extract import select_extract_columns, format_timestamps
from funnelboard.operators.funnel import (
    compute_funnel_counts,
    filter_by_milestone_day,
    get_region_sales,
    filter_in_scope,
    with_report_columns,
)
from funnelboard.operators.leaderboard import format_leaderboards, build_leaderboards
from funnelboard.operators.matrix import stack_sections
from funnelboard.operators.runs import with_report_times
from funnelboard.operators.scorecard import (
    roll_up_hierarchy,
    sort_by_hierarchy,
    get_publish_status,
    compute_region_totals,
    sto_counts,
    with_idle_stos,
)
from funnelboard.operators.targets import (
    fill_null_measures,
    with_target_attainment,
    zero_invalid_targets,
    join_targets,
)
from funnelboard.operators.territory import get_distinct_paths, join_territory
from funnelboard.plans.publications import attainment_leaderboard, daily_order_extract
from funnelboard.plans.runs import FunnelRequest, run_funnel_query
from funnelboard.plans.scorecards import cards_for, funnel_conversion
from funnelboard.scratch import new_scratch_path
from funnelboard.settings import DEFAULT_DAY, DEFAULT_SPEC, ReportSpec
from funnelboard.sinks.export import (
    format_for_export,
    read_snapshot,
    snapshot_overwrite,
)
from funnelboard.sources.schemas import ORDER_COLUMNS, TRACKED_COLUMNS
from funnelboard.sources.tables import Tables


def scanned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order columns used in the report's calculations."""
    return Tables(spark, data_dir).orders.select(*TRACKED_COLUMNS)


def orders_in_scope(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the region's sales across all dates."""
    return filter_in_scope(scanned_orders(spark, data_dir), spec)


def orders_of_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY, milestone: str = "io"
) -> DataFrame:
    """Return the orders that reached ``milestone`` on ``day``, regardless of region or order type."""
    return filter_by_milestone_day(scanned_orders(spark, data_dir), milestone, day)


def order_segments(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each order's product segment."""
    orders = with_report_columns(scanned_orders(spark, data_dir), spec)
    return orders.select("order_id", "product_commercial_name", "segment")


def order_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw duration string and the ``hours`` parsed from it."""
    hours = lenient_double(col("order_duration")).alias("hours")
    return Tables(spark, data_dir).orders.select("order_id", "order_duration", hours)


def order_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's fifteen timestamps and event date as strings in the extract format."""
    orders = Tables(spark, data_dir).orders
    time_columns = [
        name for name, dtype in orders.dtypes if dtype in ("timestamp_ntz", "date")
    ]
    return format_timestamps(orders.select("order_id", *time_columns))


def orders_in_extract_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the extract's columns and formats."""
    return select_extract_columns(Tables(spark, data_dir).orders)


def extract_cells(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the daily extract with all values formatted as strings for export."""
    return format_for_export(daily_order_extract(spark, data_dir, day, spec))


def exported_extract(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily extract as CSV, overwriting the previous snapshot, and read it back."""
    path = f"{output_dir or new_scratch_path(spark, 'export')}/daily_order_extract"
    snapshot_overwrite(daily_order_extract(spark, data_dir, day, spec), path)
    return read_snapshot(spark, path, ORDER_COLUMNS)


def run_times(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each run's timestamp in the data time zone, and the start and end of its run date."""
    return with_report_times(Tables(spark, data_dir).runs, spec)


def territory_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (branch, WOK, STO) paths across all regions."""
    return get_distinct_paths(Tables(spark, data_dir).territory)


def counts_per_sto(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute the nine funnel counts on ``day`` for every hierarchy path in the region's sales history."""
    return compute_funnel_counts(
        get_region_sales(Tables(spark, data_dir).orders, spec), HIERARCHY_COLUMNS, day
    )


def counts_per_sto_by_request(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Run the stored funnel query for ``day`` and the region's canonical label."""
    return run_funnel_query(
        Tables(spark, data_dir).orders,
        FunnelRequest(day, spec.regional, spec.order_type),
        spec,
    )


def counts_with_idle_stos(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the STO counts, plus zero-filled rows for the region's STOs with no sales history."""
    tables = Tables(spark, data_dir)
    return with_idle_stos(
        sto_counts(get_region_sales(tables.orders, spec), [day]),
        tables.territory,
        [day],
        spec,
    )


def counts_with_hierarchy(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Join the zero-filled counts to the territory table's hierarchy paths on STO."""
    return join_territory(
        counts_with_idle_stos(spark, data_dir, day, spec),
        Tables(spark, data_dir).territory,
    )


def counts_with_targets(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Join the counts to their unrounded STO targets, producing the input to the scorecard aggregation."""
    return join_targets(
        counts_with_hierarchy(spark, data_dir, day, spec),
        Tables(spark, data_dir).targets,
    )


def territory_totals(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return counts and rounded targets per branch and WOK; missing targets are null."""
    tables = Tables(spark, data_dir)
    return roll_up_hierarchy(
        counts_with_idle_stos(spark, data_dir, day, spec),
        tables.territory,
        tables.targets,
    )


def totals_with_attainment(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Add each milestone's target attainment to the territory totals."""
    return with_target_attainment(territory_totals(spark, data_dir, day, spec))


def cards_before_gate(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fill nulls in all fifteen measures, including for territories without an IO or PS target."""
    return fill_null_measures(totals_with_attainment(spark, data_dir, day, spec))


def cards_after_gate(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the final scorecards, zeroing all targets of territories that lack an IO or a PS target."""
    return zero_invalid_targets(cards_before_gate(spark, data_dir, day, spec))


def woks_in_display_order(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the scorecard's WOKs, sorted and numbered by branch and then by name."""
    scorecards = cards_for(Tables(spark, data_dir), [day], spec, ["wok"])
    position = row_number().over(
        Window.partitionBy("business_date").orderBy("branch", "wok")
    )
    return sort_by_hierarchy(
        scorecards.select(position.alias("position"), "branch", "wok")
    )


def region_summary(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the region's counts, targets and unrounded attainment percentages."""
    return compute_region_totals(
        cards_for(Tables(spark, data_dir), [day], spec, ["branch"])
    )


def publication_status(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the publish status and scorecard row counts for ``day``."""
    return get_publish_status(cards_for(Tables(spark, data_dir), [day], spec))


def matrix_numbers(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the performance matrix rows before string formatting."""
    return stack_sections(cards_for(Tables(spark, data_dir), [day], spec), spec)


def conversion_labels(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Format each day's same-day conversion rates as percentage labels."""
    labels = {
        f"ps_per_{name}": format_percent_label(col("ps"), col(name))
        for name in MILESTONES[:-1]
    }
    return funnel_conversion(spark, data_dir, spec).withColumns(labels)


def podium_places(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each territory's position and tier on the four leaderboards."""
    leaderboards = attainment_leaderboard(spark, data_dir, day, spec)
    return leaderboards.select("level", "metric", "position", "territory", "tier")


def board_texts(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Format each of the four leaderboards as a text block for the digest."""
    return format_leaderboards(
        build_leaderboards(cards_for(Tables(spark, data_dir), [day], spec))
    )
