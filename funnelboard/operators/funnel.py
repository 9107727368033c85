"""Filter orders to a report's scope and count their milestones.

Counts use simple aggregates, which Spark partially aggregates before the shuffle. Each task emits one
row per territory regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from funnelboard.columns import COUNT_COLUMNS, MILESTONES
from funnelboard.functions.clock import (
    date_array_literal,
    to_calendar_date,
    is_on_date,
    is_on_any_date,
)
from funnelboard.functions.labels import product_segment
from funnelboard.operators.grids import fill_grid
from funnelboard.settings import ReportSpec


def in_scope(spec: ReportSpec) -> Column:
    """Return a predicate matching the report's region and order type. Labels must match exactly."""
    return col("region").isin(*spec.region_labels) & (
        col("order_type") == spec.order_type
    )


def filter_in_scope(orders: DataFrame, spec: ReportSpec) -> DataFrame:
    """Filter to the region's sales. The predicate is pushed down to the scan."""
    return orders.filter(in_scope(spec))


def filter_by_milestone_day(orders: DataFrame, milestone: str, day: date) -> DataFrame:
    """Filter to orders that reached ``milestone`` on ``day``. Days start at midnight; nulls never match."""
    return orders.filter(is_on_date(f"{milestone}_ts", day))


def with_report_columns(orders: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add ``segment`` and ``sto``, an alias of ``sto_co`` that matches the territory table."""
    segment = product_segment(col("product_commercial_name"), spec.ezw_keywords)
    return orders.select("*", col("sto_co").alias("sto"), segment.alias("segment"))


def get_region_sales(orders: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return the region's sales with ``sto`` and ``segment``, used as the ``sales`` input to other functions."""
    return with_report_columns(filter_in_scope(orders, spec), spec)


def explode_milestones(
    sales: DataFrame,
    columns: Sequence[str],
    milestones: Sequence[str] = MILESTONES,
    keep_unreached: bool = False,
) -> DataFrame:
    """Unpivot to one row per order and reached milestone, with ``columns``, ``milestone`` and ``milestone_ts``.

    If ``keep_unreached`` is set, unreached milestones are included with a null timestamp. This preserves
    territories whose orders have not reached any milestone.
    """
    timestamps = sales.select(
        *columns, *(col(f"{name}_ts").alias(name) for name in milestones)
    )
    events = timestamps.unpivot(
        list(columns), list(milestones), "milestone", "milestone_ts"
    )
    return events if keep_unreached else events.filter(col("milestone_ts").isNotNull())


def event_count_aggs(
    count_columns: Iterable[str] = COUNT_COLUMNS, weight: str = "1"
) -> list[Column]:
    """Build aggregates for counts such as ``io`` and ``ps_ih`` over the output of ``explode_milestones``.

    ``weight`` is a SQL expression for each event's contribution, such as a column holding -1 for corrections.
    """
    return _counts(count_columns, "milestone = '{milestone}'", weight)


def sum_aggs(columns: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def compute_funnel_counts(
    sales: DataFrame, keys: Sequence[str], day: date
) -> DataFrame:
    """Compute the nine funnel counts on ``day`` for every ``keys`` group with a sale on any date.

    Orders with a null product name have no segment, so a total can exceed the sum of its IH and EZW counts.
    """
    milestone_flags = sales.select(
        *keys,
        "segment",
        *(is_on_date(f"{name}_ts", day).alias(name) for name in MILESTONES),
    )
    # Product name matching is a third of the cost, so evaluate it only for the few orders active on this day.
    segmented = milestone_flags.withColumn(
        "segment", expr(f"IF({' OR '.join(MILESTONES)}, segment, NULL)")
    )
    return segmented.groupBy(*keys).agg(*_counts(COUNT_COLUMNS, "{milestone}", "1"))


def compute_daily_counts(
    sales: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str] = COUNT_COLUMNS,
    weight: str = "1",
) -> DataFrame:
    """Count milestone events by event date (``business_date``) and ``keys``, omitting groups with no events."""
    events = explode_milestones(
        sales.selectExpr("*", f"{weight} AS weight"), [*keys, "segment", "weight"]
    )
    return events.groupBy(
        to_calendar_date("milestone_ts").alias("business_date"), *keys
    ).agg(*event_count_aggs(count_columns, "weight"))


def compute_calendar_counts(
    sales: DataFrame,
    keys: Sequence[str],
    days: Sequence[date],
    count_columns: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Compute zero-filled counts on each of ``days`` for every ``keys`` group in ``sales``, in a single scan."""
    milestones = [
        name
        for name in MILESTONES
        if any(column.startswith(name) for column in count_columns)
    ]
    events = explode_milestones(
        sales, [*keys, "segment"], milestones, keep_unreached=True
    )
    day = when(is_on_any_date("milestone_ts", days), to_calendar_date("milestone_ts"))
    sparse_counts = events.groupBy(*keys, day.alias("business_date")).agg(
        *event_count_aggs(count_columns)
    )
    return fill_grid(sparse_counts, keys, "business_date", date_array_literal(days))


def _counts(
    count_columns: Iterable[str], condition_template: str, weight: str
) -> list[Column]:
    def build_count_agg(name: str) -> Column:
        milestone, _, segment = name.partition("_")
        condition = condition_template.format(milestone=milestone) + (
            f" AND segment = '{segment}'" if segment else ""
        )
        return expr(f"sum(IF({condition}, {weight}, 0)) AS {name}")

    return [build_count_agg(name) for name in count_columns]
