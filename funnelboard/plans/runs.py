"""Queries that compute results per report run or request."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from funnelboard.columns import COUNT_COLUMNS
from funnelboard.functions.clock import date_array_literal, to_calendar_date, end_of_day
from funnelboard.functions.numbers import coalesce_zero
from funnelboard.operators.funnel import (
    event_count_aggs,
    explode_milestones,
    get_region_sales,
    with_report_columns,
)
from funnelboard.operators.grids import collect_distinct_dates, pad_grid
from funnelboard.operators.runs import (
    build_run_calendar,
    filter_runs_by_kind,
    create_single_run,
    with_next_cutoff,
)
from funnelboard.operators.scorecard import compute_region_totals
from funnelboard.plans.scorecards import cards_for
from funnelboard.settings import DEFAULT_DAY, DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

STORED_FUNNEL_QUERY = """
    SELECT branch, wok, sto,
           count_if(at_ps) AS ps,
           count_if(at_io) AS io,
           count_if(at_re) AS re,
           count_if(at_ps AND segment = 'ih') AS ps_ih,
           count_if(at_io AND segment = 'ih') AS io_ih,
           count_if(at_re AND segment = 'ih') AS re_ih,
           count_if(at_ps AND segment = 'ezw') AS ps_ezw,
           count_if(at_io AND segment = 'ezw') AS io_ezw,
           count_if(at_re AND segment = 'ezw') AS re_ezw
    FROM (
        SELECT branch, wok, sto, segment,
               date(ps_ts) = :day AS at_ps, date(io_ts) = :day AS at_io, date(re_ts) = :day AS at_re
        FROM {orders}
        WHERE region = :region AND order_type = :order_type
    )
    GROUP BY branch, wok, sto
"""


class FunnelRequest(NamedTuple):
    """Bind parameters for ``STORED_FUNNEL_QUERY``."""

    day: date
    region: str
    order_type: str


# The last example shows that parameter binding treats a SQL injection attempt as a literal value.
EXAMPLE_REQUESTS = (
    FunnelRequest(DEFAULT_DAY, "EAST", "NEW SALES"),
    FunnelRequest(date(2024, 5, 30), "WEST", "NEW SALES"),
    FunnelRequest(DEFAULT_DAY, "EAST", "CHANGE"),
    FunnelRequest(DEFAULT_DAY, "EAST' OR '1'='1", "NEW SALES"),
)


def reporting_calendar(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each run's business date, target month, day type and timestamp in the data time zone."""
    return build_run_calendar(Tables(spark, data_dir).runs, spec).drop(
        "run_ts", "run_kind"
    )


def compute_totals_per_run(
    tables: Tables, runs: DataFrame, spec: ReportSpec
) -> DataFrame:
    """Compute region totals and attainment over each run's full business date."""
    run_dates = build_run_calendar(runs, spec).select("run_id", "business_date")
    totals = compute_region_totals(
        cards_for(
            tables, collect_distinct_dates(run_dates, "business_date"), spec, ["branch"]
        )
    )
    return (
        run_dates.join(totals, "business_date", "left")
        .fillna(0)
        .select("run_id", *totals.columns)
    )


def compute_on_demand_totals(
    tables: Tables, requested_at: datetime, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute region totals and attainment for one request. ``requested_at`` is in the run time zone."""
    return compute_totals_per_run(
        tables, create_single_run(tables.spark, requested_at), spec
    )


def on_demand_reports(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute region totals for every manual request in the run log, in a single scan of the orders."""
    tables = Tables(spark, data_dir)
    return compute_totals_per_run(
        tables, filter_runs_by_kind(tables.runs, "manual"), spec
    )


def compute_day_to_date_counts(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each WOK's nine funnel counts from midnight to each run; closing runs cover the full day.

    Each milestone event is counted once, at the first run cutoff that includes it. A running sum then
    carries it forward to the day's later runs, which avoids duplicating the orders for every run.
    """
    cutoff = when(col("is_closing"), end_of_day("business_date")).otherwise(
        col("as_of")
    )
    runs = calendar.select(
        "run_id", "business_date", "is_closing", cutoff.alias("cutoff")
    )
    events = explode_milestones(sales, ["wok", "segment"], keep_unreached=True)
    incremental_counts = (
        with_next_cutoff(events, "milestone_ts", runs)
        .groupBy("wok", "cutoff")
        .agg(*event_count_aggs())
        .withColumn("business_date", to_calendar_date("cutoff"))
    )

    # Each (WOK, day) padding row has a null cutoff. The join expands it to one row per run on that day.
    padded_counts = pad_grid(
        incremental_counts,
        ["wok"],
        "business_date",
        date_array_literal(collect_distinct_dates(runs, "business_date")),
    )
    run_cutoffs = runs.withColumnsRenamed(
        {"business_date": "run_date", "cutoff": "run_cutoff"}
    )
    timeline = padded_counts.join(
        run_cutoffs, expr("business_date = run_date AND cutoff IS NULL"), "left"
    )
    cumulative_window = Window.partitionBy("wok", "business_date").orderBy(
        coalesce("cutoff", "run_cutoff")
    )
    running_totals = (
        coalesce_zero(F.sum(name).over(cumulative_window)).alias(name)
        for name in COUNT_COLUMNS
    )
    return timeline.select(
        "run_id", "wok", "business_date", "is_closing", *running_totals
    ).filter("run_id IS NOT NULL")


def hourly_snapshots(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reconstruct each WOK's day-to-date counts at every scheduled run from the milestone timestamps."""
    tables = Tables(spark, data_dir)
    calendar = build_run_calendar(filter_runs_by_kind(tables.runs, "scheduled"), spec)
    return compute_day_to_date_counts(get_region_sales(tables.orders, spec), calendar)


def run_funnel_query(
    orders: DataFrame, request: FunnelRequest, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Run ``STORED_FUNNEL_QUERY``. Request values are bound as parameters, never interpolated into the SQL."""
    return orders.sparkSession.sql(
        STORED_FUNNEL_QUERY, request._asdict(), orders=with_report_columns(orders, spec)
    )


def bound_report_query(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[FunnelRequest] = EXAMPLE_REQUESTS,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return STO funnel counts for each request, with ``request_no`` starting at 1."""
    orders = Tables(spark, data_dir).orders
    results = (
        run_funnel_query(orders, request, spec).select(
            lit(request_no).alias("request_no"), "*"
        )
        for request_no, request in enumerate(requests, start=1)
    )
    return reduce(DataFrame.unionByName, results)
