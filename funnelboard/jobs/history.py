"""Jobs that maintain the daily history tables for scorecards, funnel counts and extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from funnelboard.columns import (
    DATED_SCORECARD_SCHEMA,
    MEASURE_COLUMNS,
    HIERARCHY_COLUMNS,
)
from funnelboard.functions.clock import timestamp_ntz_literal
from funnelboard.operators.extract import build_dated_extracts, get_sales_by_io_date
from funnelboard.operators.funnel import compute_daily_counts, get_region_sales
from funnelboard.operators.scorecard import BY_DATE, select_level
from funnelboard.plans.scorecards import cards_for
from funnelboard.scratch import cached, new_scratch_path
from funnelboard.settings import (
    DEFAULT_DAY,
    DEFAULT_PERIOD,
    DEFAULT_RUN,
    DEFAULT_SPEC,
    DateRange,
    ReportSpec,
)
from funnelboard.sinks.ledger import MetadataStore, pin_settings
from funnelboard.sinks.parquet import DatePartitionedTable, replace_table
from funnelboard.sources.tables import Tables

# The last evening run of a month, the closing run that restates it, and the next month's first run.
RUNS_AROUND_CLOSING = (
    DEFAULT_RUN,
    datetime(2024, 6, 1, 8, 15),
    datetime(2024, 6, 1, 10, 15),
)


def record_scorecards(
    tables: Tables, run_ts: datetime, output_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DatePartitionedTable:
    """Write a run's branch and WOK scorecards, overwriting the partition for its business date.

    Intraday and closing runs differ only in business date. That date's targets apply even if the run starts in
    the next month. A run with no data leaves the existing rows unchanged.
    """
    tables.require_same_columns("order_detail", "territory", "targets")
    business_date = spec.business_date(run_ts)
    scorecards_df = cards_for(tables, [business_date], spec).select(
        "business_date",
        "level",
        "territory",
        timestamp_ntz_literal(run_ts).alias("run_ts"),
        lit(spec.is_closing(run_ts)).alias("is_closing"),
        *MEASURE_COLUMNS,
    )
    history_table = DatePartitionedTable(
        tables.spark, f"{output_dir}/run_scorecards", scorecards_df.schema
    )
    with cached(scorecards_df):
        if scorecards_df.count():
            pin_settings(tables.spark, output_dir, spec)
            history_table.replace_dates(scorecards_df, [business_date])
    return history_table


def closing_report_run(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RUNS_AROUND_CLOSING,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Record the scorecards of one or more runs sequentially and return the stored table."""
    tables, output_dir = Tables(spark, data_dir), output_dir or new_scratch_path(
        spark, "history"
    )
    history_tables = [
        record_scorecards(tables, run_ts, output_dir, spec) for run_ts in run_times
    ]
    return history_tables[-1].read()


def backfill_scorecards(
    tables: Tables,
    first: date,
    last: date,
    output_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    recompute: bool = False,
) -> DatePartitionedTable:
    """Backfill WOK scorecards from ``first`` to ``last``, skipping completed dates.

    All missing dates are computed in one scan of the orders. If none are missing, the orders are not read. Set
    ``recompute`` to overwrite completed dates too, for example after correcting the source tables.

    Raises:
        SettingsMismatchError: If ``output_dir`` contains history written with a different ``spec``.
    """
    history_table = DatePartitionedTable(
        tables.spark, f"{output_dir}/wok_scorecards", DATED_SCORECARD_SCHEMA
    )
    # Track completion separately: a partition may be incomplete if the job stopped while moving files into it.
    checkpoint_store = MetadataStore(tables.spark, output_dir, "backfilled")
    checkpoints = {} if recompute else checkpoint_store.read()
    completed_dates = {
        day for day in history_table.dates() if checkpoints.get(str(day))
    }
    missing_dates = sorted(set(DateRange(first, last).days) - completed_dates)
    scorecards_df = select_level(
        cards_for(tables, missing_dates, spec, ["wok"]), "wok", BY_DATE
    )
    pin_settings(tables.spark, output_dir, spec)
    if missing_dates:
        tables.require_same_columns("order_detail", "territory", "targets")
        checkpoint_store.update(**dict.fromkeys(map(str, missing_dates), False))
        history_table.replace_dates(scorecards_df, missing_dates)
        checkpoint_store.update(**dict.fromkeys(map(str, missing_dates), True))
    return history_table


def scorecard_backfill(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the WOK scorecards for a period and return the stored table.

    The first month is written separately so that it is available for validation, then the job resumes for the
    full period.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "history")
    first_month_end = DateRange(period.first, period.first).whole_months().last
    backfill_scorecards(
        tables, period.first, min(first_month_end, period.last), output_dir, spec
    )
    return backfill_scorecards(
        tables, period.first, period.last, output_dir, spec
    ).read()


def daily_funnel_counts(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the nine funnel counts per day and STO over the full history and return the stored table."""
    path = f"{output_dir or new_scratch_path(spark, 'history')}/daily_funnel_counts"
    counts_df = compute_daily_counts(
        get_region_sales(Tables(spark, data_dir).orders, spec), HIERARCHY_COLUMNS
    )
    return replace_table(counts_df.sortWithinPartitions("business_date"), path)


def archive_extracts(
    tables: Tables,
    output_dir: str,
    day: date | None = None,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DatePartitionedTable:
    """Archive the full extract for ``day``, or for every IO date if omitted, partitioned by date.

    Partitions for dates no longer in the order table are retained.
    """
    tables.require_same_columns("order_detail")
    extracts_df = build_dated_extracts(
        (
            tables.orders
            if day is None
            else get_sales_by_io_date(tables.orders, day, spec)
        ),
        spec,
    )
    archive = DatePartitionedTable(
        tables.spark,
        f"{output_dir}/extract_archive",
        extracts_df.schema,
        "io_date",
        large=True,
    )
    pin_settings(tables.spark, output_dir, spec)
    archive.replace_dates(extracts_df, None if day is None else [day])
    return archive


def extract_backfill(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill all extracts, rewrite ``day`` as its daily run would, and return an index of the archived orders."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "history")
    archive_extracts(tables, output_dir, spec=spec)
    archive_df = archive_extracts(tables, output_dir, day, spec).read()
    return archive_df.select(
        "io_date",
        "service_id",
        "order_id",
        "sto_co",
        "process_state",
        "io_ts",
        "last_update",
    )
