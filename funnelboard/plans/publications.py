"""Published report outputs: the performance matrix, leaderboards, digest and order extract."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from funnelboard.operators.extract import daily_extract
from funnelboard.operators.grids import collect_distinct_dates
from funnelboard.operators.leaderboard import digests, build_leaderboards
from funnelboard.operators.matrix import assign_cell_bands, build_display_matrix
from funnelboard.operators.messages import build_notices, build_run_messages
from funnelboard.operators.runs import build_run_calendar
from funnelboard.operators.scorecard import get_publish_status
from funnelboard.plans.scorecards import cards_for
from funnelboard.settings import DEFAULT_DAY, DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

# The default spec, plus one whose region matches no data.
PUBLICATION_SPECS = (DEFAULT_SPEC, DEFAULT_SPEC.for_region("VOID"))


def performance_matrix(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build the performance matrix: formatted region, branch and WOK rows, numbered in display order."""
    return build_display_matrix(cards_for(Tables(spark, data_dir), [day], spec), spec)


def matrix_cell_bands(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Assign a red, amber, green or neutral band to each cell of the performance matrix."""
    return assign_cell_bands(performance_matrix(spark, data_dir, day, spec), spec)


def attainment_leaderboard(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rank branches and WOKs by IO and by PS attainment, with a tier and formatted line for each entry."""
    return build_leaderboards(cards_for(Tables(spark, data_dir), [day], spec)).drop(
        "business_date"
    )


def performance_digest(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build each logged run's digest: heading, IO and PS summaries, IO-to-PS rate and four leaderboards."""
    tables = Tables(spark, data_dir)
    calendar = build_run_calendar(tables.runs, spec)
    return digests(
        cards_for(tables, collect_distinct_dates(calendar, "business_date"), spec),
        calendar,
        spec,
    )


def report_message(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Render each logged run's message: the summaries and four leaderboards, or the no-data notice."""
    calendar = build_run_calendar(Tables(spark, data_dir).runs, spec)
    return build_run_messages(performance_digest(spark, data_dir, spec), calendar, spec)


def no_data_notice(
    spark: SparkSession, data_dir: str, specs: Sequence[ReportSpec] = PUBLICATION_SPECS
) -> DataFrame:
    """Return each logged run's no-data notice and time range for every spec that matches no data."""
    tables = Tables(spark, data_dir)

    def build_notices_for_spec(spec: ReportSpec) -> DataFrame:
        # The territory list is based on the full history, so the status of one date applies to every run.
        status = (
            get_publish_status(cards_for(tables, [DEFAULT_DAY], spec))
            .select("status")
            .scalar()
        )
        return build_notices(build_run_calendar(tables.runs, spec), spec).filter(
            status == "no_data"
        )

    return reduce(DataFrame.unionByName, map(build_notices_for_spec, specs))


def daily_order_extract(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return all 133 columns of the sales that reached IO on ``day``, deduplicated by service."""
    return daily_extract(Tables(spark, data_dir).orders, day, spec)


def one_row_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's latest order across the full history, with its row count before deduplication."""
    detail_columns = [
        "order_type",
        "process_state",
        "sto_co",
        "product_commercial_name",
    ]
    return (
        Tables(spark, data_dir)
        .orders.groupBy("service_id")
        .agg(
            F.max(struct("last_update", "order_id", *detail_columns)).alias("latest"),
            count("*").alias("source_rows"),
        )
        .select(
            "service_id",
            *(
                f"latest.{name}"
                for name in ("order_id", "last_update", *detail_columns)
            ),
            "source_rows",
        )
    )
