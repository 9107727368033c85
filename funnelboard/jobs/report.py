"""End-to-end report job that reads the source tables and publishes the outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from funnelboard.functions.clock import timestamp_ntz_literal
from funnelboard.operators.extract import daily_extract
from funnelboard.operators.leaderboard import digests
from funnelboard.operators.matrix import build_display_matrix
from funnelboard.operators.messages import build_notices, report_text
from funnelboard.operators.runs import build_run_calendar, create_single_run
from funnelboard.operators.scorecard import (
    sort_by_hierarchy,
    select_level,
    get_publish_status,
)
from funnelboard.plans.scorecards import cards_for
from funnelboard.scratch import cached, materialize, new_scratch_path
from funnelboard.session import run_concurrently
from funnelboard.settings import DEFAULT_DAY, DEFAULT_RUN, DEFAULT_SPEC, ReportSpec
from funnelboard.sinks.export import read_snapshot, snapshot_overwrite
from funnelboard.sinks.parquet import replace_table
from funnelboard.sources.schemas import ORDER_COLUMNS
from funnelboard.sources.tables import Tables

EXTRACT = "daily_order_extract"

# Maps each output to the SQL aggregate that computes its control total for a milestone.
_CONTROL_TOTALS = {
    EXTRACT: "NULL",
    "wok_scorecard": "sum({milestone})",
    "branch_scorecard": "sum({milestone})",
    "performance_matrix": "max({milestone}_total) FILTER (WHERE row_kind = 'region')",
    "performance_digest": "sum({milestone})",
}
OUTPUTS = tuple(_CONTROL_TOTALS)

GUARD_SCENARIOS = {
    "normal": (datetime(2024, 6, 1, 23, 15), DEFAULT_SPEC),
    "quiet_day": (datetime(2023, 1, 2, 23, 15), DEFAULT_SPEC),
    "unknown_region": (datetime(2024, 6, 1, 23, 15), DEFAULT_SPEC.for_region("VOID")),
}


class ReportError(RuntimeError):
    """Raised when a report run fails. The run is safe to retry."""


@dataclass(frozen=True)
class NoDataNotice:
    """Notification to send instead of the report when a run finds no data."""

    range_start: datetime
    range_end: datetime
    message: str


@dataclass(frozen=True)
class RunResult:
    """Outcome of a report run. ``status`` is ``published``, or ``no_data`` with a ``notice``."""

    status: str
    wok_rows: int
    branch_rows: int
    business_date: date
    as_of: datetime
    notice: NoDataNotice | None = None


def run_report(
    tables: Tables,
    run_ts: datetime,
    output_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    outputs: Sequence[str] = OUTPUTS,
) -> RunResult:
    """Publish the report for a run started at ``run_ts``, writing each output to a subdirectory of ``output_dir``.

    The extract is CSV and the other outputs are Parquet. Each is fully overwritten, so runs are idempotent. All
    outputs are staged in scratch space first, and none is overwritten unless staging succeeds for all. If a
    scorecard is empty, nothing is written and the result contains the notice to send.

    Raises:
        ReportError: If a table cannot be read or an output cannot be written.
    """
    business_date = spec.business_date(run_ts)
    try:
        tables.require_columns("order_detail", "territory", "targets")
        with cached(cards_for(tables, [business_date], spec)) as cards:
            result = RunResult(
                *get_publish_status(cards).first(),
                business_date,
                run_ts - spec.clock_lead,
            )
            if result.status == "no_data":
                notice = (
                    build_notices(
                        _build_single_run_calendar(tables, run_ts, spec), spec
                    )
                    .drop("run_id", "region")
                    .first()
                )
                return replace(result, notice=NoDataNotice(*notice))
            staged_dfs = run_concurrently(
                tables.spark,
                partial(_stage_output, tables, cards, run_ts, spec),
                outputs,
            )
        run_concurrently(
            tables.spark,
            lambda output: _publish_output(*output, output_dir),
            zip(outputs, staged_dfs),
        )
    except Exception as error:
        raise ReportError(
            f"the {run_ts} run for {spec.regional} failed: {error}"
        ) from error
    return result


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the published ``OUTPUTS`` by name."""
    path = f"{output_dir}/{name}"
    return (
        read_snapshot(spark, path, ORDER_COLUMNS)
        if name == EXTRACT
        else spark.read.parquet(path)
    )


def render_published_message(
    spark: SparkSession, output_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> str:
    """Render the report published in ``output_dir`` as a message ready to send."""
    return (
        read_output(spark, output_dir, "performance_digest")
        .select(report_text(spec))
        .first()[0]
    )


def compute_control_totals(
    spark: SparkSession, output_dir: str, result: RunResult
) -> DataFrame:
    """Compute each published output's row count and IO and PS totals for reconciliation."""

    def summarize_output(name: str) -> DataFrame:
        if result.status == "published":
            output_df = read_output(spark, output_dir, name)
            total_exprs = [
                "count(*)",
                *(
                    _CONTROL_TOTALS[name].format(milestone=milestone)
                    for milestone in ("io", "ps")
                ),
            ]
        else:
            output_df, total_exprs = spark.range(1), ["NULL"] * 3
        return output_df.select(
            lit(name),
            lit(result.status),
            lit(result.business_date),
            timestamp_ntz_literal(result.as_of),
            *(expr(total_expr).cast("long") for total_expr in total_exprs),
        ).toDF("output", "status", "business_date", "as_of", "row_count", "io", "ps")

    return reduce(DataFrame.unionByName, map(summarize_output, OUTPUTS))


def scheduled_report_run(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the extract, both scorecards, the matrix and the digest, and return their control totals."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    return compute_control_totals(
        spark, output_dir, run_report(Tables(spark, data_dir), run_ts, output_dir, spec)
    )


def no_data_guard(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, tuple[datetime, ReportSpec]] = GUARD_SCENARIOS,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Dry-run each scenario in scratch space and report its effect on the published extract for ``day``.

    A day with no orders empties the extract, while settings that match no data leave it unchanged.
    """
    tables = Tables(spark, data_dir)

    def dry_run_scenario(published_df: DataFrame, scenario: str) -> DataFrame:
        run_ts, run_spec = scenarios[scenario]
        output_dir = new_scratch_path(spark, "rehearsal")
        snapshot_overwrite(published_df, f"{output_dir}/{EXTRACT}")
        result = run_report(tables, run_ts, output_dir, run_spec, outputs=[EXTRACT])
        return read_output(spark, output_dir, EXTRACT).select(
            lit(scenario).alias("scenario"),
            lit(result.status).alias("status"),
            lit(result.wok_rows).cast("long").alias("wok_rows"),
            lit(result.branch_rows).cast("long").alias("branch_rows"),
            count("*").alias("extract_rows"),
        )

    with cached(daily_extract(tables.orders, day, spec)) as published_df:
        return reduce(
            DataFrame.unionByName,
            run_concurrently(spark, partial(dry_run_scenario, published_df), scenarios),
        )


def _build_single_run_calendar(
    tables: Tables, run_ts: datetime, spec: ReportSpec
) -> DataFrame:
    return build_run_calendar(create_single_run(tables.spark, run_ts), spec)


def _stage_output(
    tables: Tables, cards: DataFrame, run_ts: datetime, spec: ReportSpec, name: str
) -> DataFrame:
    builders = {
        EXTRACT: lambda: daily_extract(tables.orders, spec.business_date(run_ts), spec),
        "wok_scorecard": lambda: select_level(cards, "wok"),
        "branch_scorecard": lambda: select_level(cards, "branch"),
        "performance_matrix": lambda: build_display_matrix(cards, spec),
        "performance_digest": lambda: digests(
            cards, _build_single_run_calendar(tables, run_ts, spec), spec
        ),
    }
    return materialize(builders[name](), name)


def _publish_output(name: str, df: DataFrame, output_dir: str) -> None:
    if name == EXTRACT:
        snapshot_overwrite(df, f"{output_dir}/{name}")
    else:
        replace_table(
            sort_by_hierarchy(df) if name.endswith("_scorecard") else df,
            f"{output_dir}/{name}",
        )
