"""Analytics on the order update feed: state history and point-in-time views of each report run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from funnelboard.columns import MILESTONES
from funnelboard.functions.clock import (
    offset_from_midnight,
    to_calendar_date,
    to_epoch_minutes,
    next_daily_occurrence,
)
from funnelboard.operators.funnel import (
    event_count_aggs,
    explode_milestones,
    filter_in_scope,
    sum_aggs,
)
from funnelboard.operators.runs import (
    build_run_calendar,
    filter_runs_by_kind,
    with_next_cutoff,
)
from funnelboard.operators.skew import (
    GroupWindow,
    SlicedWindow,
    next_row,
    previous_row,
    sum_before,
    group_aggregate,
)
from funnelboard.operators.versions import (
    get_latest_versions,
    to_signed_changes,
    build_version_timeline,
)
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

_VERSION_KEY_COLUMNS = ("order_id", "last_update", "update_id")
_SCOPE_COLUMNS = ("region", "order_type")
_MILESTONE_TS_COLUMNS = tuple(f"{name}_ts" for name in MILESTONES)


def build_state_intervals(updates: DataFrame) -> DataFrame:
    """Merge each order's consecutive versions (by ``last_update``) with the same ``process_state`` into intervals."""

    def build_intervals(df: DataFrame, window: GroupWindow) -> DataFrame:
        versions = get_latest_versions(df, by=["last_update"])
        one = lit(1)
        numbered = window.add(
            versions,
            before=previous_row("process_state"),
            place=sum_before(one),
            total=group_aggregate(F.sum, one),
        )
        state_changes = numbered.filter(
            "before IS NULL OR NOT (before.process_state <=> process_state)"
        )
        return window.add(
            state_changes,
            earlier=sum_before(one),
            after=next_row("last_update", "place"),
        ).selectExpr(
            "order_id",
            "int(earlier + 1) AS spell_no",
            "process_state",
            "last_update AS valid_from",
            "after.last_update AS valid_to",
            "coalesce(after.place, total) - place AS versions",
        )

    valid_updates = updates.filter(
        "order_id IS NOT NULL AND last_update IS NOT NULL"
    ).select(*_VERSION_KEY_COLUMNS, "process_state")
    return SlicedWindow(
        ["order_id"], ["last_update"], to_epoch_minutes("last_update")
    ).only_where_needed(valid_updates, build_intervals)


def order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals each order spent in each state, regardless of the order in which updates arrived."""
    return build_state_intervals(Tables(spark, data_dir).updates)


def compute_counts_as_of_runs(
    updates: DataFrame, calendar: DataFrame, spec: ReportSpec
) -> DataFrame:
    """Compute IO, RE and PS counts per branch as of each run in ``calendar``.

    Versions are converted to signed deltas at the first run they are visible to. The deltas are aggregated
    before the join with the runs, so the work does not grow with the number of runs.
    """
    runs = calendar.select("run_id", "business_date", col("as_of").alias("cutoff"))
    updates_with_cutoff = with_next_cutoff(
        updates, "received_ts", runs
    ).withColumnRenamed("cutoff", "known_at")
    timeline = build_version_timeline(
        updates_with_cutoff.select(
            *_VERSION_KEY_COLUMNS,
            *_SCOPE_COLUMNS,
            *_MILESTONE_TS_COLUMNS,
            "branch",
            "known_at",
        )
    )
    changes = (
        explode_milestones(
            to_signed_changes(filter_in_scope(timeline, spec)),
            ["branch", "known_at", "sign"],
        )
        .groupBy(
            to_calendar_date("milestone_ts").alias("business_date"),
            "branch",
            "known_at",
        )
        .agg(*event_count_aggs(MILESTONES, weight="sign"))
    )
    return (
        changes.join(runs, "business_date")
        .filter(col("known_at") <= col("cutoff"))
        .groupBy("run_id", "branch", "business_date")
        .agg(*sum_aggs(MILESTONES))
        .filter(greatest(*MILESTONES) > 0)
    )


def as_seen_run_counts(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return branch counts as of each scheduled run, based on the actual arrival time of the updates."""
    tables = Tables(spark, data_dir)
    return compute_counts_as_of_runs(
        tables.updates,
        build_run_calendar(filter_runs_by_kind(tables.runs, "scheduled"), spec),
        spec,
    )


def compute_restatements(updates: DataFrame, spec: ReportSpec) -> DataFrame:
    """Compute the last-evening-run, closing and final counts per day, WOK and milestone."""
    changes = to_signed_changes(
        _get_versions_at_cutoffs(updates, spec, "wok", *_MILESTONE_TS_COLUMNS)
    )
    events = explode_milestones(changes, ["wok", "known_at", "sign"])

    def count_as_of(cutoff: Column) -> Column:
        return F.sum(when(col("known_at") <= cutoff, col("sign")).otherwise(0))

    evening_cutoff, closing_cutoff = _get_evening_and_closing_cutoffs(
        "milestone_ts", spec
    )
    return (
        events.groupBy(
            to_calendar_date("milestone_ts").alias("business_date"), "wok", "milestone"
        )
        .agg(
            count_as_of(evening_cutoff).alias("evening_count"),
            count_as_of(closing_cutoff).alias("closing_count"),
            F.sum("sign").alias("final_count"),
        )
        .filter(greatest("evening_count", "closing_count", "final_count") > 0)
        .selectExpr(
            "*",
            "closing_count - evening_count AS restated",
            "final_count - closing_count AS missed",
        )
    )


def closing_restatement(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the change in counts between the last evening run and the closing run, and the change after closing."""
    return compute_restatements(Tables(spark, data_dir).updates, spec)


def diff_extracts(updates: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return the services ``added``, ``removed`` or ``changed`` between each day's last two extracts."""

    def get_latest_order_as_of(cutoff: Column) -> Column:
        is_current = (col("known_at") <= cutoff) & coalesce(
            col("replaced_at") > cutoff, lit(True)
        )
        return F.max(
            when(is_current, struct("last_update", "order_id", "process_state"))
        )

    evening_cutoff, closing_cutoff = _get_evening_and_closing_cutoffs("io_ts", spec)
    return (
        _get_versions_at_cutoffs(updates, spec, "service_id", "process_state", "io_ts")
        .filter(col("known_at") <= closing_cutoff)
        .groupBy(to_calendar_date("io_ts").alias("io_date"), "service_id")
        .agg(
            get_latest_order_as_of(evening_cutoff).alias("old"),
            get_latest_order_as_of(closing_cutoff).alias("new"),
        )
        .filter(
            "NOT (old.order_id <=> new.order_id AND old.process_state <=> new.process_state)"
        )
        .selectExpr(
            "io_date",
            "service_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "old.order_id AS old_order_id",
            "new.order_id AS new_order_id",
            "old.process_state AS old_state",
            "new.process_state AS new_state",
        )
    )


def closing_extract_changes(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the services each closing run adds, removes or changes relative to the day's last evening extract."""
    return diff_extracts(Tables(spark, data_dir).updates, spec)


def _get_evening_and_closing_cutoffs(
    ts_col: str, spec: ReportSpec
) -> tuple[Column, Column]:
    return offset_from_midnight(
        ts_col, spec.intraday_cutoffs[-1]
    ), offset_from_midnight(ts_col, spec.closing_cutoff)


def _get_versions_at_cutoffs(
    updates: DataFrame, spec: ReportSpec, *columns: str
) -> DataFrame:
    """Return the in-scope versions that are current now or were current at any last evening run or closing run."""
    known_at = least(
        *(
            next_daily_occurrence("received_ts", cutoff)
            for cutoff in (spec.intraday_cutoffs[-1], spec.closing_cutoff)
        )
    )
    updates_with_cutoff = updates.select(
        *_VERSION_KEY_COLUMNS, *_SCOPE_COLUMNS, *columns, known_at.alias("known_at")
    )
    return filter_in_scope(build_version_timeline(updates_with_cutoff), spec)
