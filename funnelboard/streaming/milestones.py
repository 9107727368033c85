"""Streaming jobs over milestone events, deduplicated to the first update that reports each one."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from funnelboard.columns import MILESTONES
from funnelboard.functions.clock import (
    offset_from_midnight,
    to_calendar_date,
    day_type,
    hour_start,
    to_epoch_minutes,
    format_year_month,
    seconds_between,
)
from funnelboard.operators.funnel import explode_milestones, get_region_sales
from funnelboard.operators.skew import (
    SlicedWindow,
    lookup_join,
    sum_before,
    group_aggregate,
)
from funnelboard.operators.targets import compute_wok_targets
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sinks.parquet import BatchLog
from funnelboard.sinks.running_counts import RunningCounts
from funnelboard.sources.tables import Tables
from funnelboard.streaming.job import ARRIVAL_ORDER, UpdateJob, deduplicate_by_arrival

_IS_ON_TIME = "received_ts <= closes_at"


def get_first_milestone_reports(
    updates_df: DataFrame, spec: ReportSpec, *columns: str
) -> DataFrame:
    """Return the first event per sale and milestone, with its ``business_date`` and cutoff (``closes_at``).

    ``columns`` come from the first update that reports the milestone; later corrections are ignored.
    """
    sales_df = get_region_sales(updates_df.filter(col("order_id").isNotNull()), spec)
    events_df = deduplicate_by_arrival(
        explode_milestones(sales_df, ["order_id", *ARRIVAL_ORDER, *columns]),
        ["order_id", "milestone"],
    )
    return events_df.withColumns(
        {
            "business_date": to_calendar_date("milestone_ts"),
            "closes_at": offset_from_midnight("milestone_ts", spec.closing_cutoff),
        }
    )


class HourlyFunnel(UpdateJob):
    """Counts milestones received by their business date's cutoff, per hour, branch and segment."""

    _KEYS = "hour_start timestamp_ntz, branch string, milestone string"

    @cached_property
    def _arrivals(self) -> BatchLog:
        schema = (
            f"business_date date, {self._KEYS}, total bigint, ih bigint, ezw bigint"
        )
        return BatchLog(self.spark, f"{self.folder}/arrivals", schema)

    @cached_property
    def _counts(self) -> RunningCounts:
        return RunningCounts(
            self.spark, f"{self.folder}/hourly", self._KEYS, ["total", "ih", "ezw"]
        )

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        return get_first_milestone_reports(
            updates_df, self.spec, "branch", "segment"
        ).filter(_IS_ON_TIME)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = hour_start("milestone_ts").alias("hour_start")
        segment_counts = (
            count_if(col("segment") == name).alias(name) for name in ("ih", "ezw")
        )
        grouped = batch_df.groupBy("business_date", hour, "branch", "milestone")
        self._counts.add(
            batch_id,
            self._arrivals.write(
                batch_id, grouped.agg(count("*").alias("total"), *segment_counts)
            ),
        )

    def read(self) -> DataFrame:
        return self._counts.table.read().drop("business_date")


class LateMilestones(UpdateJob):
    """Logs milestones that are first received after their business date's cutoff."""

    @cached_property
    def _log(self) -> BatchLog:
        schema = """order_id bigint, milestone string, wok string, milestone_ts timestamp_ntz,
                    received_ts timestamp_ntz, seconds_late bigint"""
        return BatchLog(self.spark, f"{self.folder}/late_milestones", schema)

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        late_df = get_first_milestone_reports(updates_df, self.spec, "wok").filter(
            f"NOT {_IS_ON_TIME}"
        )
        return late_df.withColumn(
            "seconds_late",
            floor(seconds_between("closes_at", "received_ts")).cast("long"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._log.read()


class TargetReached(UpdateJob):
    """Logs the arrival time at which a WOK's IH count for a business date and milestone reaches its target."""

    _GOAL = ["business_date", "wok", "milestone"]
    _GOAL_SCHEMA = "business_date date, wok string, milestone string"

    @cached_property
    def _arrivals(self) -> BatchLog:
        schema = f"{self._GOAL_SCHEMA}, received_ts timestamp_ntz, reports bigint"
        return BatchLog(self.spark, f"{self.folder}/arrivals", schema)

    @cached_property
    def _counts(self) -> RunningCounts:
        return RunningCounts(
            self.spark,
            f"{self.folder}/progress",
            "wok string, milestone string",
            ["so_far"],
        )

    @cached_property
    def _log(self) -> BatchLog:
        schema = f"{self._GOAL_SCHEMA}, target bigint, reached_ts timestamp_ntz"
        return BatchLog(self.spark, f"{self.folder}/announcements", schema)

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        events_df = get_first_milestone_reports(updates_df, self.spec, "wok", "segment")
        return events_df.filter(f"{_IS_ON_TIME} AND segment = 'ih' AND wok IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_by_ts_df = batch_df.groupBy(*self._GOAL, "received_ts").agg(
            count("*").alias("reports")
        )
        arrivals_df = self._arrivals.write(batch_id, counts_by_ts_df)
        totals_df = self._counts.add(
            batch_id,
            arrivals_df.groupBy(*self._GOAL).agg(F.sum("reports").alias("so_far")),
        )
        targets_met_df = self._with_targets(totals_df).filter(
            "target BETWEEN 1 AND so_far"
        )
        event_count = col("reports")
        cumulative_df = SlicedWindow(
            self._GOAL, ["received_ts"], to_epoch_minutes("received_ts")
        ).add(
            lookup_join(arrivals_df, targets_met_df, self._GOAL),
            earlier=sum_before(event_count),
            in_batch=group_aggregate(F.sum, event_count),
        )
        count_before = col("so_far") - col("in_batch") + col("earlier")
        reached_df = cumulative_df.filter(
            col("target").between(count_before + 1, count_before + event_count)
        )
        self._log.write(
            batch_id, reached_df.withColumnRenamed("received_ts", "reached_ts")
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def _with_targets(self, totals_df: DataFrame) -> DataFrame:
        # Reload the tables for each micro-batch so a long-running stream picks up next month's targets.
        targets_df = (
            compute_wok_targets(
                self.tables.read("territory"), self.tables.read("targets")
            )
            .filter(col("regional") == self.spec.regional)
            .withColumnsRenamed({f"target_{name}": name for name in MILESTONES})
            .unpivot(
                ["wok", "periode", "flag_days"], list(MILESTONES), "milestone", "target"
            )
        )
        keyed_totals_df = totals_df.withColumns(
            {
                "periode": format_year_month("business_date"),
                "flag_days": day_type("business_date"),
            }
        )
        return keyed_totals_df.join(
            targets_df, ["wok", "milestone", "periode", "flag_days"]
        )


def streaming_hourly_funnel(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Count milestones in the available updates per hour and branch, deduplicating re-sent orders."""
    return HourlyFunnel(Tables(spark, data_dir), output_dir, spec).catch_up()


def streaming_late_milestones(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Log milestones that arrive after their business date's cutoff and are therefore excluded from all reports."""
    return LateMilestones(Tables(spark, data_dir), output_dir, spec).catch_up()


def streaming_target_reached(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Log the time at which each WOK reaches its daily target for a milestone."""
    return TargetReached(Tables(spark, data_dir), output_dir, spec).catch_up()
