"""Streaming jobs that incrementally update the scorecard and extract, avoiding a full hourly recomputation."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct, when
from pyspark.sql.types import DateType, StructField, StructType

from funnelboard.columns import (
    COUNT_COLUMNS,
    DATED_SCORECARD_SCHEMA,
    HIERARCHY_COLUMNS,
    HIERARCHY_SCHEMA,
)
from funnelboard.functions.clock import (
    offset_from_midnight,
    to_calendar_date,
    interval_literal,
    next_daily_occurrence,
)
from funnelboard.operators.funnel import (
    event_count_aggs,
    in_scope,
    explode_milestones,
    get_region_sales,
)
from funnelboard.operators.skew import lookup_join
from funnelboard.operators.versions import (
    to_signed_changes,
    version_struct,
    build_version_timeline,
)
from funnelboard.plans.shortcuts import build_scorecards_from_counts
from funnelboard.scratch import cached
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sinks.ledger import MetadataStore
from funnelboard.sinks.order_table import OrderTable
from funnelboard.sinks.parquet import DatePartitionedTable
from funnelboard.sinks.revised import UpsertTable
from funnelboard.sinks.running_counts import RunningCounts
from funnelboard.sources.schemas import build_schema
from funnelboard.sources.tables import Tables
from funnelboard.streaming.job import UpdateJob


class LiveScorecard(UpdateJob):
    """Maintains the WOK scorecard for each date on which updates arrive, until that date's cutoff.

    Each micro-batch looks up the stored versions of its orders and determines which version was current at
    each cutoff it spans. The deltas are applied to the STO counts of the dates that were still open, and
    only those dates' scorecard partitions are overwritten.
    """

    @cached_property
    def _orders(self) -> OrderTable:
        return OrderTable(self.spark, f"{self.folder}/orders")

    @cached_property
    def _counts(self) -> RunningCounts:
        return RunningCounts(
            self.spark, f"{self.folder}/funnel", HIERARCHY_SCHEMA, COUNT_COLUMNS
        )

    @cached_property
    def _scorecards(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/wok_scorecards", DATED_SCORECARD_SCHEMA
        )

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.withColumn(
            "known_at", next_daily_occurrence("received_ts", self.spec.closing_cutoff)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        next_date_to_close = to_calendar_date(
            col("known_at") - interval_literal(self.spec.closing_cutoff)
        )

        def compute_changes(stored_df: DataFrame) -> DataFrame:
            return to_signed_changes(
                build_version_timeline(
                    stored_df.unionByName(batch_df, allowMissingColumns=True)
                )
            )

        with cached(batch_df):
            arrival_dates, min_open_date = batch_df.agg(
                collect_set(to_calendar_date("received_ts")), F.min(next_date_to_close)
            ).first()
            if not arrival_dates:
                return
            self._orders.apply(batch_id, batch_df, compute_changes)
        self._counts.add(batch_id, self._increments(self._orders.last_changes()))
        self._rescore(self._open_days(arrival_dates, min_open_date))

    def read(self) -> DataFrame:
        return self._scorecards.read()

    def _increments(self, changes_df: DataFrame) -> DataFrame:
        """Aggregate signed changes into daily STO count deltas, excluding changes received after the cutoff."""
        return (
            explode_milestones(
                get_region_sales(changes_df, self.spec),
                [*HIERARCHY_COLUMNS, "segment", "known_at", "sign"],
            )
            .filter(
                col("known_at")
                <= offset_from_midnight("milestone_ts", self.spec.closing_cutoff)
            )
            .groupBy(
                to_calendar_date("milestone_ts").alias("business_date"),
                *HIERARCHY_COLUMNS,
            )
            .agg(*event_count_aggs(weight="sign"))
        )

    def _open_days(self, arrival_dates: list[date], min_open_date: date) -> list[date]:
        """Save and return the arrival dates, from this or earlier batches, that were open at the start of this batch."""
        calendar_store = MetadataStore(self.spark, self.folder, "calendar")
        known_dates = {
            *arrival_dates,
            *map(date.fromisoformat, calendar_store.read().get("open", [])),
        }
        open_dates = sorted(day for day in known_dates if day >= min_open_date)
        calendar_store.update(open=list(map(str, open_dates)))
        return open_dates

    def _rescore(self, dates: list[date]) -> None:
        # Reload the tables for each micro-batch so a long-running stream picks up next month's targets.
        territory_df = self.tables.read("territory")
        targets_df = self.tables.read("targets")
        scorecards_df = build_scorecards_from_counts(
            self._counts.table.read(dates), territory_df, targets_df, dates, self.spec
        )
        self._scorecards.replace_dates(scorecards_df, dates)


class LiveExtract(UpdateJob):
    """Maintains each IO date's extract with one row per service, regardless of how late updates arrive.

    Streaming state holds each order's current version and every (IO date, service) group it has belonged to.
    Each micro-batch upserts its orders as candidates in their current groups and deletes them from the others.
    It then selects the latest candidate for the affected groups only, so an order that leaves a group is replaced
    by the next most recent one. One row is written per affected group: the latest candidate or a tombstone.
    """

    _GROUP = ("io_date", "service_id")
    _DETAILS = "order_id branch wok sto_co product_commercial_name process_state io_ts re_ts ps_ts last_update".split()
    _SCHEMA = StructType(
        [StructField("io_date", DateType()), *build_schema(["service_id", *_DETAILS])]
    )

    @cached_property
    def _candidates(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/candidates",
            self._SCHEMA,
            [*self._GROUP, "order_id"],
        )

    @cached_property
    def _extracts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/extracts", self._SCHEMA, self._GROUP
        )

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        is_eligible = in_scope(self.spec) & col("io_ts").isNotNull()
        group_key = when(
            is_eligible,
            struct(to_calendar_date("io_ts").alias("io_date"), "service_id"),
        )
        detail_columns = (f"current.{name}" for name in self._DETAILS)
        return (
            updates_df.filter(col("order_id").isNotNull())
            .withColumn("home", group_key)
            .groupBy("order_id")
            .agg(
                F.max(version_struct([*self._DETAILS, "home"])).alias("current"),
                collect_set("home").alias("homes"),
            )
            .select("current", explode("homes").alias("home"))
            .selectExpr(
                "home.*", *detail_columns, "NOT home <=> current.home AS deleted"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Wrap the join key in a struct so that groups with a null service_id still match.
        group_key = struct(*self._GROUP).alias("home")
        with cached(batch_df):
            io_dates, row_count = batch_df.agg(
                collect_set("io_date"), count("*")
            ).first()
            if not row_count:
                return
            self._candidates.upsert(batch_id, batch_df, io_dates)
            affected_groups_df = batch_df.select(group_key).distinct()

            def filter_to_affected_groups(df: DataFrame) -> DataFrame:
                return lookup_join(
                    df.select("*", group_key),
                    affected_groups_df,
                    ["home"],
                    "left_semi",
                    row_count,
                ).drop("home")

            ranking_struct = struct(
                *dict.fromkeys(["last_update", "order_id", *self._DETAILS])
            ).alias("ballot")
            candidates_df = self._candidates.read(
                io_dates, filter_to_affected_groups
            ).select(group_key, ranking_struct)
            grouped = candidates_df.unionByName(
                affected_groups_df, allowMissingColumns=True
            ).groupBy("home")
            latest_df = grouped.agg(F.max("ballot").alias("winner"))
            self._extracts.upsert(
                batch_id,
                latest_df.selectExpr("home.*", "winner.*", "winner IS NULL AS deleted"),
                io_dates,
            )

    def read(self) -> DataFrame:
        return self._extracts.read()


def streaming_scorecard(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the daily WOK scorecards, accepting late updates until each business date's cutoff."""
    return LiveScorecard(Tables(spark, data_dir), output_dir, spec).catch_up()


def streaming_daily_extract(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply all available updates to the daily extracts, keeping one row per date and service."""
    return LiveExtract(Tables(spark, data_dir), output_dir, spec).catch_up()
