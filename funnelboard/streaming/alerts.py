"""Streaming jobs that raise order-level alerts for stalled orders and repeat sales."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from funnelboard.columns import CANCELLED
from funnelboard.functions.clock import follows_within, interval_literal
from funnelboard.functions.labels import is_non_empty
from funnelboard.operators.funnel import in_scope
from funnelboard.operators.skew import GroupWindow, previous_row
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sinks.parquet import BatchLog
from funnelboard.sources.tables import Tables
from funnelboard.streaming.job import (
    ARRIVAL_ORDER,
    UpdateJob,
    deduplicate_by_arrival,
    is_first_met_in_batch,
    with_batch_time,
)


class StalledOrders(UpdateJob):
    """Alerts when a sale is neither activated nor cancelled within ``patience`` of first being received.

    Timeouts are evaluated against the latest ``received_ts`` of any row. Pending orders are carried over
    between micro-batches, so an alert fires even if the order receives no further updates.
    """

    patience = timedelta(hours=48)
    _ALERT = (
        "order_id bigint, wok string, opened_ts timestamp_ntz, due_ts timestamp_ntz"
    )

    @cached_property
    def _heard(self) -> BatchLog:
        schema = f"{self._ALERT}, just_opened boolean, settled_ts timestamp_ntz, heard_ts timestamp_ntz"
        return BatchLog(self.spark, f"{self.folder}/heard", schema)

    @cached_property
    def _waiting(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/waiting", self._ALERT)

    @cached_property
    def _alerts(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/alerts", self._ALERT)

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        is_entered = _is_entered_sale(self.spec)
        is_resolved = col("ps_ts").isNotNull() | (col("process_state") == CANCELLED)
        first_entry = F.min(when(is_entered, struct(*ARRIVAL_ORDER, "wok")))
        return (
            with_batch_time(updates_df)
            .groupBy("order_id")
            .agg(
                first_entry["wok"].alias("wok"),
                first_entry["received_ts"].alias("opened_ts"),
                (first_entry["received_ts"] + interval_literal(self.patience)).alias(
                    "due_ts"
                ),
                is_first_met_in_batch(is_entered).alias("just_opened"),
                F.min(when(is_resolved, col("received_ts"))).alias("settled_ts"),
                F.max("received_ts").alias("heard_ts"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        status_df = self._heard.write(batch_id, batch_df)
        pending_df = self._waiting.previous(batch_id)
        is_resolved_on_time = expr("coalesce(settled_ts <= due_ts, false)")
        still_pending_df = pending_df.join(
            status_df.filter(is_resolved_on_time), "order_id", "left_anti"
        )
        unresolved_df = still_pending_df.unionByName(
            status_df.filter(col("just_opened") & ~is_resolved_on_time).select(
                *pending_df.columns
            )
        )
        is_overdue = coalesce(
            col("due_ts") < _latest(status_df, "heard_ts"), lit(False)
        )
        self._alerts.write(batch_id, unresolved_df.filter(is_overdue))
        self._waiting.write(batch_id, unresolved_df.filter(~is_overdue))

    def read(self) -> DataFrame:
        return self._alerts.read()


class RepeatSales(UpdateJob):
    """Flags a sale that is first seen within ``gap`` of the previous sale of the same service.

    Each micro-batch stores its new sales together with earlier ones that are still within ``gap``. Rows for a
    skewed service key are distributed evenly across tasks, even if a bulk load gave them the same timestamp.
    """

    gap = timedelta(hours=24)

    @cached_property
    def _sightings(self) -> BatchLog:
        schema = "order_id bigint, service_id string, seen_ts timestamp_ntz, update_id bigint, is_new boolean"
        return BatchLog(self.spark, f"{self.folder}/sightings", schema)

    @cached_property
    def _repeats(self) -> BatchLog:
        schema = """order_id bigint, service_id string, seen_ts timestamp_ntz,
                    previous_order_id bigint, previous_seen_ts timestamp_ntz"""
        return BatchLog(self.spark, f"{self.folder}/repeats", schema)

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        sales_df = updates_df.filter(
            _is_entered_sale(self.spec) & is_non_empty(col("service_id"))
        )
        deduplicated_df = deduplicate_by_arrival(
            sales_df.select("order_id", *ARRIVAL_ORDER, "service_id"), ["order_id"]
        )
        return deduplicated_df.withColumnRenamed("received_ts", "seen_ts").withColumn(
            "is_new", lit(True)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._sightings.previous(batch_id)
        recent_df = previous_df.filter(
            col("seen_ts")
            >= _latest(previous_df, "seen_ts") - interval_literal(self.gap)
        )
        sales_df = self._sightings.write(
            batch_id, batch_df.unionByName(recent_df.withColumn("is_new", lit(False)))
        )
        service_window = GroupWindow(["service_id"], ["seen_ts", "update_id"])
        self._repeats.write(
            batch_id, service_window.only_where_needed(sales_df, self._find_repeats)
        )

    def read(self) -> DataFrame:
        return self._repeats.read()

    def _find_repeats(
        self, sales_df: DataFrame, service_window: GroupWindow
    ) -> DataFrame:
        return (
            service_window.add(sales_df, before=previous_row("order_id", "seen_ts"))
            .filter(
                col("is_new") & follows_within("before.seen_ts", "seen_ts", self.gap)
            )
            .selectExpr(
                "*",
                "before.order_id AS previous_order_id",
                "before.seen_ts AS previous_seen_ts",
            )
        )


def streaming_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise an alert for each sale that is neither activated nor cancelled within 48 hours of first being received."""
    return StalledOrders(Tables(spark, data_dir), output_dir, spec).catch_up()


def streaming_repeat_sales(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag sales that are entered again for the same service within a day, which inflates the IO count."""
    return RepeatSales(Tables(spark, data_dir), output_dir, spec).catch_up()


def _is_entered_sale(spec: ReportSpec) -> Column:
    return in_scope(spec) & col("order_id").isNotNull() & col("io_ts").isNotNull()


def _latest(df: DataFrame, column: str) -> Column:
    """Return the maximum timestamp in ``column`` as a literal, which is null if ``df`` is empty."""
    return lit(df.agg(F.max(column).cast("string")).first()[0]).cast("timestamp_ntz")
