"""Latency and consistency checks for the order update feed, on which every hourly metric depends."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, log, max_by, struct, when

from funnelboard.functions.clock import (
    offset_from_midnight,
    to_calendar_date,
    hour_start,
    seconds_between,
)
from funnelboard.functions.numbers import coalesce_zero
from funnelboard.operators.versions import as_versions, version_struct
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.schemas import TRACKED_COLUMNS
from funnelboard.sources.tables import Tables

# A change delayed by more than the interval between runs misses at least one report.
DELAY_THRESHOLD = timedelta(hours=1)
# Maximum probability that normal feed delays cause an hour to be flagged as an outage.
FALSE_ALARM_PROBABILITY = 1e-6


def compute_hourly_delays(updates: DataFrame, spec: ReportSpec) -> DataFrame:
    """Aggregate duplicate deliveries and first-arrival latency by the hour in which each change was made.

    An hour is an ``outage`` if most of its changes were delayed by more than ``DELAY_THRESHOLD``, and the baseline
    delay rate cannot explain that many. ``outage`` is null for hours before the feed started, because only their
    late-arriving changes are observable.
    """
    changes = (
        updates.filter("order_id IS NOT NULL AND last_update IS NOT NULL")
        .groupBy("order_id", "last_update")
        .agg(F.min("received_ts").alias("arrived"), F.count("*").alias("copies"))
    )
    delay_seconds = seconds_between("last_update", "arrived").cast("double")
    return (
        changes.groupBy(hour_start("last_update").alias("hour_start"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(col("copies") - 1).alias("repeats"),
            count_if(delay_seconds > DELAY_THRESHOLD.total_seconds()).alias("delayed"),
            count_if(
                col("arrived")
                > offset_from_midnight("last_update", spec.closing_cutoff)
            ).alias("after_closing"),
            (F.max(delay_seconds) / 60).alias("longest_minutes"),
        )
        .withColumn(
            "outage",
            when(
                col("hour_start") >= hour_start(_feed_time_range(updates)["first"]),
                _is_outage(),
            ),
        )
    )


def feed_delay_audit(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report hourly feed latency, to distinguish outages from hours with low sales."""
    return compute_hourly_delays(Tables(spark, data_dir).updates, spec)


def reconcile_order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``last_update`` and a reconciliation status for each order that is, or should be, in the feed.

    For orders in the feed, ``last_update`` comes from the feed and ``status`` is ``missing_from_table``,
    ``table_behind``, ``feed_behind`` (a message was lost), ``conflict`` (same timestamp, different values) or
    ``same``. An order found only in the table is ``missing_from_feed``, with the table's ``last_update``, if it
    changed between the feed's first and last arrival.
    """
    record = struct(
        "last_update", *(name for name in TRACKED_COLUMNS if name != "last_update")
    )
    is_from_feed = col("update_id").isNotNull()
    feed_row = col("feed")
    table_row = col("stored")

    def recency_key(row: Column) -> Column:
        # Wrap the timestamp in a struct so that null compares as the oldest value.
        return struct(row["last_update"].alias("at"))

    status = (
        when(table_row.isNull(), "missing_from_table")
        .when(feed_row.isNull(), "missing_from_feed")
        .when(recency_key(table_row) < recency_key(feed_row), "table_behind")
        .when(recency_key(table_row) > recency_key(feed_row), "feed_behind")
        .when(table_row != feed_row, "conflict")
        .otherwise("same")
    )
    return (
        updates.unionByName(as_versions(orders))
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            max_by(record, when(is_from_feed, version_struct([]))).alias("feed"),
            F.max(when(~is_from_feed, record)).alias("stored"),
        )
        .withColumn("span", _feed_time_range(updates))
        .filter(
            "feed IS NOT NULL OR stored.last_update BETWEEN span.first AND span.last"
        )
        .select(
            "order_id",
            coalesce(feed_row, table_row)["last_update"].alias("last_update"),
            status.alias("status"),
        )
    )


def feed_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by date and reconciliation status, to explain why feed-based and table-based reports differ."""
    tables = Tables(spark, data_dir)
    reconciled = reconcile_order_versions(tables.orders, tables.updates)
    return reconciled.groupBy(
        to_calendar_date("last_update").alias("change_date"), "status"
    ).agg(F.count("*").alias("orders"))


def _feed_time_range(updates: DataFrame) -> Column:
    return updates.agg(
        struct(F.min("received_ts").alias("first"), F.max("received_ts").alias("last"))
    ).scalar()


def _is_outage() -> Column:
    """Flag outages in hourly aggregates. The baseline delay rate excludes hours in which most changes were late."""
    delayed = col("delayed")
    changes = col("changes")
    mostly_delayed = delayed * 2 > changes

    def sum_baseline_hours(count: Column) -> Column:
        return coalesce_zero(
            F.sum(when(~mostly_delayed, count)).over(Window.partitionBy())
        )

    def kl_term(count: Column, expected_rate: Column) -> Column:
        return coalesce_zero(count * log(count / (changes * expected_rate)))

    baseline_rate = (sum_baseline_hours(delayed) + 1) / (
        sum_baseline_hours(changes) + 2
    )
    # Chernoff bound (KL divergence form) on the probability of at least this many delays.
    log_tail_bound = -kl_term(delayed, baseline_rate) - kl_term(
        changes - delayed, 1 - baseline_rate
    )
    return mostly_delayed & (log_tail_bound < math.log(FALSE_ALARM_PROBABILITY))
