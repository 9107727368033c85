"""SLA compliance: evaluate each order against the service terms it was sold with."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    make_dt_interval,
    trunc,
    when,
)

from funnelboard.columns import CANCELLED, MILESTONES
from funnelboard.functions.clock import to_calendar_date, timestamp_ntz_literal
from funnelboard.functions.numbers import parse_unsigned_int
from funnelboard.settings import DEFAULT_SPEC, DEFAULT_TABLE_TIME, ReportSpec
from funnelboard.sources.tables import Tables

SLA_OUTCOMES = ("no_terms", "waived", "met", "late", "cancelled", "overdue", "pending")
WAIVED = "WAIVED"
_MAX_HOUR_DIGITS = 4


def with_sla_outcomes(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Add each order's ``deadline`` and its ``outcome``, the first of ``SLA_OUTCOMES`` that applies at ``as_of``.

    The SLA specifies a target milestone and the whole hours allowed from order placement to reach it. An order that
    has not reached the milestone is overdue or pending, unless it was cancelled.
    """
    milestone = col("sla_target_milestone")
    sla_hours = when(
        milestone.isin(*map(str.upper, MILESTONES)),
        parse_unsigned_int("sla_duration", _MAX_HOUR_DIGITS),
    )
    reached_at = coalesce(
        *(when(milestone == name.upper(), col(f"{name}_ts")) for name in MILESTONES)
    )
    deadline = col("deadline")
    outcome = (
        when(deadline.isNull(), "no_terms")
        .when(col("status_target_milestone") == WAIVED, "waived")
        .when(reached_at <= deadline, "met")
        .when(reached_at > deadline, "late")
        .when(col("process_state") == CANCELLED, "cancelled")
        .when(deadline < timestamp_ntz_literal(as_of), "overdue")
        .otherwise("pending")
    )
    due_at = col("order_ts") + make_dt_interval(hours=sla_hours.cast("int"))
    return orders.withColumn("deadline", due_at).withColumn("outcome", outcome)


def sla_compliance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_TABLE_TIME,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Count the region's SLA outcomes by order week, WOK and order type.

    ``met_rate`` is the share of met deadlines among those that are met, late or overdue.
    """
    orders = (
        Tables(spark, data_dir)
        .orders.filter(col("region").isin(*spec.region_labels))
        .dropna(subset="order_ts")
    )
    return (
        with_sla_outcomes(orders, as_of)
        .groupBy(
            trunc(to_calendar_date("order_ts"), "week").alias("week_start"),
            "wok",
            "order_type",
        )
        .agg(
            count("*").alias("orders"),
            *(count_if(col("outcome") == name).alias(name) for name in SLA_OUTCOMES),
        )
        .withColumn("met_rate", expr("try_divide(met, met + late + overdue)"))
    )
