"""Report coverage gaps: milestones that no run reported, and orders with a missing STO."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    hour,
    minute,
    sequence,
    when,
)

from funnelboard.columns import MILESTONES
from funnelboard.functions.clock import to_calendar_date
from funnelboard.functions.geo import position
from funnelboard.functions.numbers import coalesce_zero
from funnelboard.operators.funnel import (
    event_count_aggs,
    explode_milestones,
    filter_in_scope,
)
from funnelboard.operators.nearest import find_nearest_anchors
from funnelboard.operators.runs import build_run_calendar
from funnelboard.operators.skew import broadcast_if_small, lookup_join
from funnelboard.scratch import materialize
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

# Distances that differ by at most this much are treated as a tie.
TIE_TOLERANCE_METRES = 0.001


def audit_run_coverage(runs: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return ``missed_slots``, ``closed`` and ``last_as_of`` for every date from the first run to the last.

    A slot is a scheduled start minute, and only a scheduled run fills it. Runs of any kind count towards
    ``closed`` and ``last_as_of``.
    """
    run_minute = hour("run_ts") * 60 + minute("run_ts")
    slots = {
        start.hour * 60 + start.minute
        for start in (spec.closing_run, *spec.intraday_runs)
    }
    filled_slot = when(
        (col("run_kind") == "scheduled") & run_minute.isin(slots), run_minute
    )
    daily_runs = (
        build_run_calendar(runs, spec)
        .groupBy("business_date")
        .agg(count_distinct(filled_slot), bool_or("is_closing"), F.max("as_of"))
        .toDF("business_date", "filled", "closed", "last_as_of")
    )
    date_range = runs.agg(
        sequence(
            F.min(to_calendar_date("run_ts")), F.max(to_calendar_date("run_ts"))
        ).alias("dates")
    )
    return (
        date_range.select(explode("dates").alias("business_date"))
        .join(daily_runs, "business_date", "left")
        .fillna({"filled": 0, "closed": False})
        .selectExpr(
            "business_date",
            f"int({len(slots)} - filled) AS missed_slots",
            "closed",
            "last_as_of",
        )
    )


def missed_run_audit(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report missed scheduled runs, dates without a closing run, and the milestones left unreported."""
    tables = Tables(spark, data_dir)
    coverage = audit_run_coverage(tables.runs, spec)
    unreported = (
        explode_milestones(filter_in_scope(tables.orders, spec), [])
        .withColumn("business_date", to_calendar_date("milestone_ts"))
        .join(broadcast_if_small(coverage.filter("NOT closed")), "business_date")
        .filter("last_as_of IS NULL OR milestone_ts > last_as_of")
        .groupBy("business_date")
        .agg(*event_count_aggs(MILESTONES))
    )
    counts = (coalesce_zero(name).alias(f"unreported_{name}") for name in MILESTONES)
    return coverage.join(unreported, "business_date", "left").select(
        *coverage.columns, *counts
    )


def impute_missing_stos(orders: DataFrame, territory: DataFrame) -> DataFrame:
    """Return each order row missing an STO, with the STO of and distance to the nearest order with a known STO.

    An STO is known if it is in ``territory``. Ties are broken by the lowest STO code. ``proposed_sto`` and
    ``distance_m`` are null if the row has no valid coordinates or there is no candidate order.
    """
    known_stos = broadcast_if_small(
        territory.selectExpr("sto AS sto_co").filter("sto_co <> ''").distinct()
    )
    anchors = orders.join(known_stos, "sto_co", "left_semi").groupBy(
        position().alias("anchor")
    )
    anchors = materialize(anchors.agg(F.min("sto_co").alias("sto")), "anchors").filter(
        "anchor IS NOT NULL"
    )
    output_columns = ["order_id", "longitude", "latitude"]
    missing_sto = materialize(
        orders.filter("coalesce(sto_co, '') = ''").select(
            *output_columns, position().alias("place")
        ),
        "no-sto",
    )

    geolocated = missing_sto.filter("place IS NOT NULL")
    nearest = find_nearest_anchors(
        geolocated.select("place").distinct(), anchors, TIE_TOLERANCE_METRES
    )
    proposals = materialize(
        nearest.groupBy("place", "distance_m").agg(F.min("sto").alias("proposed_sto")),
        "proposals",
    )
    return (
        lookup_join(geolocated, proposals, ["place"], "left")
        .unionByName(missing_sto.filter("place IS NULL"), allowMissingColumns=True)
        .select(*output_columns, "proposed_sto", "distance_m")
    )


def missing_sto_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an STO for each order missing one, using nearest-neighbour imputation."""
    tables = Tables(spark, data_dir)
    return impute_missing_stos(tables.orders, tables.territory)
