"""Installation analytics: appointment adherence, crew double bookings and device serial reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    split,
    trunc,
    when,
)

from funnelboard.columns import CANCELLED
from funnelboard.functions.clock import (
    to_calendar_date,
    parse_clock_text,
    seconds_between,
)
from funnelboard.functions.labels import is_non_empty, normalize_code
from funnelboard.operators.funnel import get_region_sales
from funnelboard.operators.intervals import find_overlapping_bookings
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

# Modems, set-top boxes and wireless routers; each has a ``list_sn_<device>`` column.
DEVICES = ("ont", "stb", "orbit")


def compute_appointment_adherence(sales: DataFrame) -> DataFrame:
    """Count appointments per WOK and week by whether work started before, within or after the booked slot."""
    slot_start = col("appointment_start")
    slot_end = col("appointment_end")
    raw_start = col("c_actstart")
    actual_start = col("began")
    outcomes = {
        "no_start": raw_start.isNull(),
        "unreadable": raw_start.isNotNull() & actual_start.isNull(),
        "early": actual_start < slot_start,
        "on_time": actual_start.between(slot_start, slot_end),
        "late": actual_start > slot_end,
    }
    seconds_late = when(
        outcomes["late"], seconds_between(slot_end, actual_start).cast("double")
    )
    return (
        sales.filter(slot_end > slot_start)
        .withColumn("began", parse_clock_text(raw_start))
        .groupBy("wok", trunc(to_calendar_date(slot_start), "week").alias("week_start"))
        .agg(
            count("*").alias("booked"),
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
            (avg(seconds_late) / 60).alias("mean_late_minutes"),
        )
    )


def appointment_adherence(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report how often installation crews start within the booked slot, by WOK and week."""
    return compute_appointment_adherence(
        get_region_sales(Tables(spark, data_dir).orders, spec)
    )


def find_overlapping_appointments(orders: DataFrame) -> DataFrame:
    """Return non-cancelled appointments that overlap another order's appointment for the same crew."""
    booking_cols = ["c_amcrew", "order_id", "appointment_start", "appointment_end"]
    is_valid_booking = (
        ~col("process_state").eqNullSafe(CANCELLED)
        & is_non_empty(col("c_amcrew"))
        & col("order_id").isNotNull()
        & (col("appointment_end") > col("appointment_start"))
    )
    bookings = (
        orders.filter(is_valid_booking)
        .select(*booking_cols)
        .toDF("resource", "holder", "start", "end")
    )
    return find_overlapping_bookings(bookings).toDF(
        *booking_cols, "clashes", "first_other_order"
    )


def crew_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List double-booked installation appointments with their conflict count and lowest conflicting order ID."""
    return find_overlapping_appointments(Tables(spark, data_dir).orders)


def find_reused_serials(orders: DataFrame) -> DataFrame:
    """Return normalized device serials that appear under more than one service.

    Two distinct counts triple the rows shuffled, and most serials belong to a single service. A first pass
    therefore finds serials whose min and max service IDs differ, and only their rows are counted.
    """
    keys = ["device", "serial"]
    serial_list_cols = [col(f"list_sn_{device}").alias(device) for device in DEVICES]
    installed_devices = (
        orders.filter(is_non_empty(col("service_id")))
        .unpivot(
            ["service_id", "sto_co", "ps_ts"], serial_list_cols, "device", "serials"
        )
        .withColumn("serial", explode(split("serials", ",")))
        .withColumn("serial", normalize_code(col("serial")))
        .filter(~col("serial").isin("", "UNKNOWN"))
    )
    is_reused = (F.min("service_id") != F.max("service_id")).alias("several")
    reused_serials = materialize(
        installed_devices.groupBy(*keys).agg(is_reused).filter("several").select(*keys),
        "reused-serials",
    )
    return (
        lookup_join(installed_devices, reused_serials, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            count_distinct("service_id").alias("services"),
            count_distinct("sto_co").alias("stos"),
            F.min("ps_ts").alias("first_ps_ts"),
            F.max("ps_ts").alias("last_ps_ts"),
        )
    )


def device_serial_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices installed on multiple services, which can indicate refurbished stock or false activations."""
    return find_reused_serials(Tables(spark, data_dir).orders)
