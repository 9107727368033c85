"""Declared schemas of the source tables. The source has no key constraints, so every column is nullable."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 133 columns of the order table, ordered as in the daily extract.
ORDER_COLUMNS = tuple("""
    sto_co kabupaten cluster branch wok region area order_id package_type order_type order_mode
    order_initiator_id order_initiator_id_type process_state provi_group provi_subgroup
    funneling_group funneling_subgroup provi_ts provi_duration name no_handphone address
    segmentation order_ts io_ts re_ts ps_ts completed_ts order_channel channel_name channel_group
    service_id product_id_co product_commercial_name package_cat order_subtype order_status
    order_status_desc payment_method order_amount tgl_manja detail_manja prev_state prev_state_ts
    longitude latitude appointment_id appointment_start appointment_end reservation_id_odp c_wonum
    c_actstart c_actfinish c_errorcode c_suberrorcode c_engineermemo c_urlevidence c_amcrew
    c_chief_code c_chief_name last_update customer_account_id channel_transaction_id order_type_id
    sf_name sf_contact_number sf_email sf_company_name sf_branch_name ro_ts pi_ts pc_ts odp_name
    fallout_source fallout_category fallout_subcategory fallout_reason fiber_provisioning_type
    product_id_orbit cancel_category cancel_reason sla_duration sf_code subchannel referral_code
    product_type deactivation_media deactivation_reason list_sn_ont count_sn_ont list_sn_stb
    count_sn_stb list_sn_orbit list_msisdn_orbit count_sn_orbit order_id_prev order_id_next fee_psb
    sa_id fallout_ts prev_state_non prev_state_non_funneling_subgroup cancel_state dmo_category
    dmo_lp_name product_name_co product_id_desc unit_type unit_name channel_subgroup order_reason
    order_reason_desc order_id_demand golive_ts price_package order_duration region_nop nop
    product_id_before product_commercial_name_before speed_before price_package_before
    order_duration_cat partner_id sla_target_milestone status_target_milestone id_desa_adm prov_adm
    kab_adm kec_adm desa_adm event_date
    """.split())

# The order columns that are re-sent on every status update.
TRACKED_COLUMNS = (
    "order_id",
    "service_id",
    "region",
    "branch",
    "wok",
    "sto_co",
    "order_type",
    "product_commercial_name",
    "process_state",
    "io_ts",
    "re_ts",
    "ps_ts",
    "last_update",
)

_INTEGER_COLUMNS = {"order_id", "order_id_prev", "order_id_next", "update_id", "run_id"}
_OTHER_TIMESTAMP_COLUMNS = {"appointment_start", "appointment_end", "last_update"}


def _get_column_type(name: str) -> DataType:
    if name in _INTEGER_COLUMNS:
        return LongType()
    if name.endswith("_ts") or name in _OTHER_TIMESTAMP_COLUMNS:
        return TimestampNTZType()
    return DateType() if name == "event_date" else StringType()


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema for the given source columns. A column name maps to the same type in every table."""
    return StructType([StructField(name, _get_column_type(name)) for name in columns])


SCHEMAS = {
    "order_detail": build_schema(ORDER_COLUMNS),
    "order_updates": build_schema(["update_id", "received_ts", *TRACKED_COLUMNS]),
    "territory": build_schema(["regional", "branch", "wok", "sto"]),
    "targets": build_schema(
        ["territory", "periode", "flag_days", "target_io", "target_re", "target_ps"]
    ),
    "report_runs": build_schema(["run_id", "run_ts", "run_kind"]),
}
