"""Data retention job that redacts customer PII for expired services without affecting report metrics."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from funnelboard.columns import CANCELLED, COMPLETED, TERMINATE
from funnelboard.functions.clock import timestamp_ntz_literal
from funnelboard.functions.labels import is_non_empty
from funnelboard.operators.marking import with_filter_flag
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize, new_scratch_path
from funnelboard.settings import DEFAULT_SPEC, DEFAULT_TABLE_TIME, ReportSpec
from funnelboard.sinks.folders import is_same_location
from funnelboard.sinks.parquet import replace_table
from funnelboard.sources.tables import Tables

RETENTION_PERIOD = timedelta(days=30)
# Columns that identify or locate a customer, plus free-text and photo columns that may contain PII.
PII_COLUMNS = (
    *(
        "customer_account_id",
        "name",
        "no_handphone",
        "address",
        "longitude",
        "latitude",
    ),
    *("list_msisdn_orbit", "c_engineermemo", "c_urlevidence"),
)


def redact_expired_pii(
    orders_df: DataFrame, cutoff: datetime, spec: ReportSpec
) -> Iterator[DataFrame]:
    """Yield all order rows with an ``erased`` flag, setting ``PII_COLUMNS`` to null for expired services.

    A service has expired if its latest order was last updated before ``cutoff`` and is a completed termination or a
    cancelled sale. Rows without a ``service_id`` are evaluated individually. The same customer's other services are
    unaffected. ``orders_df`` must be read directly from Parquet; the result is yielded in batches of whole files.
    """

    def is_expired(order: Column) -> Column:
        is_terminated = (order.order_type == TERMINATE) & (
            order.process_state == COMPLETED
        )
        is_cancelled = (order.order_type == spec.order_type) & (
            order.process_state == CANCELLED
        )
        return coalesce(
            (order.last_update < timestamp_ntz_literal(cutoff))
            & (is_terminated | is_cancelled),
            lit(False),
        )

    order = struct("last_update", "order_id", "order_type", "process_state")
    has_service_id = is_non_empty(col("service_id"))
    latest_df = (
        orders_df.filter(has_service_id)
        .groupBy("service_id")
        .agg(F.max(order).alias("latest"))
    )
    expired_df = materialize(
        latest_df.filter(is_expired(col("latest"))).select("service_id"),
        "expired-services",
    )

    for batch_df in with_filter_flag(
        orders_df,
        "erased",
        lambda df: lookup_join(df, expired_df, ["service_id"], "left_semi"),
    ):
        flagged_df = batch_df.withColumn(
            "erased", when(has_service_id, col("erased")).otherwise(is_expired(order))
        )
        yield flagged_df.withColumns(
            {name: when(~col("erased"), col(name)) for name in PII_COLUMNS}
        )


def apply_retention_policy(
    tables: Tables, cutoff: datetime, output_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the full order table with PII redacted for expired services and return the stored table.

    Overwrites ``order_detail`` in ``output_dir``. Redaction is idempotent because expiry does not depend on any
    redacted column.

    Raises:
        MissingColumnsError: If the order table is missing a declared column.
        ValueError: If the output would overwrite the input.
    """
    tables.require_columns("order_detail")
    path = Tables(tables.spark, output_dir).path("order_detail")
    if is_same_location(tables.spark, path, tables.path("order_detail")):
        raise ValueError(f"{output_dir} holds the input; write to another folder")
    batches = redact_expired_pii(tables.orders, cutoff, spec)
    schema = replace_table(next(batches), path).schema
    for batch_df in batches:
        batch_df.write.parquet(path, "append")
    return tables.spark.read.schema(schema).parquet(path)


def customer_data_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_TABLE_TIME - RETENTION_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the retention policy to the order table and return each row's redaction status and remaining PII."""
    redacted_df = apply_retention_policy(
        Tables(spark, data_dir),
        cutoff,
        output_dir or new_scratch_path(spark, "retention"),
    )
    return redacted_df.select(
        "order_id", "service_id", "last_update", "erased", *PII_COLUMNS
    )
