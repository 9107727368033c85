"""Validate the order table and quarantine rows that would distort the report.

Only the duplicate ID rule depends on other rows. It is evaluated on the ID column alone, and the results are mapped
back to the source files by row position, so the 133-column rows go from scan to output without a shuffle. The write
also avoids sorting by ``verdict``, which would spill the rows to disk at several times their stored size.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, nullif, when

from funnelboard.operators.marking import with_filter_flag
from funnelboard.operators.skew import broadcast_if_small, lookup_join
from funnelboard.scratch import materialize, new_scratch_path
from funnelboard.sinks.parquet import replace_table, unsorted_writes
from funnelboard.sources.tables import Tables

# Maps each rule name to the SQL predicate that detects a violation. A row passes if the predicate is null.
RULES = {
    "no_order_id": "order_id IS NULL",
    "repeated_id": "_is_repeated",
    "unknown_sto": "_sto_is_known IS NULL",
    "no_product": "coalesce(product_commercial_name, '') = ''",
    "skipped_milestone": "(re_ts IS NOT NULL AND io_ts IS NULL) OR (ps_ts IS NOT NULL AND re_ts IS NULL)",
    "out_of_order": "io_ts < order_ts OR re_ts < io_ts OR ps_ts < re_ts",
    "after_update": "greatest(io_ts, re_ts, ps_ts) > last_update",
}


def validate_orders(orders: DataFrame, territory: DataFrame) -> Iterator[DataFrame]:
    """Add ``reasons`` to each order row: a comma-separated list of the ``RULES`` it violates, or null.

    ``orders`` must be read directly from Parquet. Yields one or more batches, each covering whole input files.
    """
    known_stos = broadcast_if_small(
        territory.selectExpr("sto AS sto_co", "true AS _sto_is_known").distinct()
    )
    reasons = concat_ws(
        ",", *(when(expr(condition), name) for name, condition in RULES.items())
    )
    for batch in with_filter_flag(orders, "_is_repeated", _find_duplicate_id_rows):
        validated = batch.join(known_stos, "sto_co", "left").withColumn(
            "reasons", nullif(reasons, lit(""))
        )
        yield validated.selectExpr(*orders.columns, "reasons")


def split_orders(tables: Tables, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each order once, to the ``verdict=clean`` or ``verdict=quarantine`` partition, and read both back.

    Raises:
        MissingColumnsError: If a table is missing a declared column. Raised before anything is written.
    """
    tables.require_columns("order_detail", "territory")
    path = f"{output_dir}/validated_orders"
    verdict = when(col("reasons").isNull(), "clean").otherwise("quarantine")
    batches = (
        batch.withColumn("verdict", verdict)
        for batch in validate_orders(tables.orders, tables.territory)
    )
    with unsorted_writes(tables.spark, partitions=2):
        schema = replace_table(next(batches), path, partition_by="verdict").schema
        for batch in batches:
            batch.write.parquet(path, "append", "verdict")
    validated = tables.spark.read.schema(schema).parquet(path)
    return (
        validated.filter("verdict = 'clean'").drop("verdict", "reasons"),
        validated.filter("verdict = 'quarantine'").drop("verdict"),
    )


def order_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the order table into clean and quarantined rows, and return the quarantined rows with their reasons."""
    _, quarantined = split_orders(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "validation")
    )
    return quarantined.select(
        "order_id", "service_id", "sto_co", "last_update", "reasons"
    )


def _find_duplicate_id_rows(orders: DataFrame) -> DataFrame:
    """Return all rows whose non-null ``order_id`` appears more than once."""
    orders_with_id = orders.filter(col("order_id").isNotNull())
    duplicate_ids = materialize(
        orders_with_id.groupBy("order_id")
        .count()
        .filter("count > 1")
        .select("order_id"),
        "repeats",
    )
    return lookup_join(orders_with_id, duplicate_ids, ["order_id"], "left_semi")
