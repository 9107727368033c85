"""Jobs that incrementally maintain the order table and funnel counts from daily batches of order updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelboard.columns import COUNT_COLUMNS, HIERARCHY_COLUMNS, HIERARCHY_SCHEMA
from funnelboard.functions.clock import to_calendar_date, is_on_any_date
from funnelboard.operators.funnel import compute_daily_counts, get_region_sales
from funnelboard.operators.versions import as_versions
from funnelboard.scratch import ROWS_PER_FILE, new_scratch_path
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sinks.ledger import MetadataStore, pin_settings
from funnelboard.sinks.order_table import OrderTable
from funnelboard.sinks.parquet import BatchLog, replace_partitions, unsorted_writes
from funnelboard.sinks.running_counts import RunningCounts
from funnelboard.sources.schemas import TRACKED_COLUMNS
from funnelboard.sources.tables import Tables

_INITIAL_LOAD = "initial"
# Maximum concurrent file writers per task, one per day. Beyond this, the task sorts its remaining rows.
_OPEN_DAYS = 16


def merge_updates(
    tables: Tables,
    output_dir: str,
    follow: Callable[[OrderTable], None] = lambda order_table: None,
) -> OrderTable:
    """Upsert daily update batches into ``<output_dir>/orders``, after an initial load from the source table if needed.

    Rows with a null ``order_id`` go to ``<output_dir>/quarantine``. Each merged day is checkpointed with its
    row count, so a restart skips completed days but reprocesses any whose count has changed. Merging is
    idempotent. The ``follow`` callback runs once before the updates and again after every batch.
    """
    tables.require_same_columns("order_updates")
    updates_df = tables.updates.withColumn("source", to_calendar_date("received_ts"))
    order_table = OrderTable(tables.spark, f"{output_dir}/orders")
    if order_table.last_batch() < 0:
        tables.require_same_columns("order_detail")
        initial_df = as_versions(tables.orders)
        _quarantine_null_keys(
            initial_df.withColumn("source", lit(_INITIAL_LOAD)), output_dir
        )
        order_table.merge(initial_df)
    follow(order_table)

    checkpoint_store = MetadataStore(tables.spark, output_dir, "merged")
    checkpoints = checkpoint_store.read()
    # Collects only one row per calendar day.
    pending_counts = {
        day: count
        for day, count in updates_df.groupBy("source").count().collect()
        if checkpoints.get(str(day)) != count
    }
    if pending_counts:
        # Partition by day once so that each batch reads only its own partition instead of the whole feed.
        staged_df = _stage_updates_by_day(
            updates_df.filter(is_on_any_date("received_ts", pending_counts))
        )
        _quarantine_null_keys(staged_df, output_dir)
        for day, count in sorted(pending_counts.items()):
            order_table.merge(staged_df.filter(col("source") == day).drop("source"))
            checkpoint_store.update(**{str(day): count})
            follow(order_table)
    return order_table


def refresh_counts(
    tables: Tables, output_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> RunningCounts:
    """Merge pending updates and incrementally apply each batch's changes to the stored daily counts.

    Superseded versions are retracted, so counts stay correct when milestones are changed or removed. If
    batches were merged outside this job, the counts catch up with one full recomputation.
    """
    counts_dir = f"{output_dir}/funnel"
    counts = RunningCounts(tables.spark, counts_dir, HIERARCHY_SCHEMA, COUNT_COLUMNS)

    def update_counts(order_table: OrderTable) -> None:
        pin_settings(tables.spark, counts_dir, spec)
        batch_no = order_table.last_batch()
        batch_lag = batch_no - counts.last_batch()
        if batch_lag == 1:
            counts.add(
                batch_no,
                compute_daily_counts(
                    get_region_sales(order_table.last_changes(), spec),
                    HIERARCHY_COLUMNS,
                    weight="sign",
                ),
            )
        elif batch_lag > 1:
            retractions_df = counts.table.read().withColumns(
                {name: -col(name) for name in COUNT_COLUMNS}
            )
            counts.add(
                batch_no,
                compute_daily_counts(
                    get_region_sales(order_table.read(), spec), HIERARCHY_COLUMNS
                ).unionByName(retractions_df),
            )

    merge_updates(tables, output_dir, update_counts)
    return counts


def order_updates_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all pending updates into the stored order table and return one row per order."""
    order_table = merge_updates(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "upkeep")
    )
    return order_table.read().select(*TRACKED_COLUMNS)


def order_merge_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all pending updates and log the inserted, replaced and total order counts after each batch.

    Batch 0 is the initial load. A batch that was merged and superseded outside this job has no log entry.
    """
    output_dir = output_dir or new_scratch_path(spark, "upkeep")
    log = BatchLog(
        spark,
        f"{output_dir}/log",
        "batch_no bigint, inserted bigint, replaced bigint, orders bigint",
    )

    def log_batch(order_table: OrderTable) -> None:
        if (batch_no := order_table.last_batch()) not in log.batches():
            count_exprs = (
                "coalesce(sum(sign), 0) AS inserted",
                "count_if(sign < 0) AS replaced",
            )
            entry_df = order_table.last_changes().selectExpr(
                f"{batch_no}L AS batch_no",
                *count_exprs,
                f"{order_table.size()}L AS orders",
            )
            log.write(batch_no, entry_df)

    merge_updates(Tables(spark, data_dir), output_dir, log_batch)
    return log.read()


def incremental_funnel_refresh(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored counts per day and STO from changed orders and return them."""
    return refresh_counts(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "upkeep"), spec
    ).table.read()


def _stage_updates_by_day(updates_df: DataFrame) -> DataFrame:
    """Stage updates in scratch space, partitioned by day. Files are kept small so each day can be read in parallel."""
    spark = updates_df.sparkSession
    path = new_scratch_path(spark, "inbox")
    with unsorted_writes(spark, _OPEN_DAYS):
        updates_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            path, partitionBy="source"
        )
    return spark.read.schema(updates_df.schema).parquet(path)


def _quarantine_null_keys(df: DataFrame, output_dir: str) -> None:
    replace_partitions(
        df.filter(col("order_id").isNull()), f"{output_dir}/quarantine", "source"
    )
