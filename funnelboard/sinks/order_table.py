"""A persistent order table, maintained by upserting batches of order updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructType, TimestampNTZType

from funnelboard.operators.sieve import KeyFilter
from funnelboard.operators.versions import get_latest_versions, version_struct
from funnelboard.scratch import materialize
from funnelboard.sinks.layered import LayeredTable
from funnelboard.sinks.parquet import replace_table
from funnelboard.sources.schemas import SCHEMAS

_VERSION_SCHEMA = SCHEMAS["order_updates"]
_CHANGE_SCHEMA = (
    StructType(list(_VERSION_SCHEMA))
    .add("sign", IntegerType())
    .add("known_at", TimestampNTZType())
)


class OrderTable:
    """The current version of every order, stored in a merge-on-read ``LayeredTable``.

    A batch reads only the buckets that contain its orders, and atomically appends only the orders that it changes.
    Its change feed stays available to downstream tables until the next batch. The feed contains each accepted
    version with ``sign`` 1, the version that it replaces with ``sign`` -1, and the time at which the change
    took effect as ``known_at``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._changes_path = f"{path}/changes"
        self.storage = LayeredTable(spark, path, _VERSION_SCHEMA, "order_id")

    def last_batch(self) -> int:
        """Return the ID of the last applied batch, or -1 if there is none."""
        return self.storage.ledger.read().get("batch", -1)

    def size(self) -> int:
        """Return the order count from the metadata, without scanning the table."""
        return self.storage.ledger.read().get("orders", 0)

    def read(self) -> DataFrame:
        """Return the current version of each order."""
        return self.storage.read()

    def last_changes(self) -> DataFrame:
        """Return the last batch's change feed. For the initial load, this is the whole table."""
        batch = self.last_batch()
        if self.storage.ledger.read().get("filled_by") == batch:
            return self.read().selectExpr("*", "1 AS sign", "received_ts AS known_at")
        return self._spark.read.schema(_CHANGE_SCHEMA).parquet(self._changes_of(batch))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` as the next batch, inserting new orders and replacing those with a newer version.

        ``updates_df`` should be cheap to recompute.
        """
        batch = self.last_batch() + 1
        empty_df = self._spark.read.schema(_VERSION_SCHEMA).parquet().filter("false")
        incoming_df = empty_df.unionByName(updates_df, allowMissingColumns=True).select(
            *_VERSION_SCHEMA.names
        )
        incoming_df = incoming_df.filter(col("order_id").isNotNull())
        if self.storage.buckets()[0].layers:
            self._store(
                batch,
                _filter_newer_versions(self.storage.find(incoming_df), incoming_df),
                once_per_order=True,
            )
        else:
            latest_df = _deduplicate_orders(incoming_df)
            self.storage.upsert(
                latest_df, batch=batch, filled_by=batch, orders=latest_df.count()
            )

    def apply(
        self,
        batch: int,
        updates_df: DataFrame,
        compute_changes: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply the changes computed from the stored orders matching ``updates_df``, unless already applied."""
        if self.last_batch() < batch:
            self._store(
                batch,
                compute_changes(self.storage.find(updates_df)),
                once_per_order=False,
            )

    def _store(self, batch: int, df: DataFrame, once_per_order: bool) -> None:
        """Write the change feed and upsert its accepted versions. ``once_per_order`` skips the dedup shuffle."""
        observation = Observation()
        df = df.select(*_CHANGE_SCHEMA.names).observe(
            observation, F.sum("sign").alias("inserted")
        )
        accepted_df = (
            replace_table(df, self._changes_of(batch))
            .filter("sign = 1")
            .select(*_VERSION_SCHEMA.names)
        )
        latest_df = accepted_df if once_per_order else get_latest_versions(accepted_df)
        self.storage.upsert(
            latest_df,
            batch=batch,
            orders=self.size() + (observation.get["inserted"] or 0),
        )

    def _changes_of(self, batch: int) -> str:
        return f"{self._changes_path}/side={batch % 2}"


def _deduplicate_orders(df: DataFrame) -> DataFrame:
    """Return the latest version of each order. For orders with a single version, only the ID is shuffled."""
    duplicate_ids_df = materialize(
        df.groupBy("order_id").count().filter("count > 1").select("order_id"),
        "repeated",
    )
    num_duplicate_ids = duplicate_ids_df.count()
    if not num_duplicate_ids:
        return df
    duplicates = KeyFilter(duplicate_ids_df, num_duplicate_ids)
    return duplicates.unlisted(df).unionByName(
        materialize(get_latest_versions(duplicates.listed(df)), "elected")
    )


def _filter_newer_versions(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return signed change rows for orders that are new or have a newer version than the stored one.

    Both sides are already grouped and sorted by the join key, so the join needs no extra shuffle.
    """
    version = version_struct(
        name for name in _VERSION_SCHEMA.names if name != "order_id"
    )
    latest_df = updates_df.groupBy("order_id").agg(F.max(version).alias("new"))
    joined_df = latest_df.join(
        stored_df.select("order_id", version.alias("old")).hint("merge"),
        "order_id",
        "left",
    )
    return (
        joined_df.filter("old IS NULL OR new > old")
        .selectExpr(
            "order_id",
            "new.received_ts AS known_at",
            "stack(2, 1, new, -1, old) AS (sign, version)",
        )
        .filter(col("version").isNotNull())
        .select("order_id", "version.*", "sign", "known_at")
    )
