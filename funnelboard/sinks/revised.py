"""Partitioned Parquet tables that a job reads and updates in every batch, using bounded storage.

Each partition has two folders (sides), and the metadata records which is active. A rewrite reads the active side and
overwrites the other, so readers see no change until the metadata is committed. No full directory listing is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructType

from funnelboard.sinks.folders import claim_ownership
from funnelboard.sinks.ledger import MetadataStore
from funnelboard.sinks.parquet import replace_partitions

BATCHES_PER_COMPACTION = 16


class VersionedTable:
    """A table partitioned by an integer or date ``column``, and sorted by ``order``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        order: Sequence[str],
    ) -> None:
        self._spark = spark
        self._root = f"{path}/parts"
        self._schema = schema
        self._column = column
        self._order = order
        self.ledger = MetadataStore(spark, path)

    def read(self, parts: Collection | None = None) -> DataFrame:
        """Return the current rows of the given partitions, or of all partitions by default."""
        sides = self._sides()
        selected_parts = sides if parts is None else sides.keys() & map(str, parts)
        paths = [
            f"{self._root}/{self._column}={part}/side={sides[part]}"
            for part in selected_parts
        ]
        reader = self._spark.read.schema(self._schema)
        df = (
            reader.option("basePath", self._root).parquet(*paths)
            if paths
            else reader.parquet().filter("false")
        )
        return df.selectExpr(*self._schema.names)

    def append(self, df: DataFrame, parts: Collection, **metadata: object) -> None:
        """Append ``df``, whose partitions must be exactly ``parts``, and record ``metadata``. Not idempotent."""
        sides = dict.fromkeys(map(str, parts), 0) | self._sides()
        claim_ownership(self._spark, self._root)
        self._filed(df, sides).write.parquet(
            self._root, "append", [self._column, "side"]
        )
        self.ledger.update(sides=sides, **metadata)

    def revise(self, df: DataFrame, parts: Collection, **metadata: object) -> None:
        """Overwrite ``parts``, each of which must have rows in ``df``, and record ``metadata`` in the same commit."""
        sides = self._sides()
        new_sides = {part: 1 - sides.get(part, 1) for part in map(str, parts)}
        if new_sides:
            replace_partitions(
                self._filed(df, new_sides), self._root, self._column, "side"
            )
        self.ledger.update(sides=sides | new_sides, **metadata)

    def _sides(self) -> dict[str, int]:
        return self.ledger.read().get("sides", {})

    def _filed(self, df: DataFrame, sides: dict[str, int]) -> DataFrame:
        is_side_one = (
            col(self._column)
            .cast("string")
            .isin([part for part, side in sides.items() if side])
        )
        rebalanced_df = df.selectExpr(*self._schema.names).hint(
            "rebalance", self._column
        )
        return rebalanced_df.withColumn(
            "side", is_side_one.cast("int")
        ).sortWithinPartitions(self._column, "side", *self._order)


class UpsertTable:
    """A table that is unique on ``keys`` and partitioned by the first key. A batch writes only the changed rows.

    The row from the latest batch is current for each key, unless it is a tombstone (``deleted``). A partition is
    compacted once ``BATCHES_PER_COMPACTION`` batches have appended to it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._names = schema.names
        self._keys = keys
        entry_schema = (
            StructType(list(schema))
            .add("batch", LongType())
            .add("deleted", BooleanType())
        )
        self._entries = VersionedTable(spark, path, entry_schema, keys[0], keys[1:])

    def read(
        self,
        parts: Collection | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows of ``parts``, or of all partitions. ``key_filter`` is applied before any shuffle."""
        df = self._entries.read(parts)
        return (
            self._latest(key_filter(df) if key_filter else df)
            .filter("NOT deleted")
            .selectExpr(*self._names)
        )

    def upsert(self, batch: int, df: DataFrame, parts: Collection) -> None:
        """Insert, update or delete the keys in ``df``, whose partitions must be exactly ``parts``. Idempotent."""
        append_counts = self._entries.ledger.read().get("added", {})
        append_counts |= {
            part: append_counts.get(part, 0) + 1 for part in map(str, parts)
        }
        self._entries.append(
            df.withColumn("batch", lit(batch).cast("long")), parts, added=append_counts
        )
        if to_compact := [
            part
            for part in map(str, parts)
            if append_counts[part] >= BATCHES_PER_COMPACTION
        ]:
            # Keep this batch's tombstones until the next compaction, so that no partition ends up empty.
            compacted_df = self._latest(self._entries.read(to_compact)).filter(
                f"NOT deleted OR batch = {batch}"
            )
            self._entries.revise(
                compacted_df,
                to_compact,
                added=append_counts | dict.fromkeys(to_compact, 0),
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self._keys]
        latest_df = df.groupBy(*self._keys).agg(
            max_by(struct(*value_cols), "batch").alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*")
