"""Plain Parquet tables that are written in full, by date or by batch.

Writes are idempotent: rewriting a table or partition overwrites it, so a job can resume after a failure.
The output folders can be read directly by any Parquet reader.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from funnelboard.sinks.folders import PartitionedFolder, claim_ownership

MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, and return a DataFrame that reads it back."""
    claim_ownership(rows.sparkSession, path)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    claim_ownership(rows.sparkSession, path)
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_cols)
    )


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let each task write up to ``partitions`` files concurrently, avoiding Spark's sort by partition columns.

    Spark exposes this only as a session config, so the previous value is restored on exit.
    """
    previous_limit = spark.conf.get(MAX_OPEN_FILES_CONF, None)
    # Spark falls back to sorting as soon as the limit is reached, so it must exceed the partition count.
    spark.conf.set(MAX_OPEN_FILES_CONF, max(partitions + 1, int(previous_limit or 0)))
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(MAX_OPEN_FILES_CONF)
        else:
            spark.conf.set(MAX_OPEN_FILES_CONF, previous_limit)


class _PartitionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str,
    ) -> None:
        self._spark = spark
        self._schema = (
            schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        )
        self._folder = PartitionedFolder(spark, path, partition_col)

    def _read(self, paths: Collection[str], **options: str) -> DataFrame:
        df = self._spark.read.schema(self._schema).options(**options).parquet(*paths)
        # The filter tells the optimiser that the relation is empty, so it can prune joins and unions.
        return df if paths else df.filter("false")


class DatePartitionedTable(_PartitionedTable):
    """A table partitioned by date, so that each date can be overwritten independently.

    Each date is written by a single task, which suits counts and scorecards. For order-level data, set ``large``
    so that Spark scales the number of tasks to the size of each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str = "business_date",
        large: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, partition_col)
        self._column = partition_col
        self._large = large

    def dates(self) -> list[date]:
        """Return the dates of the existing partitions, in order."""
        return [date.fromisoformat(day) for day in self._folder.values()]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default."""
        stored_dates = self.dates()
        if days is None:
            paths = [self._folder.path] if stored_dates else []
        else:
            paths = [self._folder.of(day) for day in stored_dates if day in days]
        options = {"basePath": self._folder.path} if paths else {}
        return self._read(paths, **options).selectExpr(*self._schema.names)

    def replace_dates(
        self, rows: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Overwrite the partitions for ``days`` (by default, the dates in ``rows``), leaving the others unchanged.

        An existing partition in ``days`` that receives no rows is emptied.
        """
        if days is not None and not days:
            return
        observed_df, observation = self._watch_dates(self._spread(rows, days))
        replace_partitions(observed_df, self._folder.path, self._column)
        for day in (
            set(days or ())
            .intersection(self.dates())
            .difference(observation.get["days"])
        ):
            self._read([]).drop(self._column).write.parquet(
                self._folder.of(day), mode="overwrite"
            )

    def _watch_dates(self, rows: DataFrame) -> tuple[DataFrame, Observation]:
        observation = Observation()
        return (
            rows.observe(observation, collect_set(self._column).alias("days")),
            observation,
        )

    def _spread(self, rows: DataFrame, days: Collection[date] | None) -> DataFrame:
        if self._large or days is None:
            return rows.hint("rebalance", self._column)
        return rows.repartition(
            min(len(days), self._spark.sparkContext.defaultParallelism), self._column
        )


class BatchLog(_PartitionedTable):
    """An append-only table partitioned by batch ID. Readers see only committed batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema, "batch")

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches, in order."""
        return sorted(map(int, self._folder.finished()))

    def read(self, batches: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._read(
            [
                self._folder.of(batch)
                for batch in (self.batches() if batches is None else batches)
            ]
        )

    def previous(self, batch: int) -> DataFrame:
        """Read the preceding batch, for logs that carry state between batches. The result is empty for batch 0."""
        return self.read([batch - 1] if batch else [])

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write and commit a batch, overwriting any earlier attempt, and return a DataFrame that reads it back."""
        claim_ownership(self._spark, self._folder.path)
        rows.selectExpr(*self._schema.names).write.parquet(
            self._folder.of(batch), mode="overwrite"
        )
        self._folder.mark_finished(batch)
        return self.read([batch])
