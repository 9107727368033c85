"""Base class and shared helpers for streaming jobs.

The feed is assumed to arrive ordered by (``received_ts``, ``update_id``); results do not depend on micro-batch
boundaries. Late data is detected by comparing ``received_ts`` with each day's cutoff. A watermark would not work:
it advances per micro-batch, and one milestone dated far in the future would cause all others to be dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from funnelboard.scratch import new_scratch_path
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sinks.ledger import pin_settings
from funnelboard.sources.tables import Tables

ARRIVAL_ORDER = ("received_ts", "update_id")

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class UpdateJob(ABC):
    """Base class for streaming jobs that incrementally maintain a stored result from order updates.

    All output, including the checkpoint, is written under ``folder``, which defaults to a new scratch
    directory. A job restarted on the same directory resumes from the checkpoint. Spark then replays any
    uncommitted micro-batch with the same batch ID, and ``store`` overwrites that batch's earlier output.
    A directory initialized with a different ``spec`` is rejected.
    """

    def __init__(
        self, tables: Tables, folder: str | None = None, spec: ReportSpec = DEFAULT_SPEC
    ) -> None:
        self.tables = tables
        self.spark = tables.spark
        self.folder = folder or new_scratch_path(tables.spark, "stream")
        self.spec = spec

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Changed rows are passed to ``store`` in each micro-batch."""
        return updates_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result. Implementations must be idempotent.

        A replay must still consume all of ``batch_df``, because that is what commits the streaming state.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, updates_df: DataFrame | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``updates_df``, which defaults to the source tables' update stream.

        If ``every`` specifies a trigger interval, such as ``"5 minutes"``, the query runs until it is stopped.
        Otherwise it processes all available data and terminates.
        """
        stream_df = self.prepare(
            self.tables.update_stream() if updates_df is None else updates_df
        )
        pin_settings(self.spark, self.folder, self.spec)
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available updates and return the stored result."""
        self.start().awaitTermination()
        return self.read()


def with_batch_time(updates_df: DataFrame) -> DataFrame:
    """Add ``batch_time``. In a stream, ``current_timestamp`` is the micro-batch start time and is stable on replay."""
    return updates_df.withColumn("batch_time", current_timestamp())


def is_first_met_in_batch(condition: Column) -> Column:
    """Return an aggregate that checks whether ``condition`` is first met in this batch. Requires ``with_batch_time``."""
    return F.min(when(condition, col("batch_time"))) == F.max("batch_time")


def deduplicate_by_arrival(updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the stream, emitting the earliest-arriving row for each key once.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all duplicates of a key to one task.
    State holds one entry per key and never expires, because an order may be re-sent at any time.
    """
    value_columns = [
        name for name in updates_df.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    return (
        with_batch_time(updates_df)
        .groupBy(*keys)
        .agg(
            F.min(struct(*ARRIVAL_ORDER, *value_columns)).alias("first"),
            is_first_met_in_batch(lit(True)).alias("is_new"),
        )
        .filter("is_new")
        .select(*keys, "first.*")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this context, unless a provider is configured."""
    if spark.conf.get(_STATE_STORE_CONF, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)
