"""A Parquet table with one row per key, whose write volume is proportional to the number of changed rows.

The key space is range-partitioned into buckets, each a stack of sorted layers, as in an LSM tree. A batch adds a
layer to every bucket that it changes, and readers take each key from the newest layer that contains it
(merge-on-read). Two rules limit read amplification:

- A bucket with too many layers has its newest layers compacted, back to the oldest that is no larger than all newer
  ones combined. A row is thus rewritten only O(log n) times, and small batches never rewrite a large layer.
- A bucket with too many rows is fully compacted and split at the quantiles of its current keys. Bucket boundaries
  therefore adapt to the data, regardless of key skew or the contents of the first batch.

A batch writes only to folders that the metadata does not reference, and then commits the metadata. Readers see
nothing until that commit, so a failure needs no rollback. Unreferenced folders are reused by later batches.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate, batched, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from funnelboard.functions.numbers import long_array_literal, find_bucket_index
from funnelboard.operators.sieve import KeyFilter
from funnelboard.sinks.ledger import MetadataStore
from funnelboard.sinks.parquet import replace_partitions

# A bucket is split when the total row count of its layers would exceed this.
BUCKET_ROWS = 4_000_000
MAX_LAYERS = 8
# Approximate maximum number of rows that one task sorts and writes, so that the sort fits in memory.
TASK_ROWS = 200_000

# Approximate maximum fill of a bucket after a split, and the keys sampled per new bucket to find the split points.
_FILL_FACTOR = 0.6
_SAMPLES_PER_SPLIT = 128
# Maximum number of key ranges that a lookup pushes down to the Parquet reader.
_MAX_PUSHDOWN_RANGES = 32
_MIN_KEY = -(1 << 63)


class Layer(NamedTuple):
    """A numbered folder of rows with unique keys."""

    folder: int
    rows: int


class Bucket(NamedTuple):
    """The key range from ``low`` up to the next bucket's lower bound, with ``layers`` ordered oldest to newest."""

    low: int
    layers: list[Layer]


class LayeredTable:
    """A merge-on-read table with a non-null integer ``key``. Concurrent writers are not supported.

    DataFrames returned by ``read`` and ``find`` stay valid during the next batch, but not during the one after.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        self._spark = spark
        self._root = f"{path}/layers"
        self._names = schema.names
        self._entry = (
            StructType(list(schema))
            .add("revision", LongType())
            .add("layer", LongType())
        )
        self._key = key
        self.ledger = MetadataStore(spark, path)

    def buckets(self) -> list[Bucket]:
        """Return the buckets in key order. A new table has a single bucket with no layers."""
        state = self.ledger.read()
        if state and "buckets" not in state:
            raise ValueError(
                f"{self._root} belongs to a table of another layout; start again in a new folder"
            )
        raw_buckets = state.get("buckets", [(_MIN_KEY, [])])
        return [
            Bucket(low, [Layer(*layer) for layer in layers])
            for low, layers in raw_buckets
        ]

    def read(self) -> DataFrame:
        """Return the current rows. From the large base layers, little more than the replaced rows is shuffled."""
        buckets = self.buckets()
        base_df = self._entries(
            layer for bucket in buckets for layer in bucket.layers[:1]
        ).select(self._names)
        delta_layers = [layer for bucket in buckets for layer in bucket.layers[1:]]
        if not delta_layers:
            return base_df
        delta_df = self._entries(delta_layers)
        changed_keys = KeyFilter(
            delta_df.select(self._key), sum(layer.rows for layer in delta_layers)
        )
        return (
            self._latest(delta_df)
            .select(self._names)
            .unionByName(changed_keys.unlisted(base_df))
        )

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for ``keys_df``, reading only the matching buckets and Parquet pages."""
        buckets = self.buckets()
        keys_df = keys_df.select(self._key).dropna()
        aggs = (
            F.min(self._key).alias("least"),
            F.max(self._key).alias("greatest"),
            F.count("*").alias("size"),
        )
        by_bucket = keys_df.groupBy(
            find_bucket_index(self._key, [bucket.low for bucket in buckets]).alias(
                "bucket"
            )
        )
        bucket_stats = (
            sorted(by_bucket.agg(*aggs).collect()) if buckets[0].layers else []
        )

        groups = batched(bucket_stats, len(bucket_stats) // _MAX_PUSHDOWN_RANGES + 1)
        range_filters = (
            col(self._key).between(group[0].least, group[-1].greatest)
            for group in groups
        )
        entries_df = self._entries(
            layer for stats in bucket_stats for layer in buckets[stats.bucket].layers
        )
        entries_df = entries_df.filter(reduce(operator.or_, range_filters, lit(False)))
        matched_df = KeyFilter(
            keys_df, sum(stats.size for stats in bucket_stats)
        ).listed(entries_df)
        return self._latest(matched_df).select(self._names)

    def upsert(self, df: DataFrame, **metadata: object) -> None:
        """Insert or replace the rows of ``df``, and record ``metadata`` in the same commit.

        ``df`` must have unique keys and be cheap to recompute.
        """
        buckets, revision = self.buckets(), self.ledger.read().get("revision", 0) + 1
        added = dict(
            df.groupBy(find_bucket_index(self._key, [bucket.low for bucket in buckets]))
            .count()
            .collect()
        )
        if added:
            entries_df = df.select(
                *self._names, lit(revision).cast("long").alias("revision")
            )
            unchanged_buckets = [
                bucket for i, bucket in enumerate(buckets) if i not in added
            ]
            buckets = sorted(
                unchanged_buckets + self._stack(buckets, entries_df, added)
            )
        self.ledger.update(buckets=buckets, revision=revision, **metadata)

    def _stack(
        self, buckets: list[Bucket], df: DataFrame, added: dict[int, int]
    ) -> list[Bucket]:
        """Write a layer to each bucket in ``added``, compacting or splitting as needed; return the updated buckets."""
        sizes = {
            i: [*(layer.rows for layer in buckets[i].layers), num_rows]
            for i, num_rows in added.items()
        }
        keep_counts = {
            i: count_layers_to_keep(layer_sizes) for i, layer_sizes in sizes.items()
        }
        to_compact = [
            layer
            for i, num_kept in keep_counts.items()
            for layer in buckets[i].layers[num_kept:]
        ]
        df = df.unionByName(self._entries(to_compact).drop("layer"))
        split_keys = self._cuts(
            df,
            buckets,
            [i for i, layer_sizes in sizes.items() if sum(layer_sizes) > BUCKET_ROWS],
        )

        targets = [
            Bucket(low, buckets[i].layers[: keep_counts[i]])
            for i in sorted(added)
            for low in [buckets[i].low, *split_keys[i]]
        ]
        used_folders = {layer.folder for bucket in buckets for layer in bucket.layers}
        free_folders = (folder for folder in count() if folder not in used_folders)
        folders = [next(free_folders) for _ in targets]

        split_rows = {
            i: sum(sizes[i][num_kept:]) // (len(split_keys[i]) + 1)
            for i, num_kept in keep_counts.items()
        }
        task_counts = [
            split_rows[i] // TASK_ROWS + 1
            for i in sorted(added)
            for _ in range(len(split_keys[i]) + 1)
        ]
        shuffled_df = self._dealt(df, targets, folders, task_counts)
        output_df = (
            self._latest(shuffled_df, ["layer", self._key, "_task"])
            if to_compact
            else shuffled_df
        ).select(self._entry.names)
        replace_partitions(
            output_df.sortWithinPartitions("layer", self._key), self._root, "layer"
        )
        if to_compact or len(targets) > len(added):
            counts = dict(
                self._entries(Layer(folder, 0) for folder in folders)
                .groupBy("layer")
                .count()
                .collect()
            )
        else:
            counts = {folder: added[i] for folder, i in zip(folders, sorted(added))}
        return [
            Bucket(low, [*kept, Layer(folder, counts[folder])])
            for (low, kept), folder in zip(targets, folders)
        ]

    def _dealt(
        self,
        df: DataFrame,
        targets: list[Bucket],
        folders: list[int],
        task_counts: list[int],
    ) -> DataFrame:
        """Assign each row its new ``layer``, and hash-partition the rows evenly across their target bucket's tasks.

        A key has at most one row per layer, and all go to the same ``_task``, so deduplication reuses this shuffle.
        """
        target_idx = col("_piece")
        first_task_id = long_array_literal(list(accumulate(task_counts, initial=0)))[
            target_idx
        ]
        task_id = first_task_id + pmod(
            xxhash64(self._key), long_array_literal(task_counts)[target_idx]
        )
        return (
            df.withColumn(
                "_piece", find_bucket_index(self._key, [low for low, _ in targets])
            )
            .select(
                *df.columns,
                long_array_literal(folders)[target_idx].alias("layer"),
                task_id.cast("int").alias("_task"),
            )
            .repartitionById(sum(task_counts), "_task")
        )

    def _cuts(
        self, df: DataFrame, buckets: list[Bucket], oversized: list[int]
    ) -> defaultdict[int, list[int]]:
        """Return the split keys of each oversized bucket. One that is small enough once deduplicated gets none."""
        split_keys = defaultdict(list)
        if not oversized:
            return split_keys
        target_rows = max(int(_FILL_FACTOR * BUCKET_ROWS), 1)
        sample_interval = max(target_rows // _SAMPLES_PER_SPLIT, 1)
        bucket_window = Window.partitionBy("bucket")
        sample_df = (
            df.filter(xxhash64(self._key) % sample_interval == 0)
            .select(
                self._key,
                find_bucket_index(self._key, [bucket.low for bucket in buckets]).alias(
                    "bucket"
                ),
            )
            .filter(f"bucket IN ({', '.join(map(str, oversized))})")
            .distinct()
            .withColumn("rank", row_number().over(bucket_window.orderBy(self._key)) - 1)
            .withColumn("size", F.count("*").over(bucket_window))
        )
        split = expr(
            f"rank * ceil(size * {sample_interval} / {target_rows}) DIV size"
        ).alias("piece")
        for bucket, _, low in sorted(
            sample_df.groupBy("bucket", split)
            .min(self._key)
            .filter("piece > 0")
            .collect()
        ):
            split_keys[bucket].append(low)
        return split_keys

    def _entries(self, layers: Iterable[Layer]) -> DataFrame:
        paths = [f"{self._root}/layer={layer.folder}" for layer in layers]
        reader = self._spark.read.schema(self._entry)
        return (
            reader.option("basePath", self._root).parquet(*paths)
            if paths
            else reader.parquet().filter("false")
        )

    def _latest(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        key_cols = by or [self._key]
        value_cols = [
            name for name in [*self._names, "revision"] if name not in key_cols
        ]
        latest_df = df.groupBy(*key_cols).agg(
            max_by(struct(*value_cols), "revision").alias("latest")
        )
        return latest_df.select(*key_cols, "latest.*")


def count_layers_to_keep(sizes: Sequence[int]) -> int:
    """Count the oldest layers to leave uncompacted. ``sizes`` holds each layer's row count, then the batch's."""
    if sum(sizes) > BUCKET_ROWS:
        return 0
    if len(sizes) <= MAX_LAYERS:
        return len(sizes) - 1
    return next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 1,
    )
