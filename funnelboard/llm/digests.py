"""Incremental SHA-256 hashing of lists too large to concatenate into a single value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

from funnelboard.llm.udfs import limit_arrow_batch_size, distribute_package

_DIGESTS_PER_BATCH = 10_000


def compute_group_digests(
    df: DataFrame, key: str, order_by: str, strings: Column, separator: str
) -> DataFrame:
    """Compute a ``sha256`` per ``key`` over the ``strings`` arrays, in ``order_by`` order and joined by ``separator``.

    SHA-256 is sequential, so a single task reads all rows for a key. It holds only one batch in memory at a time.
    """
    distribute_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType([df.schema[key]]).add("sha256", StringType())
    row_type = to_arrow_type(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key].to_pylist(), batch["_joined"].to_pylist())
        )
        digests = (
            (key_value, _sha256(map(itemgetter(1), group), separator))
            for key_value, group in groupby(rows, itemgetter(0))
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, row_type))

    joined = (
        when(size(strings) > 0, array_join(strings, separator))
        .cast("binary")
        .alias("_joined")
    )
    return (
        df.select(key, order_by, joined)
        .repartition(key)
        .sortWithinPartitions(key, order_by)
        .mapInArrow(hash_partition, schema)
    )


def _sha256(chunks: Iterator[bytes | None], separator: str) -> str:
    hasher, prefix = hashlib.sha256(), b""
    for chunk in chunks:
        if chunk is not None:
            hasher.update(prefix + chunk)
            prefix = separator.encode()
    return hasher.hexdigest()
