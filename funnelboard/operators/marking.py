"""Flag rows in a wide Parquet table without shuffling it.

The filter reads only a few columns. Matches are joined back by file and row position, which takes a few bytes
per row, so the wide rows go from scan to output without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, floor, size

from funnelboard.scratch import materialize
from funnelboard.sources.pruning import source_file_hash

# Maximum bytes of row positions per broadcast. Above this limit, the table is processed in batches of files.
BROADCAST_BYTES = 128 << 20
_ROWS_PER_BLOCK = 1024


def with_filter_flag(
    table: DataFrame, name: str, filter_fn: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Add a boolean column ``name`` indicating whether each row of ``table`` passes ``filter_fn``.

    ``table`` must be read directly from Parquet. Yields one or more batches, each covering whole files.
    """
    row_index = table.metadataColumn("_metadata")["row_index"]
    indexed = table.select(
        "*",
        source_file_hash(table).alias("_file"),
        floor(row_index / _ROWS_PER_BLOCK).alias("_stretch"),
        (row_index % _ROWS_PER_BLOCK).cast("short").alias("_place"),
    )
    matches_by_block = filter_fn(indexed).groupBy("_file", "_stretch")
    positions = materialize(
        matches_by_block.agg(collect_list("_place").alias("_places")), "marked-places"
    )

    num_batches = 2 * _estimate_size_bytes(positions) // BROADCAST_BYTES + 1
    for batch_index in range(num_batches):
        batch_rows, batch_positions = (
            df.filter(f"pmod(_file, {num_batches}) = {batch_index}")
            for df in (indexed, positions)
        )
        if num_batches == 1 or _estimate_size_bytes(batch_positions) <= BROADCAST_BYTES:
            batch_positions = broadcast(batch_positions)
        joined = batch_rows.join(batch_positions, ["_file", "_stretch"], "left")
        yield joined.selectExpr(
            *table.columns,
            f"coalesce(array_contains(_places, _place), false) AS {name}",
        )


def _estimate_size_bytes(positions: DataFrame) -> int:
    return positions.agg(F.sum(64 + 3 * size("_places"))).first()[0] or 0
