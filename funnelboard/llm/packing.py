"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from funnelboard.llm.corpus import sanitize_text
from funnelboard.llm.packing_plan import SequenceLayout, plan_sequences
from funnelboard.llm.pieces import PACKED_DTYPE
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.llm.vocabularies import Vocabulary
from funnelboard.operators.skew import fits_broadcast, salt
from funnelboard.scratch import materialize

SEQUENCE_TOKENS = 2048
# Pieces of equal length are ranked in salted slices of roughly this size, up to ``skew.NUM_SALTS`` slices.
PIECES_PER_SLICE = 256

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's last piece may be shorter. The output columns are ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (packed as ``PACKED_DTYPE``). Null or empty
    text yields one piece containing only ``end_id``. Duplicate rows and rows with a null ``doc_id`` are chunked
    like any other row.
    """

    def encode_and_chunk(text: str) -> tuple[list[bytes]]:
        ids = np.append(vocabulary.encoder().ids(text), end_id).astype(PACKED_DTYPE)
        return (
            [
                ids[start : start + capacity].tobytes()
                for start in range(0, len(ids), capacity)
            ],
        )

    return (
        with_udf_columns(
            docs.select("doc_id", "text"),
            encode_and_chunk,
            "pieces array<binary>",
            sanitize_text(),
        )
        .select("doc_id", posexplode_outer("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {PACKED_DTYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_distinct_lengths: int | None = None,
) -> DataFrame:
    """Assign each row of ``pieces`` (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in it.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Only the length histogram is collected
    to the driver to plan the patterns; the n-th piece of a given length then takes the n-th slot for that length.
    Pieces of equal length are ranked by a hash of their keys, so the result does not depend on the
    partitioning. Duplicate rows each get their own slot, and empty input yields no sequences. See
    ``plan_sequences`` for ``max_distinct_lengths``.

    Raises:
        ValueError: If a length is null, or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count

    placements = _places(
        pieces.sparkSession, plan_sequences(histogram, max_distinct_lengths)
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(placements, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths``.

    The ``ids`` remain packed as ``PACKED_DTYPE``.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and zero-based ``rank`` within that length."""
    slice_counts = from_json(
        lit(str((histogram // PIECES_PER_SLICE + 1).tolist())), "array<bigint>"
    )
    slice_id = salt("doc_id", "piece") % slice_counts[col("length").cast("int")]
    salted = pieces.select(struct("*").alias("row"), "length", slice_id.alias("slice"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece")
    )
    rank = col("before") + rank_in_slice - 1
    return salted.join(slice_offsets, ["length", "slice"]).select(
        "row", "length", rank.alias("rank")
    )


def _places(spark: SparkSession, layouts: list[SequenceLayout]) -> DataFrame:
    """Build the placement table: one row per run of each layout, with the range of ranks assigned to it."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for runs, count in layouts:
        offset = 0
        for length, per_sequence in runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * count,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        sequence_id += count
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    placements = spark.createDataFrame(
        pa.table(list(columns), names=_PLACEMENT_COLUMNS)
    )
    return broadcast(placements) if fits_broadcast(len(rows)) else placements
