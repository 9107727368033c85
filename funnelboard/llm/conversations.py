"""Cleaning and skew-aware windowing for conversation turns (``conv_id``, ``turn``, ``role``, ``text``)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from funnelboard.llm.corpus import sanitize_text
from funnelboard.operators.skew import GroupWindow, SlicedWindow, find_hot_keys
from funnelboard.scratch import materialize

# Nulls sort first. Role and text are only tiebreakers for rows with the same turn.
TURN_ORDER = ("turn", "role", "text")
WHITESPACE = " \t\n\x0b\x0c\r"

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, fill null roles and texts with empty strings, and drop null ``conv_id`` rows."""
    numeric_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    return turns.filter("conv_id IS NOT NULL").select(*numeric_cols, *text_cols)


def with_sort_positions(turns: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize ``turns`` with a unique sort position, ``place``, that increases within each conversation.

    Rows are range-partitioned across all tasks, so a long conversation is split into even slices regardless of how
    its turns are numbered, even if all its rows are identical.
    """
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialize the ids first so that a retried task sends each duplicate row to the same partition as before.
    indexed_df = materialize(
        turns.withColumn("place", monotonically_increasing_id()), "long-conversations"
    )
    sort_keys = ["conv_id", *order_by, "place"]
    sorted_df = indexed_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()), "placed-turns"
    )


def position_partition_id() -> Column:
    """Return the id of the partition that ``with_sort_positions`` assigned a row to."""
    return shiftright("place", _ROW_BITS)


def apply_conversation_window(
    turns: DataFrame,
    order_by: Sequence[str],
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` over a window per conversation, sorted by ``order_by``. Hot keys use a sliced window.

    Hot key detection counts the turns first, so ``conv_id`` should be cheap to rescan.
    """
    window = GroupWindow(["conv_id"], order_by)
    hot_keys = find_hot_keys(turns, ["conv_id"])
    if hot_keys is None:
        return transform(turns, window)
    regular_df, hot_df = (
        turns.join(hot_keys, "conv_id", how) for how in ("left_anti", "left_semi")
    )
    sliced_df = transform(
        with_sort_positions(hot_df, order_by),
        SlicedWindow(["conv_id"], ["place"], position_partition_id()),
    )
    return transform(regular_df, window).unionByName(sliced_df.drop("place"))
