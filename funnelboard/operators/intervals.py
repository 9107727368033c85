"""Detect overlapping bookings without a pairwise self-join.

A resource with n bookings can have O(n^2) overlaps. This implementation produces O(n log n) rows at worst,
regardless of slot length, and does not require a resource's bookings to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    row_number,
    sort_array,
)

from funnelboard.functions.clock import to_epoch_minutes
from funnelboard.operators.skew import (
    GroupWindow,
    SlicedWindow,
    lookup_join,
    sum_before,
)
from funnelboard.scratch import materialize

_SLOT_KEYS = ["resource", "start", "end"]
_HOLDER_KEYS = ["resource", "holder"]


def find_overlapping_bookings(bookings: DataFrame) -> DataFrame:
    """Return the (``resource``, ``holder``, ``start``, ``end``) bookings that overlap another holder's booking.

    Adds ``clashes``, the number of conflicting bookings, and ``first_other``, their smallest holder. Inputs
    must be non-null, with ``end`` after ``start``. Duplicate rows count once, and intervals are half-open,
    so adjacent slots do not overlap.
    """
    bookings = materialize(bookings.distinct(), "bookings")
    slots = materialize(
        _time_ordered_window(["resource"]).only_where_needed(bookings, _sweep_overlaps),
        "slots",
    )
    overlapping = materialize(lookup_join(bookings, slots, _SLOT_KEYS), "bookings")

    multi_booking_holders = materialize(
        overlapping.groupBy(*_HOLDER_KEYS).count().filter("count > 1").drop("count"),
        "holders",
    )
    same_holder_overlaps = _sweep_overlaps(
        lookup_join(overlapping, multi_booking_holders, _HOLDER_KEYS),
        _time_ordered_window(_HOLDER_KEYS),
    )
    return (
        lookup_join(
            overlapping,
            materialize(_find_overlapping_holders(overlapping), "holders"),
            ["resource", "place"],
        )
        .join(
            same_holder_overlaps.select(
                "holder", *_SLOT_KEYS, col("overlaps").alias("own_overlaps")
            ),
            ["holder", *_SLOT_KEYS],
            "left",
        )
        .select(
            *bookings.columns,
            (col("overlaps") - coalesce("own_overlaps", lit(1))).alias("clashes"),
            array_min(array_remove("holders", col("holder"))).alias("first_other"),
        )
        .filter("clashes > 0")
    )


def _time_ordered_window(keys: Sequence[str]) -> SlicedWindow:
    return SlicedWindow(
        keys, ["moment", "opens", "start", "end"], to_epoch_minutes("moment")
    )


def _sweep_overlaps(bookings: DataFrame, window: GroupWindow) -> DataFrame:
    """Find overlapping slots with a sweep line over each group's start and end events.

    ``overlaps`` is the number of bookings that start before the slot ends, minus those that end by its start,
    and includes the slot's own bookings. ``place`` is the slot's zero-based index in start order, and
    ``reach`` is the exclusive upper bound on the indexes of the later slots it overlaps.
    """
    slot_keys = [*window.keys, "start", "end"]
    events = (
        bookings.groupBy(*slot_keys)
        .count()
        .selectExpr("*", "stack(2, start, 1, end, 0) AS (moment, opens)")
    )
    count, is_start = col("count"), col("opens")
    running_totals = window.add(
        events,
        started=sum_before(count * is_start),
        ended=sum_before(count * (1 - is_start)),
        place=sum_before(is_start),
    )
    return (
        running_totals.groupBy(*slot_keys)
        .agg(
            (F.max("started") - F.min("ended")).alias("overlaps"),
            F.min("place").alias("place"),
            F.max("place").alias("reach"),
        )
        .filter("overlaps > 1")
    )


def _find_overlapping_holders(bookings: DataFrame) -> DataFrame:
    """Return the two smallest ``holders`` among the bookings that overlap each slot, including its own.

    Slot indexes are grouped into aligned power-of-two blocks, as in a segment tree. The range of later slots
    that a slot overlaps decomposes into at most two blocks per level, and its own index is in one block per
    level. Two slots overlap if and only if one is in a block of the other's range, so blocks serve as join keys.
    """
    slots = materialize(
        _collect_two_smallest_holders(bookings, ["resource", "place", "reach"]), "slots"
    )
    # Block size is bounded by the longest index range of any slot on the resource.
    max_spans = slots.groupBy("resource").agg(
        F.max(col("reach") - col("place")).alias("longest")
    )
    # At each level, the range covers the blocks strictly between ``home`` and ``beyond``. Emit only the boundary
    # blocks that do not merge into a parent block. Block 0 is never covered by a range.
    memberships = (
        lookup_join(slots, max_spans, ["resource"])
        .selectExpr(
            "*", "explode(sequence(0, length(bin(least(reach, longest))) - 1)) AS size"
        )
        .selectExpr(
            "*", "shiftright(place, size) AS home", "shiftright(reach, size) AS beyond"
        )
        .selectExpr(
            "*",
            """stack(3,
                false, nullif(home, 0),
                true, IF(home + 1 < beyond AND home % 2 = 0, home + 1, NULL),
                true, IF(home + 1 < beyond AND beyond % 2 = 1, beyond - 1, NULL)
            ) AS (reaches, block)""",
        )
        .filter("block IS NOT NULL")
    )
    block_keys = ["resource", "size", "block", "reaches"]
    block_holders = memberships.select(
        *block_keys, explode("holders").alias("holder")
    ).distinct()
    holder_lookup = _collect_two_smallest_holders(block_holders, block_keys).withColumn(
        "reaches", ~col("reaches")
    )
    matched_holders = lookup_join(
        memberships.drop("holders"), materialize(holder_lookup, "blocks"), block_keys
    )
    return (
        slots.unionByName(matched_holders.select(*slots.columns))
        .groupBy("resource", "place")
        .agg(
            F.slice(
                sort_array(array_distinct(flatten(collect_list("holders")))), 1, 2
            ).alias("holders")
        )
    )


def _collect_two_smallest_holders(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy("holder"))
        )
        .filter("_rank <= 2")
        .groupBy(*keys)
        .agg(collect_list("holder").alias("holders"))
    )
