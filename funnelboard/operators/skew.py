"""Window functions and lookup joins that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    first,
    from_json,
    get,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from funnelboard.functions.numbers import coalesce_zero
from funnelboard.scratch import materialize

NUM_SALTS = 4096
NUM_TASK_GROUPS = 512
# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000
# A key is hot if it has more than ``SMALL_GROUP_ROWS`` rows and at least ``1 / MAX_HOT_KEYS`` of the
# total rows of all such keys. Other keys have too small a share to cause straggler tasks.
SMALL_GROUP_ROWS = 1000
MAX_HOT_KEYS = 50_000
# Number of sampled boundaries for range-partitioning hot-key rows. Affects only distribution, not results.
QUANTILE_CUTS = 4095

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def salt(*columns: Column | str) -> Column:
    """Return a deterministic salt below ``NUM_SALTS``, so task retries send each row to the same partition."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS))


def task_group() -> Column:
    """Return a grouping key for merging per-task sketches in two stages, so no single task receives them all."""
    return (spark_partition_id() % NUM_TASK_GROUPS).alias("_task_group")


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow dimension table if it has at most ``BROADCAST_ROWS`` rows.

    A larger table is materialized instead, because adaptive query execution splits a skewed join only if
    neither side is already partitioned by the join key.
    """
    return (
        broadcast(table)
        if fits_broadcast(table.count())
        else materialize(table, "dimension")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot values of ``keys`` with a broadcast hint, or None if all groups are small."""
    group_size = col("count")
    large_groups = materialize(
        df.groupBy(*keys).count().filter(group_size > SMALL_GROUP_ROWS), "large-groups"
    )
    total_rows = large_groups.agg(F.sum(group_size)).first()[0]
    return (
        None
        if total_rows is None
        else broadcast(
            large_groups.filter(group_size >= total_rows / MAX_HOT_KEYS).select(*keys)
        )
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a narrow lookup ``table`` with one row per key.

    A small table is broadcast; pass ``max_rows`` as an upper bound to skip counting it. For a large table, only
    hot-key rows are broadcast and the remaining keys use a regular join. Both sides may be read several times.
    """
    if fits_broadcast(table.count() if max_rows is None else max_rows):
        return df.join(broadcast(table), keys, how)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(table, keys, how)
    hot_joined_df = df.join(hot_keys, keys, "left_semi").join(
        broadcast(table.join(hot_keys, keys, "left_semi")), keys, how
    )
    return (
        df.join(hot_keys, keys, "left_anti")
        .join(table, keys, how)
        .unionByName(hot_joined_df)
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated within each slice of a group and then across slices.

    Attributes:
        value: The input expression.
        over: Applies the function to a column over an ordered window.
        summary: Aggregates a slice to a single value.
        combine: Merges a row's within-slice result with the cross-slice result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the group's preceding rows (0 for the first row)."""

    def exclusive_sum(column: Column, window: WindowSpec) -> Column:
        return coalesce_zero(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    return WindowMeasure(
        value,
        exclusive_sum,
        F.sum,
        lambda within_slice, cross_slice: within_slice + cross_slice,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a lag measure: a struct of ``columns`` from the group's previous row (null for the first row)."""
    return WindowMeasure(
        struct(*columns),
        lambda column, window: lag(column).over(window),
        last,
        coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a lead measure: a struct of ``columns`` from the group's next row (null for the last row)."""
    return WindowMeasure(
        struct(*columns),
        lambda column, window: lead(column).over(window),
        first,
        coalesce,
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Return a measure that applies ``F.sum``, ``F.min`` or ``F.max`` over all rows of the group."""
    return WindowMeasure(
        value,
        lambda column, window: agg_func(column).over(_unbounded_frame(window)),
        agg_func,
        lambda _, cross_slice: cross_slice,
    )


@dataclass(frozen=True)
class GroupWindow:
    """A plain ``Window.partitionBy(keys).orderBy(order)`` for groups that are known to be small."""

    keys: Sequence[str]
    order: Sequence[str]

    def add(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column to ``df`` for each measure."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(
            {
                name: measure.over(measure.value, window)
                for name, measure in measures.items()
            }
        )

    def only_where_needed(
        self, df: DataFrame, transform: Callable[[DataFrame, GroupWindow], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` with a sliced window for the hot keys of ``df`` and a plain window for the rest.

        The keys are counted first, so ``df`` should be cheap to re-read. Keys must not be null.
        """
        plain_window = GroupWindow(self.keys, self.order)
        hot_keys = find_hot_keys(df, self.keys)
        if hot_keys is None:
            return transform(df, plain_window)
        regular_df, hot_df = (
            df.join(hot_keys, list(self.keys), how)
            for how in ("left_anti", "left_semi")
        )
        return transform(regular_df, plain_window).unionByName(
            transform(hot_df, self.sliced_for(hot_df))
        )

    def sliced_for(self, df: DataFrame) -> SlicedWindow:
        """Return this window range-partitioned at sampled quantiles of its full sort key in ``df``.

        Slices are roughly equal in size for any distribution, even if all rows tie on the first sort column.
        """
        sort_key = struct(*self.order)
        sample = (
            df.select(sort_key.alias("place"))
            .orderBy(xxhash64("place"))
            .limit(QUANTILE_CUTS)
        )
        boundaries_json = sample.agg(
            to_json(collect_set("place"), _MICROSECOND_FORMAT_OPTIONS)
        ).first()[0]
        boundaries = sort_array(
            from_json(
                lit(boundaries_json),
                ArrayType(sample.schema[0].dataType),
                _MICROSECOND_FORMAT_OPTIONS,
            )
        )

        def advance_binary_search(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        step_sizes = lit(
            [1 << bit for bit in reversed(range(QUANTILE_CUTS.bit_length()))]
        )
        return SlicedWindow(
            self.keys, self.order, aggregate(step_sizes, lit(0), advance_binary_search)
        )


@dataclass(frozen=True)
class SlicedWindow(GroupWindow):
    """A window that distributes each group across tasks, at the cost of three shuffles instead of one.

    ``slice_by`` splits each group into slices; it must be non-null and non-decreasing along ``order``. Measures
    are evaluated within each slice. The first rows of a group's slices are then shuffled together to compute
    the cross-slice results, which are propagated back to each slice. The result is exact.
    """

    slice_by: Column

    @classmethod
    def unordered(cls, keys: Sequence[str], salt_col: str) -> SlicedWindow:
        """Create a window for ``group_aggregate`` measures, with groups salted by the hash of ``salt_col``."""
        return cls(keys, [salt_col], salt(salt_col))

    def add(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column to ``df`` for each measure."""
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        # ``_stay`` is null for each slice's first row, so those rows share a partition; the rest stay partitioned by slice.
        cross_slice_window = Window.partitionBy(*self.keys, "_stay").orderBy("_slice")

        slice_columns = {
            "_stay": when(row_number().over(slice_window) > 1, col("_slice"))
        }
        cross_slice_columns, combined_columns = {}, {}
        for name, measure in measures.items():
            summary_col = f"_carried_{name}"
            slice_columns[name] = measure.over(measure.value, slice_window)
            slice_columns[summary_col] = measure.summary(measure.value).over(
                _unbounded_frame(slice_window)
            )
            cross_slice_columns[summary_col] = when(
                isnull("_stay"), measure.over(col(summary_col), cross_slice_window)
            )
            cross_slice_result = first(summary_col, ignorenulls=True).over(
                _unbounded_frame(slice_window)
            )
            combined_columns[name] = measure.combine(col(name), cross_slice_result)
        return (
            df.withColumn("_slice", self.slice_by)
            .withColumns(slice_columns)
            .withColumns(cross_slice_columns)
            .withColumns(combined_columns)
            .drop("_slice", "_stay", *cross_slice_columns)
        )

    def sliced_for(self, df: DataFrame) -> SlicedWindow:
        """Return this window unchanged, as it is already sliced."""
        return self


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
