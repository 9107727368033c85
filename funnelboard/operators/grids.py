"""Densify sparse aggregates so each group has a row for every date, hour or cutoff.

Missing rows are generated by exploding one existing row per group. Joining the distinct groups back to the
aggregate would give the same result, but Spark would scan the order table twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, concat, expr, row_number, when


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. Date cardinality is low enough for the driver."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def pad_grid(
    df: DataFrame, keys: Sequence[str], axis: str, axis_values: Column
) -> DataFrame:
    """Add one row per ``keys`` group and element of the ``axis_values`` array, with all other columns null.

    ``df`` must already be aggregated. A row with a null ``axis`` is a placeholder for its group: the
    group is padded and the placeholder is dropped.
    """
    value_columns = [name for name in df.columns if name not in (*keys, axis)]
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(axis)) == 1
    grid_points = when(is_first, concat(array(axis), axis_values)).otherwise(
        array(axis)
    )
    return (
        df.withColumn("_points", grid_points)
        .selectExpr(*keys, *value_columns, f"posexplode(_points) AS (_copy, {axis})")
        .filter(col(axis).isNotNull())
        .selectExpr(
            *keys,
            axis,
            *(f"IF(_copy = 0, {name}, NULL) AS {name}" for name in value_columns),
        )
    )


def fill_grid(
    counts: DataFrame, keys: Sequence[str], axis: str, axis_values: Column
) -> DataFrame:
    """Return one row per ``keys`` group and element of ``axis_values``, filling missing counts with 0.

    Every ``axis`` value must be in ``axis_values`` or null; see ``pad_grid``.
    """
    measures = [name for name in counts.columns if name not in (*keys, axis)]
    padded = pad_grid(counts, keys, axis, axis_values)
    return padded.groupBy(*keys, axis).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )
