"""Deduplicate re-sent orders and determine when each version takes effect.

The version with the latest ``last_update`` takes precedence, with null treated as oldest. Ties are broken by the
highest ``update_id``, then by the greatest values in column order. Precedence is independent of arrival order,
so out-of-order or duplicate delivery does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lead, lit, struct

from funnelboard.sources.schemas import TRACKED_COLUMNS

_PRECEDENCE_COLUMNS = ("last_update", "update_id")


def as_versions(orders: DataFrame) -> DataFrame:
    """Convert orders to the update schema. Their ``update_id`` is null, so any update takes precedence in a tie."""
    null_update_columns = [
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS received_ts",
    ]
    return orders.selectExpr(*null_update_columns, *TRACKED_COLUMNS)


def version_struct(columns: Iterable[str]) -> Column:
    """Pack ``columns`` into a struct, precedence columns first, so the latest version compares greatest."""
    return expr(f"struct({', '.join(dict.fromkeys([*_PRECEDENCE_COLUMNS, *columns]))})")


def get_latest_versions(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each order, overall or per ``by`` group. Rows with a null ``order_id`` are dropped."""
    keys = ["order_id", *by]
    return (
        df.filter(col("order_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.max(
                version_struct(name for name in df.columns if name not in keys)
            ).alias("_version")
        )
        .selectExpr(
            *(name if name in keys else f"_version.{name}" for name in df.columns)
        )
    )


def build_version_timeline(df: DataFrame) -> DataFrame:
    """Return every version that was current at some point, valid from ``known_at`` until ``replaced_at``.

    ``known_at`` must be the first cutoff, such as a report run, by which the row had arrived; null means it
    was known from the start. ``replaced_at`` is null for the current version. Rows are first deduplicated
    per order and ``known_at``, which bounds the size of each window partition.
    """
    order_window = Window.partitionBy("order_id").orderBy("known_at")
    precedence = struct(*_PRECEDENCE_COLUMNS)
    max_prior_precedence = F.max(precedence).over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_latest_versions(df, by=["known_at"])
        .withColumn("_wins", coalesce(precedence > max_prior_precedence, lit(True)))
        .filter("_wins")
        .drop("_wins")
        .withColumn("replaced_at", lead("known_at").over(order_window))
    )


def to_signed_changes(timeline: DataFrame) -> DataFrame:
    """Convert the output of ``build_version_timeline`` to a signed changelog.

    ``sign`` is 1 when a version takes effect and -1 when it is replaced. ``known_at`` becomes the change
    timestamp, so summing signs up to a given time counts the versions that were current then.
    """
    changes = array(
        struct(col("known_at"), lit(1).alias("sign")),
        struct(col("replaced_at").alias("known_at"), lit(-1).alias("sign")),
    )
    payload_columns = [
        name for name in timeline.columns if name not in ("known_at", "replaced_at")
    ]
    return timeline.select(*payload_columns, inline(changes)).filter(
        col("known_at").isNotNull()
    )
