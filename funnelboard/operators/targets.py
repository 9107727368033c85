"""Parse and aggregate daily targets, and compute attainment against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from funnelboard.columns import (
    TARGET_AND_DRR_COLUMNS,
    MEASURE_COLUMNS,
    MILESTONES,
    TARGET_COLUMNS,
)
from funnelboard.functions.clock import day_type, format_year_month
from funnelboard.functions.numbers import (
    attainment,
    lenient_double,
    sum_and_round_targets,
)


def parse_targets(targets: DataFrame) -> DataFrame:
    """Parse the three target columns from strings to doubles."""
    return targets.withColumns(
        {name: lenient_double(col(name)) for name in TARGET_COLUMNS}
    )


def join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join the targets that apply to each row's ``territory_sto`` on its ``business_date``.

    An STO missing from the hierarchy gets null targets. Duplicate target rows fan out the join.
    """
    join_condition = (
        (col("territory_sto") == col("territory"))
        & (format_year_month("business_date") == col("periode"))
        & (day_type("business_date") == col("flag_days"))
    )
    return df.join(parse_targets(targets), join_condition, "left").drop(
        "territory", "periode", "flag_days"
    )


def target_sum_aggs() -> list[Column]:
    """Return aggregates that sum fractional STO targets and round to whole numbers (null if there are no targets)."""
    return [sum_and_round_targets(col(name)).alias(name) for name in TARGET_COLUMNS]


def compute_wok_targets(territory: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute rounded daily targets and source row counts per region, WOK, month and day type."""
    return (
        territory.distinct()
        .join(parse_targets(targets), col("sto") == col("territory"))
        .groupBy("regional", "wok", "periode", "flag_days")
        .agg(count("*").alias("target_rows"), *target_sum_aggs())
    )


def with_target_attainment(df: DataFrame) -> DataFrame:
    """Add ``drr_*``: each milestone's IH count as a percentage of its rounded target."""
    return df.withColumns(
        {
            f"drr_{name}": attainment(f"{name}_ih", f"target_{name}")
            for name in MILESTONES
        }
    )


def fill_null_measures(df: DataFrame) -> DataFrame:
    """Replace null counts, targets and attainments with 0."""
    return df.fillna(0, subset=list(MEASURE_COLUMNS))


def zero_invalid_targets(df: DataFrame) -> DataFrame:
    """Set a row's targets and attainments to 0 unless its IO and PS targets are both positive."""
    return df.withColumns(
        {
            name: expr(f"IF(target_io > 0 AND target_ps > 0, {name}, 0)")
            for name in TARGET_AND_DRR_COLUMNS
        }
    )
