"""Scorecards: funnel counts, targets and attainment per branch and WOK.

``scorecards`` always refers to the long format returned by ``build_scorecards``: one row per ``business_date``,
``level`` and ``territory``, with ``branch``, ``wok`` and the fifteen measures. All dates and both levels
are computed in a single scan of the orders; later steps process only hierarchy-sized data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, when

from funnelboard.columns import (
    COUNT_COLUMNS,
    MEASURE_COLUMNS,
    MILESTONES,
    HIERARCHY_COLUMNS,
    TARGET_COLUMNS,
)
from funnelboard.functions.clock import date_array_literal
from funnelboard.functions.numbers import percent
from funnelboard.operators.funnel import (
    compute_calendar_counts,
    compute_funnel_counts,
    get_region_sales,
    sum_aggs,
)
from funnelboard.operators.targets import (
    fill_null_measures,
    with_target_attainment,
    zero_invalid_targets,
    join_targets,
    target_sum_aggs,
)
from funnelboard.operators.territory import (
    get_distinct_paths,
    join_territory,
    zero_fill,
)
from funnelboard.settings import ReportSpec

LEVELS = ("branch", "wok")
BY_DATE = ("business_date",)


def build_scorecards(
    orders: DataFrame,
    territory: DataFrame,
    targets: DataFrame,
    days: Sequence[date],
    spec: ReportSpec,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Build the region's scorecards for ``days``. The full order history determines which territories appear."""
    counts = sto_counts(get_region_sales(orders, spec), days)
    return score(
        with_idle_stos(counts, territory, days, spec), territory, targets, levels
    )


def sto_counts(sales: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute the nine funnel counts on each of ``days`` for every hierarchy path in the order history."""
    if len(days) == 1:
        return compute_funnel_counts(sales, HIERARCHY_COLUMNS, days[0]).withColumn(
            "business_date", lit(days[0])
        )
    return compute_calendar_counts(sales, HIERARCHY_COLUMNS, days)


def with_idle_stos(
    counts: DataFrame, territory: DataFrame, days: Sequence[date], spec: ReportSpec
) -> DataFrame:
    """Add zero-count rows on each of ``days`` for the region's STOs that are missing from ``counts``."""
    paths = get_distinct_paths(territory, spec.regional)
    return zero_fill(
        counts,
        paths.withColumn("business_date", explode(date_array_literal(days))),
        BY_DATE,
    )


def score(
    counts: DataFrame,
    territory: DataFrame,
    targets: DataFrame,
    levels: Sequence[str] = LEVELS,
    by: Sequence[str] = BY_DATE,
) -> DataFrame:
    """Build scorecards for each ``by`` group from zero-filled STO counts."""
    totals = roll_up_hierarchy(counts, territory, targets, levels, by)
    scorecards = zero_invalid_targets(
        fill_null_measures(with_target_attainment(totals))
    )
    return scorecards.selectExpr(
        *by, "level", "territory", "branch", "wok", *MEASURE_COLUMNS
    )


def roll_up_hierarchy(
    counts: DataFrame,
    territory: DataFrame,
    targets: DataFrame,
    levels: Sequence[str] = LEVELS,
    by: Sequence[str] = BY_DATE,
) -> DataFrame:
    """Roll up zero-filled STO counts and their targets to each of ``levels``.

    Counts are attributed to the branch or WOK recorded on the order. A WOK row shows the minimum branch
    name that the hierarchy assigns to any of its STOs.
    """
    is_wok = col("level") == "wok"
    # If a branch's orders list an STO under two WOKs, its target must count only once for that branch.
    level_counts = (
        counts.withColumn("level", explode(lit(list(levels))))
        .withColumn("wok", when(is_wok | col("idle"), col("wok")))
        .groupBy(*by, "level", *HIERARCHY_COLUMNS)
        .agg(*sum_aggs(COUNT_COLUMNS))
    )
    territory_name = when(is_wok, col("wok")).otherwise(col("branch"))
    branch = when(is_wok, col("territory_branch")).otherwise(col("branch"))
    return (
        join_targets(join_territory(level_counts, territory), targets)
        .groupBy(*by, "level", territory_name.alias("territory"))
        .agg(
            F.min(branch).alias("branch"), *sum_aggs(COUNT_COLUMNS), *target_sum_aggs()
        )
        .selectExpr(
            *by,
            "level",
            "territory",
            "branch",
            "IF(level = 'wok', territory, NULL) AS wok",
            *COUNT_COLUMNS,
            *TARGET_COLUMNS,
        )
    )


def select_level(
    scorecards: DataFrame, level: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select one level's scorecards in the published schema: ``by``, the territory names and the measures."""
    name_columns = LEVELS[: LEVELS.index(level) + 1]
    return scorecards.filter(col("level") == level).selectExpr(
        *by, *name_columns, *MEASURE_COLUMNS
    )


def sort_by_hierarchy(df: DataFrame) -> DataFrame:
    """Sort by branch, then by WOK if that column is present, in code point order with nulls first."""
    return df.orderBy(*(name for name in LEVELS if name in df.columns))


def compute_region_totals(scorecards: DataFrame) -> DataFrame:
    """Compute the region's counts, targets and unrounded attainments per ``business_date``.

    Totals are summed from branch scorecards, so a branch with zeroed targets contributes counts but no target.
    ``ach_io`` and ``ach_ps`` cover all products; ``ach_*_ih`` covers only IH.
    """
    totals = (
        scorecards.filter(col("level") == "branch")
        .groupBy("business_date")
        .agg(*sum_aggs(COUNT_COLUMNS + TARGET_COLUMNS))
    )
    overall_attainment = {
        f"ach_{name}": percent(name, f"target_{name}") for name in ("io", "ps")
    }
    ih_attainment = {
        f"ach_{name}_ih": percent(f"{name}_ih", f"target_{name}") for name in MILESTONES
    }
    return totals.withColumns(overall_attainment | ih_attainment)


def get_publish_status(scorecards: DataFrame) -> DataFrame:
    """Return one row indicating whether there is data to publish: ``status``, ``wok_rows``, ``branch_rows``.

    A day without activity still has zero-count rows. ``no_data`` means the region has no sales and no territories.
    """
    row_counts = scorecards.agg(
        *(count_if(col("level") == level).alias(f"{level}_rows") for level in LEVELS)
    )
    status = when(least("wok_rows", "branch_rows") > 0, "published").otherwise(
        "no_data"
    )
    return row_counts.select(status.alias("status"), "wok_rows", "branch_rows")
