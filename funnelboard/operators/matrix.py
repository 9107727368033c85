"""Format the performance table for display: row order, cell text and cell colours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
    substring_index,
    when,
)

from funnelboard.columns import COUNT_COLUMNS, MILESTONES, TARGET_COLUMNS
from funnelboard.functions.labels import status_band
from funnelboard.functions.numbers import format_attainment_label, format_percent_label
from funnelboard.settings import ReportSpec

# Published column names. Each milestone shows its target, EZW, IH and total counts, and attainment.
_MILESTONE_CELLS = {
    "io": ("io_ih6k", "io_ezw", "io_sales_ih", "io_total", "io_ih6k_ach"),
    "re": ("re_ih6k", "re_ezw", "re_sales_ih", "re_total", "re_ih6k_ach"),
    "ps": ("ps_ih6k", "ps_ezw", "ps_sales_ih", "ps_total", "ps_ach_ih6k"),
}
CELL_COLUMNS = (
    *(name for names in _MILESTONE_CELLS.values() for name in names),
    "ps_io_ps",
    "ps_re_ps",
)


def stack_sections(scorecards: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build each date's rows in display order: region total, branch heading, branches, WOK heading, WOKs.

    Returns ``row_no``, ``row_kind``, ``territory`` and the numeric measures. All measures are null for
    headings, and ``drr_*`` is null for the region. Each scorecard is exploded into the rows it contributes
    to, so ``scorecards`` is evaluated once and dates without scorecards produce no rows.
    """

    def build_row(
        section: int, row_kind: str, territory: Column, branch: Column
    ) -> Column:
        return struct(
            lit(section).alias("section"),
            lit(row_kind).alias("row_kind"),
            branch.alias("branch"),
            territory.alias("territory"),
        )

    territory_name = col("territory")
    branch = col("branch")
    null_branch = lit(None).cast("string")
    branch_rows = array(
        build_row(1, "region", lit(spec.total_label), null_branch),
        build_row(2, "heading", lit("BRANCH"), null_branch),
        build_row(3, "branch", territory_name, branch),
    )
    wok_rows = array(
        build_row(4, "heading", lit("WOK"), null_branch),
        build_row(5, "wok", territory_name, branch),
    )
    output_rows = when(col("level") == "branch", branch_rows).otherwise(wok_rows)

    additive_columns = COUNT_COLUMNS + TARGET_COLUMNS
    rate_columns = ("drr_io", "drr_ps")
    display_window = Window.partitionBy("business_date").orderBy(
        "section", "branch", "territory"
    )
    return (
        scorecards.select(
            "business_date", inline(output_rows), *additive_columns, *rate_columns
        )
        .groupBy("business_date", "section", "row_kind", "branch", "territory")
        .agg(
            *(
                expr(f"sum(IF(row_kind <> 'heading', {name}, NULL)) AS {name}")
                for name in additive_columns
            ),
            *(
                expr(f"max(IF(row_kind IN ('branch', 'wok'), {name}, NULL)) AS {name}")
                for name in rate_columns
            ),
        )
        .withColumn("row_no", row_number().over(display_window))
        .select(
            "business_date",
            "row_no",
            "row_kind",
            "territory",
            *additive_columns,
            *rate_columns,
        )
    )


def build_display_matrix(scorecards: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build one date's performance table: ``row_no``, ``row_kind``, ``territory`` and 17 formatted columns."""
    is_heading = col("row_kind") == "heading"
    cells = (
        when(is_heading, "").otherwise(text).alias(name)
        for name, text in _format_cells().items()
    )
    return stack_sections(scorecards, spec).select(
        "row_no", "row_kind", "territory", *cells
    )


def assign_cell_bands(matrix: DataFrame, spec: ReportSpec) -> DataFrame:
    """Unpivot to one row per cell, adding its colour ``band`` and ``row_style``.

    Both are derived from the displayed text. Percentages are banded by their formatted value, a literal 0 is
    red, and any territory name containing ``BRANCH`` or ``WOK`` is styled as a heading.
    """
    territory_name = col("territory")
    value = col("value")
    row_style = (
        when(territory_name == "NATIONAL", "national")
        .when(
            territory_name.contains("BRANCH") | territory_name.contains("WOK"),
            "heading",
        )
        .otherwise("normal")
    )
    displayed_percentage = substring_index(value, "%", 1).try_cast("double")
    band = when(value.endswith("%"), status_band(displayed_percentage, spec)).when(
        value == "0", "red"
    )
    return matrix.unpivot(
        ["row_no", "territory"], list(CELL_COLUMNS), "column_name", "value"
    ).select(
        "row_no",
        "column_name",
        "territory",
        row_style.alias("row_style"),
        "value",
        coalesce(band, lit("neutral")).alias("band"),
    )


def _format_cells() -> dict[str, Column]:
    # Regional attainment is IH against target for every milestone. Branches and WOKs use the scorecard's
    # rounded attainment for IO and PS, and all products against target for RE.
    territory_attainment = {
        "io": format_attainment_label(col("drr_io")),
        "re": format_percent_label(col("re"), col("target_re")),
        "ps": format_attainment_label(col("drr_ps")),
    }
    is_region = col("row_kind") == "region"
    cells = []
    for milestone in MILESTONES:
        target, ih = col(f"target_{milestone}"), col(f"{milestone}_ih")
        cells += [
            measure.cast("string")
            for measure in (target, col(f"{milestone}_ezw"), ih, col(milestone))
        ]
        cells.append(
            when(is_region, format_percent_label(ih, target)).otherwise(
                territory_attainment[milestone]
            )
        )
    cells += [
        format_percent_label(col("ps"), col(prior_milestone))
        for prior_milestone in ("io", "re")
    ]
    return dict(zip(CELL_COLUMNS, cells, strict=True))
