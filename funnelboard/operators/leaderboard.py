"""Build attainment leaderboards and their text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    format_string,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from funnelboard.functions.clock import clock_text
from funnelboard.functions.labels import podium_badge, podium_tier
from funnelboard.functions.numbers import format_attainment_label, format_percent
from funnelboard.operators.scorecard import LEVELS
from funnelboard.settings import ReportSpec

METRICS = ("io", "ps")
LEADERBOARD_KEYS = ("business_date", "level", "metric")


def build_leaderboards(scorecards: DataFrame) -> DataFrame:
    """Build four leaderboards per date, ranking all branches and all WOKs by IO and by PS attainment.

    Positions are unique: ties are broken by PS attainment, then branch, then WOK. ``attainment`` measures
    IH against target, while ``actual`` counts all products.
    """
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            col(f"target_{metric}").alias("target"),
            col(metric).alias("actual"),
            col(f"drr_{metric}").alias("attainment"),
        )
        for metric in METRICS
    )
    rank_window = Window.partitionBy(*LEADERBOARD_KEYS).orderBy(
        desc("attainment"), desc("drr_ps"), "branch", "wok"
    )
    position = col("position")
    line = format_string(
        "%s %s (%d | %d | %s)",
        podium_badge(position),
        coalesce("territory", lit("null")),
        "target",
        "actual",
        format_attainment_label(col("attainment")),
    )
    return (
        scorecards.select("*", inline(array(*metric_structs)))
        .withColumn("position", row_number().over(rank_window))
        .withColumns({"tier": podium_tier(position), "line": line})
        .select(
            *LEADERBOARD_KEYS,
            "position",
            "territory",
            "target",
            "actual",
            "attainment",
            "tier",
            "line",
        )
    )


def format_leaderboards(leaderboards: DataFrame) -> DataFrame:
    """Return one row per leaderboard, joining its ordered lines into ``board`` and summing ``target`` and ``actual``."""
    return leaderboards.groupBy(*LEADERBOARD_KEYS).agg(
        F.sum("target").alias("target"),
        F.sum("actual").alias("actual"),
        expr(r"listagg(line, '\n') WITHIN GROUP (ORDER BY position)").alias("board"),
    )


def digests(scorecards: DataFrame, calendar: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build one digest per run in ``calendar`` (see ``runs.build_run_calendar``) whose business date has scorecards.

    Headline figures are summed from the branch leaderboards, so they measure all products against target.
    """

    def pivot_board_column(column: str, metric: str, level: str = "branch") -> Column:
        return expr(
            f"max(IF(metric = '{metric}' AND level = '{level}', {column}, NULL))"
        )

    board_columns = {
        f"{metric}_{level}_board": (metric, level)
        for metric in METRICS
        for level in LEVELS
    }
    daily_summary = (
        format_leaderboards(build_leaderboards(scorecards))
        .groupBy("business_date")
        .agg(
            *(pivot_board_column("actual", metric).alias(metric) for metric in METRICS),
            *(
                pivot_board_column("target", metric).alias(f"target_{metric}")
                for metric in METRICS
            ),
            *(
                pivot_board_column("board", *board_key).alias(name)
                for name, board_key in board_columns.items()
            ),
        )
    )
    closing_heading = concat(clock_text("business_date"), lit(" (Closing)"))
    intraday_heading = concat(clock_text("as_of"), lit(f" {spec.data_zone_label}"))
    io, ps = col("io"), col("ps")
    return calendar.join(daily_summary, "business_date").select(
        "run_id",
        "business_date",
        when(col("is_closing"), closing_heading)
        .otherwise(intraday_heading)
        .alias("heading"),
        io,
        "target_io",
        format_percent(io, col("target_io")).alias("io_ach"),
        ps,
        "target_ps",
        format_percent(ps, col("target_ps")).alias("ps_ach"),
        format_percent(ps, io, digits=2).alias("io_to_ps"),
        *board_columns,
    )
