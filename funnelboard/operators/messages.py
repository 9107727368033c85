"""Plain-text messages sent by a run: the report or a no-data notice."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from funnelboard.functions.clock import clock_text
from funnelboard.settings import ReportSpec

# Report readers expect this wording. Each placeholder refers to a column or a setting.
TITLE = "Hourly Sales Performance"
REPORT_TEMPLATE = """\
{title}
{heading}

IO PERFORMANCE
{region} Today : {io} IO ({target_io} | {io} | {io_ach}%)

Branch RANK (Trg | Act | %Ach)
{io_branch_board}

WOK RANK (Trg | Act | %Ach)
{io_wok_board}

PS PERFORMANCE
{region} : {ps} PS ({target_ps} | {ps} | {ps_ach}%)
{region} IOtoPS : {io_to_ps}%

Branch RANK (Trg | Act | %Ach)
{ps_branch_board}

WOK RANK (Trg | Act | %Ach)
{ps_wok_board}"""
NOTICE_TEMPLATE = (
    "{title} - {end} {zone}\n\nNo data found for the time range: {start} to {end}."
)


def report_text(spec: ReportSpec) -> Column:
    """Render the report for a row of ``leaderboard.digests``, or null if the digest columns are null."""
    return _render_template(REPORT_TEMPLATE, title=TITLE, region=spec.total_label)


def notice_text(spec: ReportSpec) -> Column:
    """Render the no-data notice for a row of ``runs.with_report_times``.

    The range starts at midnight on the run date and ends at the run time in the data time zone, so shortly
    after midnight the end precedes the start.
    """
    start = clock_text("day_start")
    end = clock_text("as_of")
    return _render_template(
        NOTICE_TEMPLATE, title=TITLE, zone=spec.data_zone_label, start=start, end=end
    )


def build_notices(calendar: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build the no-data notice for each run in ``calendar``, with its time range in whole seconds."""
    return calendar.select(
        "run_id",
        lit(spec.regional).alias("region"),
        col("day_start").alias("range_start"),
        clock_text("as_of").cast("timestamp_ntz").alias("range_end"),
        notice_text(spec).alias("message"),
    )


def build_run_messages(
    digests: DataFrame, calendar: DataFrame, spec: ReportSpec
) -> DataFrame:
    """Return each run's ``status`` and ``message``: the report if it has a digest, otherwise the no-data notice."""
    status = when(isnull("heading"), "no_data").otherwise("published")
    message = coalesce(report_text(spec), notice_text(spec))
    return calendar.join(digests, "run_id", "left").select(
        "run_id", status.alias("status"), message.alias("message")
    )


def _render_template(template: str, **substitutions: Column | str) -> Column:
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if name:
            parts.append(
                lit(substitutions[name])
                if name in substitutions
                else col(name).cast("string")
            )
    return concat(*parts)
