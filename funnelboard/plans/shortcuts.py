"""Daily WOK scorecards built from stored counts or a single day's orders, without the full history.

They include territories that are in the hierarchy or have a milestone on that day. The result matches
``wok_scorecard`` if the orders are consistent with the hierarchy, which ``quality.audits`` checks. Otherwise,
the target of an STO with no activity that day is attributed to its WOK in the hierarchy, not to the WOKs on
its historical orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from funnelboard.columns import MILESTONES
from funnelboard.functions.clock import is_on_date, is_on_any_date
from funnelboard.operators.funnel import get_region_sales
from funnelboard.operators.scorecard import (
    BY_DATE,
    select_level,
    score,
    sto_counts,
    with_idle_stos,
)
from funnelboard.settings import DEFAULT_DAY, DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables


def build_scorecards_from_counts(
    counts: DataFrame,
    territory: DataFrame,
    targets: DataFrame,
    days: Sequence[date],
    spec: ReportSpec,
) -> DataFrame:
    """Build a WOK scorecard for each of ``days`` from daily STO counts, such as those the jobs store."""
    filled_counts = with_idle_stos(
        counts.filter(is_on_any_date("business_date", days)), territory, days, spec
    )
    return select_level(
        score(filled_counts, territory, targets, ["wok"]), "wok", BY_DATE
    )


def day_only_scorecard(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build the WOK scorecard using only orders with a milestone on ``day``, so other orders cannot affect it."""
    tables = Tables(spark, data_dir)
    active_orders = tables.orders.filter(
        greatest(*(is_on_date(f"{name}_ts", day) for name in MILESTONES))
    )
    counts = sto_counts(get_region_sales(active_orders, spec), [day])
    return build_scorecards_from_counts(
        counts, tables.territory, tables.targets, [day], spec
    ).drop("business_date")
