"""Rule-based cleaning of the source tables, and its impact on the scorecard.

The report uses the raw tables: labels are matched exactly, and duplicate rows are counted.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, regexp_replace, struct, trim

from funnelboard.columns import COUNT_COLUMNS, MEASURE_COLUMNS, TARGET_COLUMNS
from funnelboard.functions.labels import normalize_code
from funnelboard.functions.numbers import lenient_double
from funnelboard.operators.funnel import sum_aggs
from funnelboard.operators.scorecard import build_scorecards
from funnelboard.operators.targets import with_target_attainment
from funnelboard.operators.versions import as_versions, get_latest_versions
from funnelboard.settings import DEFAULT_DAY, DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables


def clean_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to their latest version and normalize their labels.

    Only the report's columns are returned. All rows with a null ``order_id`` are kept.
    """
    versions = as_versions(orders)
    latest = get_latest_versions(versions).unionByName(
        versions.filter(col("order_id").isNull())
    )
    return _normalize_codes(latest, ["region", "order_type", "branch", "wok", "sto_co"])


def clean_territory(territory: DataFrame) -> DataFrame:
    """Deduplicate the territory table to one hierarchy path per normalized STO code.

    The most frequent path is kept. Ties are broken by fewest nulls, then by ascending sort order.
    """
    parent_columns = ["regional", "branch", "wok"]
    null_count = sum(isnull(name).cast("int") for name in parent_columns)
    return (
        _normalize_codes(
            territory.filter(col("sto").isNotNull()), [*parent_columns, "sto"]
        )
        .groupBy(*parent_columns, "sto")
        .count()
        .groupBy("sto")
        .agg(F.min(struct(-col("count"), null_count, *parent_columns)).alias("path"))
        .select(*(f"path.{name}" for name in parent_columns), "sto")
    )


def clean_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets by normalized STO, month and day type, keeping the maximum of each target."""
    return targets.groupBy(
        normalize_code(col("territory")).alias("territory"),
        regexp_replace("periode", "[^0-9]", "").alias("periode"),
        lower(trim("flag_days")).alias("flag_days"),
    ).agg(
        *(
            F.max(lenient_double(col(name))).cast("string").alias(name)
            for name in TARGET_COLUMNS
        )
    )


def scorecard_cleaning_impact(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the WOK scorecard measures that would change if the three source tables were cleaned first.

    WOKs are matched on normalized name. If the published scorecard has several spellings of one WOK, their
    counts and targets are summed, and attainment is recomputed from those sums.
    """
    tables = Tables(spark, data_dir)

    def compute_measures(value_column: str, *sources: DataFrame) -> DataFrame:
        scorecards = _normalize_codes(
            build_scorecards(*sources, [day], spec, ["wok"]), ["wok"]
        )
        merged = with_target_attainment(
            scorecards.groupBy("wok").agg(*sum_aggs(COUNT_COLUMNS + TARGET_COLUMNS))
        )
        return merged.unpivot("wok", list(MEASURE_COLUMNS), "measure", value_column)

    published = compute_measures(
        "published", tables.orders, tables.territory, tables.targets
    )
    cleaned = compute_measures(
        "cleaned",
        clean_orders(tables.orders),
        clean_territory(tables.territory),
        clean_targets(tables.targets),
    )
    return (
        published.unionByName(cleaned, allowMissingColumns=True)
        .groupBy("wok", "measure")
        .agg(F.max("published").alias("published"), F.max("cleaned").alias("cleaned"))
        .fillna(0)
        .filter("published <> cleaned")
    )


def _normalize_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: normalize_code(col(name)) for name in columns})
