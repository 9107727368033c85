"""Audit orders, territories and targets for inconsistencies and measure the impact on published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from funnelboard.columns import HIERARCHY_COLUMNS, TARGET_COLUMNS
from funnelboard.functions.clock import (
    WEEKDAYS,
    WEEKEND,
    to_calendar_date,
    day_type,
    truncate_to_month,
    format_year_month,
)
from funnelboard.functions.numbers import lenient_double, coalesce_zero
from funnelboard.operators.funnel import get_region_sales
from funnelboard.operators.targets import join_targets
from funnelboard.operators.territory import join_territory
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables


def audit_hierarchy_paths(
    sales: DataFrame, territory: DataFrame, regional: str
) -> DataFrame:
    """Validate each (branch, WOK, STO) path in ``sales`` against the hierarchy and assign a ``status``."""
    in_region = bool_or(col("regional").eqNullSafe(regional)).alias("in_region")
    known_paths = territory.groupBy(
        "sto", struct("branch", "wok").alias("known_path")
    ).agg(in_region)
    path_count = count("known_path")
    status = (
        when(path_count == 0, "unknown_sto")
        .when(~bool_or(col("known_path") == struct("branch", "wok")), "other_path")
        .when(path_count > 1, "ambiguous")
        .when(~bool_or("in_region"), "other_region")
        .otherwise("ok")
    )
    return (
        sales.groupBy(*HIERARCHY_COLUMNS)
        .agg(count("*").alias("order_rows"))
        .withColumn("order_paths", count("*").over(Window.partitionBy("sto")))
        .join(known_paths, "sto", "left")
        .groupBy(*HIERARCHY_COLUMNS, "order_rows", "order_paths")
        .agg(path_count.alias("territory_paths"), status.alias("status"))
    )


def hierarchy_mismatch_audit(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Flag mismatches between orders and the territory table, which duplicate or misattribute counts and targets."""
    tables = Tables(spark, data_dir)
    return audit_hierarchy_paths(
        get_region_sales(tables.orders, spec), tables.territory, spec.regional
    )


def find_target_issues(territory: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the target keys that are ``unexpected``, ``missing``, ``repeated``, ``malformed`` or ``zero``.

    Every STO is expected to have one row per day type for every month in the target table.
    """
    # The six-digit filter bounds the number of distinct months collected to the driver.
    distinct_months = (
        targets.filter(col("periode").rlike(r"\A\d{6}\z")).select("periode").distinct()
    )
    month_array = lit([row.periode for row in distinct_months.collect()]).cast(
        "array<string>"
    )
    expected_keys = (
        territory.select("sto", lit(True).alias("expected"))
        .dropna()
        .distinct()
        .withColumn("periode", explode(month_array))
        .withColumn("flag_days", explode(lit([WEEKDAYS, WEEKEND])))
    )
    is_numeric = [
        coalesce(col(name).rlike(r"\A\d+(\.\d+)?\z"), lit(False))
        for name in TARGET_COLUMNS
    ]
    is_zero = [lenient_double(col(name)) == 0 for name in ("target_io", "target_ps")]
    actual_keys = targets.groupBy(
        col("territory").alias("sto"), "periode", "flag_days"
    ).agg(
        count("*").alias("target_rows"),
        bool_and(least(*is_numeric)).alias("well_formed"),
        bool_or(greatest(*is_zero)).alias("has_zero"),
    )
    row_count = coalesce_zero("target_rows")
    issue = (
        when(col("expected").isNull(), "unexpected")
        .when(row_count == 0, "missing")
        .when(row_count > 1, "repeated")
        .when(~col("well_formed"), "malformed")
        .when(col("has_zero"), "zero")
    )
    join_keys = ["sto", "periode", "flag_days"]
    return (
        expected_keys.join(actual_keys, join_keys, "full")
        .select(*join_keys, issue.alias("issue"), row_count.alias("target_rows"))
        .filter(col("issue").isNotNull())
    )


def target_coverage_audit(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return missing, duplicate, unexpected, malformed and zero targets, each with its affected IO order count."""
    tables = Tables(spark, data_dir)
    io_counts = (
        get_region_sales(tables.orders, spec)
        .filter(col("io_ts").isNotNull())
        .groupBy(
            "sto",
            truncate_to_month("io_ts").alias("periode"),
            day_type("io_ts").alias("flag_days"),
        )
        .agg(count("*").alias("io_rows"))
        .withColumn("periode", format_year_month("periode"))
    )
    issues = find_target_issues(tables.territory, tables.targets)
    return issues.join(io_counts, ["sto", "periode", "flag_days"], "left").fillna(
        0, subset=["io_rows"]
    )


def reconcile_io_counts(
    sales: DataFrame, territory: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count source rows, rows added by scorecard join fan-out and duplicates dropped by the extract, per IO date."""
    io_sales = sales.filter(col("io_ts").isNotNull()).withColumn(
        "business_date", to_calendar_date("io_ts")
    )
    scorecard_counts = (
        join_targets(
            join_territory(io_sales.groupBy("business_date", "sto").count(), territory),
            targets,
        )
        .groupBy("business_date")
        .agg(F.sum("count").alias("scorecard_io"))
    )
    extract_counts = (
        io_sales.groupBy("business_date", "service_id")
        .count()
        .groupBy("business_date")
        .agg(
            F.sum("count").alias("io_rows"),
            count("*").alias("extract_rows"),
            expr("sum(IF(service_id IS NULL, count - 1, 0)) AS null_service_dropped"),
            expr("sum(IF(service_id IS NULL, 0, count - 1)) AS repeat_service_dropped"),
        )
    )
    return extract_counts.join(scorecard_counts, "business_date").selectExpr(
        "business_date AS io_date",
        "io_rows",
        "scorecard_io",
        "scorecard_io - io_rows AS fanout_extra",
        "extract_rows",
        "null_service_dropped",
        "repeat_service_dropped",
    )


def extract_scorecard_reconciliation(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reconcile the scorecard's IO total with the extract's row count for each day."""
    tables = Tables(spark, data_dir)
    return reconcile_io_counts(
        get_region_sales(tables.orders, spec), tables.territory, tables.targets
    )
