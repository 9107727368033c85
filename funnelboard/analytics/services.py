"""Service analytics: active service base, monthly fees and product migrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    greatest,
    inline,
    lag,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from funnelboard.columns import CHANGE, TERMINATE
from funnelboard.functions.clock import (
    date_array_literal,
    to_calendar_date,
    truncate_to_month,
    format_year_month,
)
from funnelboard.functions.labels import is_non_empty
from funnelboard.functions.numbers import coalesce_zero, parse_unsigned_int
from funnelboard.operators.funnel import sum_aggs
from funnelboard.operators.grids import fill_grid
from funnelboard.settings import DEFAULT_PERIOD, DEFAULT_SPEC, DateRange, ReportSpec
from funnelboard.sources.tables import Tables

_MAX_PRICE_DIGITS = 9


def compute_active_service_base(
    orders: DataFrame, period: DateRange, spec: ReportSpec
) -> DataFrame:
    """Compute ``active``, ``gained`` and ``lost`` service counts and monthly fees per branch and date.

    A service's latest completed sale, change or termination determines its status, branch and price.
    Orders are pre-aggregated to one state per service and date, plus an opening state for all earlier history,
    so window partitions stay small regardless of how many orders a service has.
    """
    events = orders.filter(is_non_empty(col("service_id")) & col("ps_ts").isNotNull())
    events = events.filter(col("order_type").isin(spec.order_type, CHANGE, TERMINATE))
    extended_period = period.reaching_back(1)
    price = coalesce_zero(
        regexp_extract("last.price_package", r"\A[0-9]{1,9}\z", 0).try_cast("long")
    )
    state = when(
        col("last.order_type") != TERMINATE, struct("last.branch", price.alias("price"))
    )
    states = (
        events.filter(to_calendar_date("ps_ts") <= period.last)
        .groupBy(
            "service_id",
            greatest(to_calendar_date("ps_ts"), lit(extended_period.first)).alias(
                "business_date"
            ),
        )
        .agg(
            F.max(
                struct(
                    "ps_ts",
                    "last_update",
                    "order_id",
                    "order_type",
                    "branch",
                    "price_package",
                )
            ).alias("last")
        )
        .withColumn("now", state)
        .withColumn(
            "before",
            lag("now").over(Window.partitionBy("service_id").orderBy("business_date")),
        )
    )
    membership_changed = expr(
        "int(now IS NULL OR before IS NULL OR NOT now.branch <=> before.branch)"
    )

    def build_delta(state_col: str, gained: Column, lost: Column, sign: int) -> Column:
        metrics = (
            gained.alias("gained"),
            lost.alias("lost"),
            (sign * col(f"{state_col}.price")).alias("fees"),
        )
        return when(col(state_col).isNotNull(), struct(f"{state_col}.branch", *metrics))

    deltas = array_compact(
        array(
            build_delta("now", membership_changed, lit(0), 1),
            build_delta("before", lit(0), membership_changed, -1),
        )
    )
    daily_deltas = states.select("business_date", inline(deltas)).groupBy(
        "branch", "business_date"
    )
    daily_deltas = daily_deltas.agg(*sum_aggs(["gained", "lost", "fees"]))
    all_branch_deltas = daily_deltas.unionByName(
        events.select("branch").distinct(), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("branch").orderBy("business_date")
    return (
        fill_grid(
            all_branch_deltas,
            ["branch"],
            "business_date",
            date_array_literal(extended_period.days),
        )
        .withColumn(
            "active", F.sum(col("gained") - col("lost")).over(cumulative_window)
        )
        .withColumn("monthly_fees", F.sum("fees").over(cumulative_window))
        .filter(col("business_date") >= period.first)
        .select("business_date", "branch", "active", "gained", "lost", "monthly_fees")
    )


def active_service_base(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = DEFAULT_PERIOD,
    spec: ReportSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Report daily active services, gains, losses and monthly fees per branch across all regions."""
    return compute_active_service_base(Tables(spark, data_dir).orders, period, spec)


def aggregate_product_migrations(change_orders: DataFrame) -> DataFrame:
    """Aggregate ``moves``, price changes and ``net_moves`` per PS month and product pair.

    A migration is unpriced unless both prices parse as unsigned integers. ``net_moves`` subtracts the month's
    reverse migrations, using a window over the unordered product pair after aggregation.
    """
    price_delta = parse_unsigned_int(
        "price_package", _MAX_PRICE_DIGITS
    ) - parse_unsigned_int("price_package_before", _MAX_PRICE_DIGITS)
    product_exprs = (
        "product_commercial_name_before AS from_product",
        "product_commercial_name AS to_product",
    )
    conditions = {
        "upgrades": "> 0",
        "downgrades": "< 0",
        "same_price": "= 0",
        "unpriced": "IS NULL",
    }
    count_aggs = (
        expr(f"count_if(change {condition}) AS {name}")
        for name, condition in conditions.items()
    )
    migration_counts = (
        change_orders.select(
            truncate_to_month("ps_ts").alias("periode"),
            *map(expr, product_exprs),
            price_delta.alias("change"),
        )
        .groupBy("periode", "from_product", "to_product")
        .agg(
            count("*").alias("moves"),
            *count_aggs,
            coalesce_zero(F.sum("change")).alias("fee_change"),
        )
    )
    pair_total = F.sum("moves").over(
        Window.partitionBy("periode", sort_array(array("from_product", "to_product")))
    )
    net_moves = when(expr("from_product <=> to_product"), 0).otherwise(
        2 * col("moves") - pair_total
    )
    return migration_counts.withColumns(
        {"periode": format_year_month("periode"), "net_moves": net_moves}
    )


def package_migration(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report the region's monthly product migrations, with upgrades, downgrades and fee changes."""
    orders = Tables(spark, data_dir).orders.filter(
        col("region").isin(*spec.region_labels)
    )
    return aggregate_product_migrations(
        orders.filter((col("order_type") == CHANGE) & col("ps_ts").isNotNull())
    )
