"""Column profiling for wide, undocumented tables."""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
)

from funnelboard.operators.skew import task_group
from funnelboard.sources.tables import Tables

# A HyperLogLog sketch with 2 ** 13 registers uses at most 8 kB and has a standard error of 1.2%.
_SKETCH_BITS = 13
# Hundreds of aggregates in one operator run several times slower than the same work in batches.
_COLUMNS_PER_SCAN = 20


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact row, null and blank counts, maximum string length and approximate distinct count.

    Each column is scanned once, and only its partial aggregates are shuffled.
    """
    partial_stats = (
        _summarize_partitions(df, dtypes)
        for dtypes in batched(df.dtypes, _COLUMNS_PER_SCAN)
    )
    column_stats = (
        reduce(DataFrame.unionByName, partial_stats)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("filled").alias("filled"),
            F.sum("blanks").alias("blanks"),
            F.max("longest").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )
    # Left join from the schema so that every column appears even if the table is empty.
    values_sql = ", ".join(
        f"('{name}', {dtype == 'string'})" for name, dtype in df.dtypes
    )
    return (
        df.sparkSession.sql(f"VALUES {values_sql} AS columns(column_name, is_text)")
        .join(column_stats, "column_name", "left")
        .fillna(0, subset=["rows", "filled", "blanks", "estimate"])
        .selectExpr(
            "column_name",
            "rows AS row_count",
            "rows - filled AS null_count",
            "IF(is_text, blanks, NULL) AS blank_count",
            "max_length",
            "least(estimate, filled) AS distinct_values",
        )
    )


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, lengths and approximate distinct counts for all 133 columns of the order table."""
    return profile_columns(Tables(spark, data_dir).orders)


def _summarize_partitions(
    df: DataFrame, dtypes: tuple[tuple[str, str], ...]
) -> DataFrame:
    def build_summary_sql(name: str, dtype: str) -> str:
        string_expr = f"`{name}`" if dtype == "string" else "string(NULL)"
        # Hash first so that the sketch accepts any data type and counts empty strings, which it would otherwise skip.
        return f"""struct(
            '{name}' AS column_name,
            count(`{name}`) AS filled,
            sum(IF(ltrim({string_expr}) = '', 1, 0)) AS blanks,
            max(length({string_expr})) AS longest,
            hll_sketch_agg(IF(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {_SKETCH_BITS}) AS sketch
        )"""

    summaries = expr(
        f"array({', '.join(build_summary_sql(*column) for column in dtypes)})"
    )
    partial_stats = df.groupBy(task_group()).agg(
        count("*").alias("rows"), summaries.alias("summaries")
    )
    return partial_stats.select("rows", inline("summaries"))
