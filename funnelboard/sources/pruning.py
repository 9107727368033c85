"""File pruning and data skipping for selective reads of wide tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, isnull, lit, struct, xxhash64


def source_file_hash(df: DataFrame) -> Column:
    """Return a hash of each row's source file path, or 0 if ``df`` is not read directly from files.

    Spark evaluates filters on this column against its file listing, so non-matching files are never opened.
    """
    try:
        return xxhash64(df.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return lit(0)


def with_pruning_filters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add data-skipping filters to an already filtered ``df``, without changing its result.

    A narrow scan finds the files that contain matching rows, so an outlier costs only one extra file. Within those
    files, Parquet skips row groups and pages using the min/max ranges of ``columns``, which Spark does not support
    for a ``timestamp_ntz`` predicate. Rows with a null in any of these columns get separate ranges.
    """

    def build_range_filter(stats: Row) -> Column:
        predicates = (
            (
                F.col(col).isNull()
                if stats[col][0] is None
                else F.col(col).between(*stats[col])
            )
            for col in columns
        )
        return reduce(operator.and_, predicates)

    hashed_df = df.withColumn("_file", source_file_hash(df))
    bounds = (struct(F.min(col), F.max(col)).alias(col) for col in columns)
    # One row per null pattern, each with no more file hashes than the files Spark already listed to plan the scan.
    all_stats = (
        hashed_df.groupBy(*map(isnull, columns))
        .agg(collect_set("_file").alias("files"), *bounds)
        .collect()
    )
    hashes_sql = ", ".join(
        f"{file_hash}L"
        for file_hash in sorted({h for stats in all_stats for h in stats.files})
    )
    in_ranges = reduce(operator.or_, map(build_range_filter, all_stats), lit(False))
    return hashed_df.filter(
        expr(f"_file IN ({hashes_sql or 'NULL'})") & in_ranges
    ).drop("_file")
