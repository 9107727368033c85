"""Helpers for counting the rows that a query shuffles."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    return _count_shuffle_records_written(
        df._jdf.queryExecution().executedPlan(), column
    )


def _count_shuffle_records_written(node: JavaObject, column: str) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _count_shuffle_records_written(node.executedPlan(), column)
    if name.endswith("QueryStage"):
        return _count_shuffle_records_written(node.plan(), column)
    shuffles_column = name == "Exchange" and column in list(node.schema().fieldNames())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return records_written + sum(
        _count_shuffle_records_written(node.children().apply(index), column)
        for index in range(node.children().size())
    )
