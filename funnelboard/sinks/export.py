"""CSV exports for spreadsheet users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from funnelboard.sinks.folders import claim_ownership

# Use RFC 4180 quoting and keep leading and trailing whitespace, so memos with quotes and line breaks round-trip.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_for_export(rows: DataFrame) -> DataFrame:
    """Cast all columns to string and replace nulls with empty strings, preserving column order."""
    return rows.selectExpr(
        *(
            f"coalesce(CAST(`{name}` AS STRING), '') AS `{name}`"
            for name in rows.columns
        )
    )


def snapshot_overwrite(rows: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite the entire CSV export at ``path``. Empty input leaves only the header."""
    claim_ownership(rows.sparkSession, path)
    format_for_export(rows).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", header=header
    )


def read_snapshot(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool = True
) -> DataFrame:
    """Read a CSV export, returning the values exactly as ``format_for_export`` produced them."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.options(**_CSV_OPTIONS).schema(schema)
    return reader.csv(path, header=header, multiLine=True, lineSep="\n").fillna("")
