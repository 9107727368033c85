"""Schema drift detection for files with missing columns, which Spark would silently read as nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Per-type sentinels that the reader returns for a column missing from a file. Each is greater than any real value.
_MISSING_SENTINELS = {
    StringType(): "'\U0010ffff(absent)'",
    LongType(): "9223372036854775783L",
    DateType(): "DATE '9999-12-13'",
    TimestampNTZType(): "TIMESTAMP_NTZ '9999-12-13 13:13:13.131313'",
}


def find_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return a (``file``, ``column``) row for each column of ``schema`` missing from a non-empty Parquet file.

    Executors scan for the sentinels that mark missing columns. A complete file's statistics rule those out, so only
    its footer is read. Spark cannot push down filters on the timestamp columns, so they are scanned separately.
    A column that is present but contains only nulls is not reported as missing.
    """
    ts_fields = [field for field in schema if field.dataType == TimestampNTZType()]
    other_fields = [field for field in schema if field not in ts_fields]
    return reduce(
        DataFrame.unionByName,
        (
            _scan_for_sentinels(spark, path, fields)
            for fields in (ts_fields, other_fields)
            if fields
        ),
    )


def read_strict_stream(
    reader: DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Return a Parquet stream that fails, reporting the file path, when it reads a column missing from a file.

    The check is part of each column expression, so column pruning still applies and no extra pass is needed.
    Filters are applied after the scan, since predicate pushdown would silently skip the rows of an incomplete file.
    """

    def validate_column(field: StructField) -> Column:
        error = raise_error(
            concat("_metadata.file_path", lit(f" lacks column {field.name}"))
        )
        return (
            when(expr(_is_missing(field)), error)
            .otherwise(col(field.name))
            .alias(field.name)
        )

    return (
        reader.schema(_with_sentinel_defaults(schema.fields))
        .parquet(path)
        .select(*map(validate_column, schema))
    )


def _with_sentinel_defaults(fields: list[StructField]) -> StructType:
    schema = StructType()
    for field in fields:
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_SENTINELS[field.dataType]},
        )
    return schema


def _is_missing(field: StructField) -> str:
    return f"`{field.name}` = {_MISSING_SENTINELS[field.dataType]}"


def _scan_for_sentinels(
    spark: SparkSession, path: str, fields: list[StructField]
) -> DataFrame:
    predicates = {field.name: _is_missing(field) for field in fields}
    names = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in predicates.items()
    )
    df = (
        spark.read.schema(_with_sentinel_defaults(fields))
        .parquet(path)
        .filter(" OR ".join(predicates.values()))
    )
    first_rows_df = df.filter("_metadata.row_index = 0")
    return first_rows_df.selectExpr(
        "_metadata.file_path AS file",
        f"explode(array_compact(array({names}))) AS column",
    )
