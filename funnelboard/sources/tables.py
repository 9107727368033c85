"""The source tables, read from one folder of Parquet data."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from funnelboard.sources.drift import find_missing_columns, read_strict_stream
from funnelboard.sources.schemas import SCHEMAS, build_schema


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing columns from its declared schema."""


@dataclass(frozen=True)
class Tables:
    """The source tables under ``folder``, each stored as a file or folder named ``<table>.parquet``.

    A table's files are listed once, on first use, so all outputs of a job are built from the same data.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared types, without filling missing columns with nulls.

        The order table may have been landed with a subset of its columns. Only those are returned, so a query that
        needs another fails during analysis. All other tables must be complete. Only a table's first file is checked
        here, which needs no Spark job. Jobs that persist results first validate all files on the executors.
        """
        df, missing_cols = self._open(name)
        if missing_cols and name != "order_detail":
            self.require_columns(name)
        return df

    def require_columns(self, *table_names: str) -> None:
        """Raise if any file of the given tables is missing a declared column."""
        for name in table_names:
            df, missing_cols = self._open(name)
            if missing_cols:
                raise MissingColumnsError(
                    f"{self.path(name)} lacks columns: {', '.join(missing_cols)}"
                )
            self._require_in_every_file(name, df)

    def require_same_columns(self, *table_names: str) -> None:
        """Raise if any file lacks a column present in its table's first file. Columns missing from all are allowed."""
        for name in table_names:
            self._require_in_every_file(name, self._open(name)[0])

    def _require_in_every_file(self, name: str, df: DataFrame) -> None:
        if len(df._jdf.inputFiles()) > 1 and df.columns:
            by_file = find_missing_columns(
                self.spark, self.path(name), df.schema
            ).groupBy("file")
            if (
                violation := by_file.agg(collect_set("column").alias("missing"))
                .orderBy("file")
                .first()
            ):
                raise MissingColumnsError(
                    f"{violation.file} lacks columns: {', '.join(sorted(violation.missing))}"
                )

    def _open(self, name: str) -> tuple[DataFrame, list[str]]:
        """Return a DataFrame of the declared columns that are present, and the names of the missing ones."""
        declared_schema = SCHEMAS[name]
        df = self.spark.read.schema(declared_schema).parquet(self.path(name))
        stored_cols = _read_column_names(df)
        missing_cols = [
            column
            for column in declared_schema.names
            if stored_cols and column not in stored_cols
        ]
        if missing_cols:
            read_schema = build_schema(
                column for column in declared_schema.names if column in stored_cols
            )
            df = self.spark.read.schema(read_schema).parquet(self.path(name))
        return df, missing_cols

    def update_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the order updates as a stream that processes each new file once.

        A micro-batch reads all pending files unless ``files_per_batch`` is set. Set it only if the files'
        modification times follow the order in which their rows were received.

        A file missing a column that the job uses fails the stream before its batch is committed, since reading the
        column as nulls would retract milestones. Once the file is fixed, the stream resumes from that batch.
        """
        self.require_columns("order_updates")
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a plain path only for a folder; a glob pattern can also match a single file.
        return read_strict_stream(
            reader, self.path("{order_updates}"), SCHEMAS["order_updates"]
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The order table: normally one row per order, with all of its milestone timestamps."""
        return self.read("order_detail")

    @cached_property
    def updates(self) -> DataFrame:
        """Order status updates, which may arrive late or contain duplicates."""
        return self.read("order_updates")

    @cached_property
    def territory(self) -> DataFrame:
        """The hierarchy of region, branch, WOK and STO."""
        return self.read("territory")

    @cached_property
    def targets(self) -> DataFrame:
        """Daily targets per STO, month and day type, stored as strings."""
        return self.read("targets")

    @cached_property
    def runs(self) -> DataFrame:
        """The start times of scheduled and on-demand report runs."""
        return self.read("report_runs")


def _read_column_names(df: DataFrame) -> set[str]:
    """Return the lower-case column names from the footer of a table's first file, or an empty set if it has no files.

    Schema inference would read the same footer, but would launch a Spark job to do so.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return set()
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(files[0])
    )
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            conf, path
        )
    ) as reader:
        column_descriptors = (
            reader.getFileMetaData().getSchema().getColumns().toString()
        )
    return set(re.findall(r"\[(\w+)[],]", column_descriptors.lower()))
