"""Materialize and cache intermediate results in a way that tolerates executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_FILE = 100_000


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    Results are read from there lazily, so nothing is removed here; let the storage expire it.
    """
    return f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics, so it only
    broadcasts the result in a join if it is small. For narrow rows whose final stage is cheap, pass a known
    ``max_rows`` to coalesce the output and avoid writing a small file for every shuffle partition.
    """
    if max_rows is not None:
        rows = rows.coalesce(max_rows // ROWS_PER_FILE + 1)
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several outputs, and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode, which runs on one machine, falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_scratch_root()


@cache
def _create_local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='funnelboard-')}"
