"""Helpers for applying small Python functions to DataFrame rows as batched Arrow UDFs."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import funnelboard
from funnelboard.scratch import new_scratch_path
from funnelboard.sinks.folders import write_file

# Results are yielded to Spark after about this many input bytes, regardless of the incoming batch size.
SLICE_BYTES = 1 << 20
# The executor and its Python worker hold several off-heap copies of each batch, and neither releases that memory.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def with_udf_columns(
    df: DataFrame, func: Callable[..., tuple], schema_ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, populated from the tuple that ``func`` returns for each row."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(batch: pa.StructArray) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in batch.flatten()))),
            arrow_type,
        )

    return _apply_batch_udf(df, process_batch, schema, input_cols, SLICE_BYTES)


def with_arrow_udf_columns(
    df: DataFrame, func: Callable[..., tuple], schema_ddl: str, *input_cols: Column
) -> DataFrame:
    """Like ``with_udf_columns``, but for a vectorised ``func`` that takes and returns Arrow arrays."""
    schema = StructType.fromDDL(schema_ddl)

    def process_batch(batch: pa.StructArray) -> pa.Array:
        return pa.StructArray.from_arrays(func(*batch.flatten()), schema.names)

    return _apply_batch_udf(df, process_batch, schema, input_cols, BATCH_BYTES)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``, unless a size is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(funnelboard.__file__).parent
    # A package imported from an archive was submitted with ``--py-files`` and is already on the executors.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = new_scratch_path(spark, package_dir.name) + ".zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _apply_batch_udf(
    df: DataFrame,
    process_batch: Callable[[pa.StructArray], pa.Array],
    schema: StructType,
    input_cols: tuple,
    max_bytes: int,
) -> DataFrame:
    distribute_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(process_batch, _split_batch(batch, max_bytes))
        pa.default_memory_pool().release_unused()

    result = arrow_udf(apply, schema)(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(input_cols)))
    )
    return df.withColumns({name: result[name] for name in schema.names})


def _split_batch(batch: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        middle = len(batch) // 2
        yield from _split_batch(batch[:middle], max_bytes)
        yield from _split_batch(batch[middle:], max_bytes)
