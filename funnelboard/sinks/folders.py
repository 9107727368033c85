"""File and directory helpers for any Hadoop file system configured in Spark. None of them deletes anything."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_MAX_CONCURRENT_RENAMES = 16


def claim_ownership(spark: SparkSession, path: str) -> None:
    """Ensure that this library owns ``path`` before anything in it is overwritten.

    The first call creates a marker file next to the directory.

    Raises:
        FileExistsError: If the path exists without a marker, for example because the output path was mistyped.
    """
    hadoop_path = _hadoop_path(spark, path)
    fs = _get_file_system(spark, hadoop_path)
    marker = _hadoop_path(
        spark, hadoop_path.getParent(), f"_{hadoop_path.getName()}.funnelboard"
    )
    if fs.exists(marker):
        return
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"{path} was not written by this library and will not be replaced"
        )
    fs.createNewFile(marker)


def is_same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    left, right = (_hadoop_path(spark, path) for path in (first, second))
    return (
        _get_file_system(spark, left)
        .makeQualified(left)
        .equals(_get_file_system(spark, right).makeQualified(right))
    )


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a URI using the session's default file system and mount table. It need not exist yet."""
    hadoop_path = _hadoop_path(spark, path)
    missing_segments = []
    fs = _get_file_system(spark, hadoop_path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not fs.exists(hadoop_path):
        missing_segments.insert(0, quote(hadoop_path.getName()))
        hadoop_path = hadoop_path.getParent()
    return "/".join(
        [
            fs.resolvePath(hadoop_path).toUri().toASCIIString().rstrip("/"),
            *missing_segments,
        ]
    )


def write_file(
    spark: SparkSession, path: str, content: bytes, replace: bool = False
) -> None:
    """Write a small file. Fails if the file already exists, unless ``replace`` is true."""
    hadoop_path = _hadoop_path(spark, path)
    with closing(
        _get_file_system(spark, hadoop_path).create(hadoop_path, replace)
    ) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    hadoop_path = _hadoop_path(spark, path)
    fs = _get_file_system(spark, hadoop_path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def change_file_extension(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Rename newly written part files in ``directory`` to an extension that Spark's writer does not support.

    Raises:
        OSError: If a rename fails or the target file already exists.
    """
    hadoop_path = _hadoop_path(spark, directory)
    fs = _get_file_system(spark, hadoop_path)

    def rename(name: str) -> None:
        source, target = (
            _hadoop_path(spark, hadoop_path, child)
            for child in (name, name.removesuffix(old_ext) + new_ext)
        )
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"cannot rename {source.toString()} to {target.getName()}")

    file_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename,
                [
                    name
                    for name in file_names
                    if name.startswith("part-") and name.endswith(old_ext)
                ],
            )
        )


class PartitionedFolder:
    """A directory with Hive-style ``<column>=<value>`` partitions."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str) -> None:
        self.path = path
        self._column = partition_column
        self._hadoop_path = partial(_hadoop_path, spark)
        self._files = _get_file_system(spark, self._hadoop_path(path))

    def of(self, value: object) -> str:
        """Return the partition path for ``value``."""
        return f"{self.path}/{self._column}={value}"

    def values(self) -> list[str]:
        """Return the sorted values of all existing partitions."""
        return self._matching("")

    def finished(self) -> list[str]:
        """Return the sorted values of the partitions marked complete by a ``_SUCCESS`` file."""
        return self._matching(f"/{_SUCCESS_MARKER}")

    def mark_finished(self, value: object) -> None:
        """Create a partition's ``_SUCCESS`` marker, since the cluster's output committer may not write one."""
        self._files.createNewFile(
            self._hadoop_path(f"{self.of(value)}/{_SUCCESS_MARKER}")
        )

    def _matching(self, suffix: str) -> list[str]:
        statuses = (
            self._files.globStatus(self._hadoop_path(self.of("*") + suffix)) or []
        )
        return sorted(
            status.getPath().toString().removesuffix(suffix).rpartition("=")[2]
            for status in statuses
        )


def _hadoop_path(spark: SparkSession, *parts: object) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(*parts)


def _get_file_system(spark: SparkSession, hadoop_path: JavaObject) -> JavaObject:
    return hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
