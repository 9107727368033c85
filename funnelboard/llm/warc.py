"""Write pages as WARC archives, and read archives in parallel from arbitrary byte ranges.

A WARC file has no sync markers, and a payload may contain anything, including another archive, so a task that
starts mid-file cannot tell which record headers are valid. Each task emits every candidate record along with the
offset where its successor would start. The valid records are exactly those reachable from offset 0, and pointer
jumping finds them in a logarithmic number of iterations.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from funnelboard.llm.udfs import distribute_package
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize
from funnelboard.sinks.folders import change_file_extension, resolve_uri

SPLIT_BYTES = 4 << 20
TASK_BYTES = 128 << 20
MIN_REVISIT_BYTES = 100
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Defined by the WARC 1.1 standard.
_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)*+)(\r\n)?"
)
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_READ_AHEAD = 1 << 16
_CANDIDATE_SCHEMA = "file string, offset long, successor long, exit long"
_RECORD_SCHEMA = """file string, offset long, record_type string, headers map<string, string>, http_headers string,
              payload binary"""

# Resolves a URI to its file system and the path within it. Called on the executors.
FileSystemResolver = Callable[[str], tuple[FileSystem, str]]


class UnreachableArchiveError(ValueError):
    """Raised when the executors cannot read byte ranges from the archives' file system."""


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain stops before the end of the file."""


def write_archives(
    pages: DataFrame,
    path: str,
    capture_time: datetime = UNKNOWN_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    rename: bool = True,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to uncompressed archives in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored
    as a response and the others as revisits that refer to it. Null html becomes an empty payload, a null URL
    becomes ``about:blank``, and line breaks in a URL are percent-encoded. A page without an id is always a
    response. Duplicate rows are kept, and other columns are ignored. Spark's own writer commits the files, so task
    retries do not produce duplicate output.

    The files are then renamed from ``*.txt`` to ``*.warc`` so that other tools can find them. Disable ``rename`` on
    object stores, where renaming copies each file.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    url = coalesce(col("url"), lit("about:blank"))
    uri = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .where("original < latest")
        .drop("latest")
    )
    records = lookup_join(
        captures, materialize(originals, "originals"), ["digest"], "left"
    ).select(_format_record(capture_time))
    records.write.text(path, compression="none", lineSep=_RECORD_END)
    if rename:
        change_file_extension(pages.sparkSession, path, ".txt", ".warc")


def locate_by_scheme(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI with PyArrow using the environment's credentials. This is the default ``FileSystemResolver``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def resolve_readable_uri(
    spark: SparkSession, directory: str, locate: FileSystemResolver = locate_by_scheme
) -> str:
    """Resolve a directory on the session's file systems to its underlying URI. It need not exist yet.

    Raises:
        UnreachableArchiveError: If ``locate`` cannot resolve a file system for the URI.
    """
    uri = resolve_uri(spark, directory)
    try:
        locate(uri)
    except (pa.ArrowException, OSError) as error:
        raise UnreachableArchiveError(
            f"cannot read byte ranges from {uri}; pass a locator for it"
        ) from error
    return uri


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
    locate: FileSystemResolver = locate_by_scheme,
) -> DataFrame:
    """Read all records from the archives at ``path``. Files named ``*.gz`` must have one gzip member per record.

    The columns are ``file``, ``offset``, ``record_type``, ``headers`` (keyed by lowercase name), ``http_headers``
    (null unless the block is an HTTP message) and ``payload``. A record may be longer than ``split_bytes``.
    Empty files and directories yield no records.

    Spark lists the files and resolves mounts, but has no byte-range reader, so files are opened through ``locate``.

    Raises:
        CorruptArchiveError: If a file is truncated or corrupt, unless ``salvage`` is set, which returns the records
            before the corruption. A file that was gzipped as a whole is treated as corrupt.
        UnreachableArchiveError: If ``locate`` cannot resolve the path.
    """
    listing = spark.read.format("binaryFile").load(path).where("length > 0")
    files = materialize(
        listing.selectExpr("_metadata.file_path AS file", "length AS size"), "archives"
    )
    total_bytes, max_file_bytes = (
        size or 0 for size in files.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    # Safe to collect: Spark has already listed these directories to plan the scan.
    directories = files.agg(collect_set(regexp_replace("file", "/[^/]*$", ""))).first()[
        0
    ]
    uris = {
        directory: resolve_readable_uri(spark, unquote(directory), locate)
        for directory in directories
    }

    def open_file(name: str) -> pa.NativeFile:
        directory, _, basename = name.rpartition("/")
        file_system, location = locate(uris[directory])
        return file_system.open_input_file(f"{location}/{unquote(basename)}")

    start = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits = files.select("file", start.alias("start")).withColumn(
        "end", col("start") + split_bytes
    )
    candidates = materialize(
        _map_ranges(
            splits, num_partitions, open_file, _find_candidates, _CANDIDATE_SCHEMA
        ),
        "record-candidates",
    )
    record_ranges = _find_record_ranges(
        candidates, max_splits=max_file_bytes // split_bytes + 1
    )
    if not salvage:
        valid_ends = record_ranges.groupBy("file").agg(F.max("end").alias("end"))
        if (
            corrupt_archive := files.join(valid_ends, "file", "left")
            .fillna(0)
            .where("end < size")
            .first()
        ):
            raise CorruptArchiveError(
                f"{corrupt_archive.file} has no whole record at byte {corrupt_archive.end}"
            )
    return _map_ranges(
        record_ranges, num_partitions, open_file, _read_records, _RECORD_SCHEMA
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_archives``. Any other id yields null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _format_record(capture_time: datetime) -> Column:
    """Serialize a capture as a WARC record, without the two trailing line breaks."""

    def format_record_id(id_col: str) -> Column:
        return concat(
            lit("<urn:page:"), concat_ws("", id_col), lit(":"), "digest", lit(">")
        )

    is_revisit = col("original") < col("page_id")
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    block = concat(format_string(http_headers, length("payload")).cast("binary"), body)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": lit(f"{capture_time.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, format_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block).cast("string"),
    }
    # A null value makes the whole header line null, so concat_ws skips it.
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), block.cast("string"))


def _find_record_ranges(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the byte ranges (``file``, ``start``, ``end``) of valid records, one per split where a record starts.

    A range can only begin at offset 0 or at another candidate's exit offset, so the graph has few nodes per split.
    Each iteration marks the targets of the reached nodes and doubles the distance covered by every pointer.
    """
    node_keys = ["file", "offset"]
    exit_offsets = candidates.select(
        "file", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    entry_nodes = candidates.join(exit_offsets, node_keys, "left_semi")
    state = materialize(
        entry_nodes.selectExpr(
            *node_keys, "exit", "exit AS target", "offset = 0 AS reached"
        ),
        "record-chain",
    )
    for _ in range((max_splits - 1).bit_length()):
        next_hops = state.selectExpr("file", "offset AS target", "target AS further")
        marked = state.where("reached").selectExpr(
            "file", "target AS offset", "true AS marked"
        )
        joined = state.join(next_hops, ["file", "target"], "left").join(
            marked, node_keys, "left"
        )
        state = joined.selectExpr(
            *node_keys,
            "exit",
            "further AS target",
            "reached OR marked IS NOT NULL AS reached",
        )
        state = materialize(state, "record-chain")
    return state.where("reached").selectExpr("file", "offset AS start", "exit AS end")


class _RangeReader:
    """Buffered reader for a file's bytes from ``start`` to ``end`` that reads past ``end`` on demand."""

    def __init__(self, name: str, source: pa.NativeFile, start: int, end: int) -> None:
        self.name = name
        self.start = start
        self.end = end
        self.size = source.size()
        self.compressed = name.endswith(".gz")
        self._source = source
        self.data = source.read_at(min(end + _READ_AHEAD, self.size) - start, start)

    def read_on(self) -> bool:
        """Read more of the file into the buffer. Return False if already at the end of the file."""
        buffer_end = self.start + len(self.data)
        if buffer_end < self.size:
            self.data += self._source.read_at(
                min(len(self.data), self.size - buffer_end), buffer_end
            )
        return buffer_end < self.size

    def inflate(self, pos: int) -> tuple[bytes, int] | None:
        """Decompress the gzip member at ``pos`` in ``data`` and return its content and end position.

        Return None if there is no valid member, or as soon as the content proves not to be a single record.
        """
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        record_end = None
        while not decompressor.eof:
            if pos == len(self.data) and not self.read_on():
                return None
            chunk = self.data[pos : pos + _READ_AHEAD]
            try:
                content += decompressor.decompress(chunk, _READ_AHEAD)
            except zlib.error:
                return None
            pos += len(chunk) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            record_end = record_end or _record_end(_HEADER.match(content))
            is_single_record = (
                len(content) <= record_end
                if record_end
                else _is_partial_header(content)
            )
            if not is_single_record:
                return None
        return bytes(content), pos

    def successor(self, pos: int) -> int | None:
        """Return the position in ``data`` just after the record at ``pos``, or None if no record can start at ``pos``."""
        if self.compressed:
            content, end = self.inflate(pos) or (b"", None)
            return end if _record_end(_HEADER.match(content)) == len(content) else None
        while (header := _HEADER.match(self.data, pos)) and not header[2]:
            if self.data.find(b"\n", header.end()) >= 0 or not self.read_on():
                return None
        end = _record_end(header)
        return end if end and self.start + end <= self.size else None


def _map_ranges(
    ranges: DataFrame,
    num_partitions: int,
    open_file: Callable[[str], pa.NativeFile],
    process_range: Callable[[_RangeReader], list[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``process_range`` to each (``file``, ``start``, ``end``) byte range and return the resulting rows."""
    distribute_package(ranges.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, end in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                with open_file(name) as source:
                    rows = process_range(_RangeReader(name, source, start, end))
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return ranges.repartition(num_partitions).mapInArrow(process_batches, schema)


def _find_candidates(split: _RangeReader) -> list[tuple]:
    """Find the candidate records in a split. ``exit`` is the offset where a chain leaves the split's candidates."""
    magic = _GZIP_MAGIC if split.compressed else _PLAIN_MAGIC
    successors, pos = {}, -1
    while 0 <= (pos := split.data.find(magic, pos + 1)) < split.end - split.start:
        if successor := split.successor(pos):
            successors[split.start + pos] = split.start + successor

    index_by_offset = {offset: index for index, offset in enumerate(successors)}
    pointers = np.array(
        [
            index_by_offset.get(successor, index)
            for index, successor in enumerate(successors.values())
        ],
        np.int64,
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    exit_offsets = np.array(list(successors.values()), np.int64)[pointers].tolist()
    return [
        (split.name, *edge, exit_offset)
        for edge, exit_offset in zip(successors.items(), exit_offsets)
    ]


def _read_records(run: _RangeReader) -> list[tuple]:
    records, pos = [], 0
    while (offset := run.start + pos) < run.end:
        if run.compressed:
            content, pos = run.inflate(pos)
            header = _HEADER.match(content)
        else:
            header = _HEADER.match(run.data, pos)
            pos = _record_end(header)
        records.append((run.name, offset, *_parse_record(header)))
    return records


def _is_partial_header(content: bytearray) -> bool:
    header = _HEADER.match(content)
    if header is None:
        return len(content) < len(b"WARC/1.0\r\n")
    return not header[2] and content.find(b"\n", header.end()) < 0


def _record_end(header: re.Match[bytes] | None) -> int | None:
    length_match = header and header[2] and _CONTENT_LENGTH.search(header[0])
    return (
        header.end() + int(length_match[1]) + len(_RECORD_END) if length_match else None
    )


def _parse_record(
    header: re.Match[bytes],
) -> tuple[str | None, list, str | None, bytes]:
    lines = _HEADER_CONTINUATION.sub(" ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    http_headers = None
    payload = header.string[header.end() : _record_end(header) - len(_RECORD_END)]
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = raw_http_headers.decode("latin-1")
    return fields.get("warc-type"), list(fields.items()), http_headers, payload
