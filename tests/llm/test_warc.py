"""Test writing and reading WARC archives with arbitrary payloads."""

from __future__ import annotations

import gzip
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import FileSystem

from funnelboard.llm import duckdb_sql, queries, warc
from funnelboard.llm.warc import CorruptArchiveError, read_archives, write_archives
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    random_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, extra_headers: bytes = b"") -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%scontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (extra_headers, len(block), block)
    )


# Crafted to mislead the parser: nested archives, a fake record that ends where the real one does, and bare magic bytes.
ADVERSARIAL_PAYLOADS = [
    b"plain",
    b"".join(make_warc_record(b"inner %d" % index) for index in range(40)),
    make_warc_record(b"rejoins the real chain")[:-4],
    b"WARC/1.0\r\n" * 50,
    b"",
    b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n",
    gzip.compress(make_warc_record(b"inner member")),
    bytes(range(256)) * 8,
]


def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, sample_dir
) -> None:
    htmls = [
        *EDGE_CASE_TEXTS,
        *["a" * 99, "é" * 50, random_text(2, 40), ADVERSARIAL_PAYLOADS[1].decode()] * 3,
    ]
    urls = [
        None,
        "http://example.com/\r\nWARC-Type: revisit\r\n\r\n",
        *["http://example.com/"] * (len(htmls) - 2),
    ]
    edge_cases = pa.table(
        {"page_id": range(-1, -1 - len(htmls), -1), "url": urls, "html": htmls}
    )
    pages = pa.concat_tables(
        [
            edge_cases,
            pq.read_table(f"{sample_dir}/pages.parquet").cast(edge_cases.schema),
        ]
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        duckdb_sql.ARCHIVED_PAGES,
        pages=pages,
    )


def test_reads_only_records_reachable_from_file_start(spark, tmp_path) -> None:
    uncompressed = [make_warc_record(block) for block in ADVERSARIAL_PAYLOADS] + [
        make_warc_record(b"last", b"Long: %s\r\n folded\r\n" % (b"h" * 70_000))
    ]
    gzip_members = [gzip.compress(record, compresslevel=0) for record in uncompressed]
    (tmp_path / "a b.warc").write_bytes(b"".join(uncompressed))
    (tmp_path / "c.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "empty.warc").write_bytes(b"")

    actual = sorted(read_archives(spark, str(tmp_path), split_bytes=700).collect())
    assert [bytes(row.payload) for row in actual] == [
        *ADVERSARIAL_PAYLOADS,
        b"last",
    ] * 2
    offsets = [
        offset
        for records in (uncompressed, gzip_members)
        for offset in accumulate(map(len, records[:-1]), initial=0)
    ]
    assert [row.offset for row in actual] == offsets
    assert actual[-1].headers["long"].endswith("h folded")


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path) -> None:
    # The second record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(ADVERSARIAL_PAYLOADS[1])[:-100]
    )
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(make_warc_record(b'whole'))}"
    ):
        read_archives(spark, str(tmp_path))
    assert [
        bytes(row.payload)
        for row in read_archives(spark, str(tmp_path), salvage=True).collect()
    ] == [b"whole"]


def test_rejects_whole_file_gzip_without_fully_decompressing(spark, tmp_path) -> None:
    gzipped_archive = gzip.compress(make_warc_record(b"the same page " * 100) * 50_000)
    (tmp_path / "whole.warc.gz").write_bytes(gzipped_archive)
    with pytest.raises(CorruptArchiveError, match="byte 0"):
        read_archives(spark, str(tmp_path))

    for content in (gzipped_archive, gzip.compress(bytes(70_000_000))):
        tracemalloc.start()
        assert (
            warc._RangeReader(
                "whole.warc.gz", pa.BufferReader(content), 0, 1000
            ).successor(0)
            is None
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < 1_000_000


def test_round_trip_through_viewfs_mount_table(spark, tmp_path, sample_dir) -> None:
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.corpus.link./crawls", tmp_path.as_uri())
    actual = queries.archived_pages(
        session, sample_dir, "viewfs://corpus/crawls/première crawl"
    )
    assert_matches_sql(
        actual,
        duckdb_sql.ARCHIVED_PAGES,
        pages=pq.read_table(f"{sample_dir}/pages.parquet"),
    )
    assert (tmp_path / "première crawl").is_dir()


def test_unreachable_file_system_raises_before_reading(spark, tmp_path) -> None:
    (tmp_path / "one.warc").write_bytes(make_warc_record(b"whole"))
    with pytest.raises(warc.UnreachableArchiveError):
        read_archives(
            spark,
            str(tmp_path),
            locate=lambda uri: FileSystem.from_uri(f"unknown{uri}"),
        )


def test_duplicate_rows_null_ids_and_extra_columns(spark, tmp_path) -> None:
    html = random_text(3, 50)
    pages = spark.createDataFrame(
        [(1, "u", html), (1, "u", html), (2, "v", html), (None, None, html)],
        PAGE_SCHEMA,
    )
    write_archives(
        with_conflicting_columns(pages, "digest payload original uri"),
        str(tmp_path / "out"),
    )
    actual = read_archives(spark, str(tmp_path / "out")).collect()
    assert sorted(
        (row.headers["warc-target-uri"], row.record_type, bytes(row.payload).decode())
        for row in actual
    ) == [
        ("about:blank", "response", html),
        ("u", "response", html),
        ("u", "response", html),
        ("v", "revisit", ""),
    ]


@pytest.mark.parametrize(("rename", "suffix"), [(True, ".warc"), (False, ".txt")])
def test_archives_get_warc_suffix_unless_rename_is_disabled(
    spark, tmp_path, rename, suffix
) -> None:
    pages = spark.range(0, 30, 1, 3).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    write_archives(pages, str(tmp_path / "out"), rename=rename)
    assert [file.suffix for file in (tmp_path / "out").glob("part-*")] == [suffix] * 3
    assert sorted(
        int(row.payload)
        for row in read_archives(spark, str(tmp_path / "out")).collect()
    ) == list(range(30))


def test_empty_input_produces_no_records(spark, tmp_path) -> None:
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
