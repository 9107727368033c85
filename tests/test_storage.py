"""Test sources and sinks: database loads, CSV exports, date-partitioned tables, batch logs and scratch space."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from funnelboard import Tables
from funnelboard.operators.extract import daily_extract
from funnelboard.scratch import new_scratch_path
from funnelboard.settings import DEFAULT_SPEC
from funnelboard.sinks.export import (
    format_for_export,
    read_snapshot,
    snapshot_overwrite,
)
from funnelboard.sinks.folders import write_file
from funnelboard.sinks.ledger import MetadataStore
from funnelboard.sinks.parquet import BatchLog, DatePartitionedTable, replace_table
from funnelboard.sources.pruning import with_pruning_filters
from funnelboard.sources.schemas import TRACKED_COLUMNS
from tests.builders import append_rows, at, make_sale
from tests.compare import collect_sorted

LOADED_COLUMNS = [*TRACKED_COLUMNS, "address", "event_date"]


@pytest.mark.parametrize("header", [True, False])
def test_export_round_trip_preserves_values(
    spark, awkward_dir, tmp_path, header: bool
) -> None:
    df = Tables(spark, awkward_dir).orders.select(
        "address", "order_id", "c_engineermemo"
    )
    path = str(tmp_path / "export")
    snapshot_overwrite(df, path, header)
    assert collect_sorted(
        read_snapshot(spark, path, df.columns, header)
    ) == collect_sorted(format_for_export(df))


@pytest.mark.parametrize("write", [snapshot_overwrite, replace_table])
def test_overwrite_rejects_unmanaged_directory(spark, tmp_path, write) -> None:
    notes_path = tmp_path / "home" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(notes_path.parent))
    assert notes_path.read_text() == "keep me"


def test_replace_dates_clears_requested_partition_with_no_new_rows(
    spark, tmp_path
) -> None:
    may_1, may_2, may_3 = (date(2024, 5, day) for day in (1, 2, 3))
    schema = "business_date date, orders bigint"
    table = DatePartitionedTable(spark, str(tmp_path / "table"), schema)
    assert collect_sorted(table.read()) == []
    table.replace_dates(
        spark.createDataFrame([(may_1, 1), (may_2, 2), (may_3, 3)], schema)
    )
    table.replace_dates(spark.createDataFrame([(may_1, 10)], schema), [may_1, may_2])
    assert collect_sorted(table.read()) == [(may_1, 10), (may_3, 3)]
    assert collect_sorted(table.read([may_2, may_3])) == [(may_3, 3)]


def test_batch_log_ignores_incomplete_batch(spark, tmp_path) -> None:
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    for batch_id in (2, 10, 10, 11):
        log.write(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "log" / "batch=11" / "_SUCCESS").unlink()
    assert collect_sorted(log.read()) == [(2,), (10,)]
    assert collect_sorted(log.previous(11)) == [(10,)]


def test_pruning_preserves_rows_regardless_of_nulls_and_source(spark) -> None:
    df = spark.createDataFrame(
        [(1, 1), (5, 5), (6, 6), (7, 7), (None, 2), (None, 6), (None, None)],
        "a int, b int",
    )
    assert collect_sorted(
        with_pruning_filters(df.filter("b IN (2, 5, 7)"), ["a", "b"])
    ) == [(None, 2), (5, 5), (7, 7)]


def test_daily_extract_reads_only_files_containing_requested_date(
    spark, tmp_path
) -> None:
    for index in range(8):
        rows = [
            make_sale(
                order_id=10 * index + n,
                service_id=str(n),
                io_ts=at(f"05-2{index} 09:00"),
            )
            for n in range(3)
        ]
        out_of_order_rows = (
            [make_sale(order_id=-5, io_ts=at("05-26 10:00"))] if index == 0 else []
        )
        append_rows(tmp_path, "order_detail", rows + out_of_order_rows)
    extract_df = daily_extract(
        Tables(spark, str(tmp_path)).orders, date(2024, 5, 26), DEFAULT_SPEC
    )
    # Corrupt the other files after the initial pruning scan, so that reading any of them would fail.
    for index in (1, 2, 3, 4, 5, 7):
        (tmp_path / "order_detail.parquet" / f"part-{index:04}.parquet").write_bytes(
            b"not parquet"
        )
    assert sorted(row.order_id for row in extract_df.collect()) == [-5, 60, 61, 62]


def test_metadata_store_recovers_from_partial_write(spark, tmp_path) -> None:
    store = MetadataStore(spark, str(tmp_path))
    assert store.read() == {}
    for batch_id in range(3):
        store.update(batch=batch_id, **{f"seen_{batch_id}": True})
    # Simulate a partial write with truncated JSON.
    write_file(spark, str(tmp_path / "_ledger-0.json"), b'[3, {"bat', replace=True)
    assert store.read() == {"batch": 1, "seen_0": True, "seen_1": True}
    store.update(batch=2)
    assert store.read()["batch"] == 2


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark) -> None:
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster() -> None:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
