"""Tests for the shuffle volume of OrderTable merges and downstream jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from funnelboard import Tables
from funnelboard.jobs import duckdb_sql, upkeep
from funnelboard.operators import skew
from funnelboard.operators.versions import as_versions
from funnelboard.sinks import layered, order_table
from funnelboard.sinks.layered import LayeredTable
from funnelboard.sinks.order_table import OrderTable
from tests.builders import append_rows, at, list_data_files, make_sale, write_tables
from tests.compare import assert_matches_sql, collect_sorted
from tests.shuffles import count_shuffled_rows


@pytest.fixture
def busy_dir(tmp_path, monkeypatch) -> str:
    """Write 2,000 orders and a daily batch that updates every tenth order, exceeding the broadcast threshold."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    orders = [
        make_sale(order_id=order_id, io_ts=at("05-20 09:00"))
        for order_id in range(2000)
    ]
    timestamps = dict.fromkeys(
        ["received_ts", "last_update", "io_ts"], at("05-30 09:00")
    )
    updates = [
        make_sale(order_id=order_id, update_id=order_id, **timestamps)
        for order_id in range(0, 2000, 10)
    ]
    return write_tables(tmp_path / "tables", order_detail=orders, order_updates=updates)


def spy_on_shuffles(monkeypatch, module: object, writer_name: str) -> list[int]:
    """Patch a module's write function and return a list that records, per call, the number of shuffled rows with ``order_id``."""
    original_write = getattr(module, writer_name)
    shuffled_row_counts = []

    def write_spy(df: DataFrame, *args: str) -> DataFrame | None:
        shuffled_row_counts.append(count_shuffled_rows(df, "order_id"))
        return original_write(df, *args)

    monkeypatch.setattr(module, writer_name, write_spy)
    return shuffled_row_counts


def test_logged_merge_upserts_latest_versions_without_deduplicating_again(
    spark, busy_dir, monkeypatch
) -> None:
    original_upsert = LayeredTable.upsert
    shuffled_row_counts = []

    def upsert_spy(table: LayeredTable, df: DataFrame, **metadata: object) -> None:
        shuffled_row_counts.append(count_shuffled_rows(df, "order_id"))
        original_upsert(table, df, **metadata)

    monkeypatch.setattr(LayeredTable, "upsert", upsert_spy)
    assert_matches_sql(
        upkeep.order_merge_log(spark, busy_dir), duckdb_sql.ORDER_MERGE_LOG, busy_dir
    )
    assert shuffled_row_counts == [0, 0]


def test_refresh_shuffles_only_stored_orders_with_updates(
    spark, busy_dir, monkeypatch
) -> None:
    original_find = LayeredTable.find
    shuffled_row_counts = []

    def find_spy(table: LayeredTable, keys_df: DataFrame) -> DataFrame:
        shuffled_row_counts.append(
            count_shuffled_rows(matched_df := original_find(table, keys_df), "io_ts")
        )
        return matched_df

    monkeypatch.setattr(LayeredTable, "find", find_spy)
    counts_df = upkeep.incremental_funnel_refresh(spark, busy_dir)
    assert_matches_sql(counts_df, duckdb_sql.INCREMENTAL_FUNNEL_REFRESH, busy_dir)
    assert 200 <= sum(shuffled_row_counts) < 220


def test_initial_batch_is_written_once_and_reused_as_change_feed(
    spark, busy_dir, tmp_path
) -> None:
    append_rows(
        busy_dir,
        "order_detail",
        [
            make_sale(),
            *[make_sale(order_id=7, wok="w2")] * 2,
            make_sale(order_id=8, wok=None),
        ],
    )
    orders = OrderTable(spark, str(tmp_path / "orders"))
    orders.merge(as_versions(Tables(spark, busy_dir).orders))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path / "orders")
        )
        == orders.size()
        == 2000
    )
    assert collect_sorted(orders.last_changes().groupBy("wok", "sign").count()) == [
        ("w1", 1, 1999),
        ("w2", 1, 1),
    ]

    orders.merge(Tables(spark, busy_dir).updates)
    assert collect_sorted(orders.last_changes().groupBy("sign").count()) == [
        (-1, 200),
        (1, 200),
    ]


def test_merge_shuffles_each_stored_and_incoming_version_once(
    spark, busy_dir, monkeypatch
) -> None:
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 200)
    shuffled_row_counts = spy_on_shuffles(monkeypatch, order_table, "replace_table")
    assert_matches_sql(
        upkeep.order_updates_merge(spark, busy_dir),
        duckdb_sql.ORDER_UPDATES_MERGE,
        busy_dir,
    )
    assert shuffled_row_counts == [400]


def test_bucket_split_uses_one_shuffle_with_bounded_task_size(
    spark, busy_dir, tmp_path, monkeypatch
) -> None:
    monkeypatch.setattr(layered, "BUCKET_ROWS", 2100)
    monkeypatch.setattr(layered, "TASK_ROWS", 300, raising=False)
    shuffled_row_counts = spy_on_shuffles(monkeypatch, layered, "replace_partitions")
    orders_df = upkeep.order_updates_merge(spark, busy_dir, str(tmp_path / "out"))
    assert_matches_sql(orders_df, duckdb_sql.ORDER_UPDATES_MERGE, busy_dir)
    assert shuffled_row_counts == [2000, 2200]
    for path in list_data_files(tmp_path / "out" / "orders" / "layers"):
        order_ids = pq.ParquetFile(path).read()["order_id"].to_pylist()
        assert order_ids == sorted(order_ids) and len(order_ids) < 360


def test_large_daily_batch_is_split_into_files_for_parallel_merge(
    spark, busy_dir, monkeypatch
) -> None:
    monkeypatch.setattr(upkeep, "ROWS_PER_FILE", 50, raising=False)
    original_merge = OrderTable.merge
    input_file_counts = []

    def merge_spy(orders: OrderTable, updates_df: DataFrame) -> None:
        input_file_counts.append(len(updates_df.inputFiles()))
        original_merge(orders, updates_df)

    monkeypatch.setattr(OrderTable, "merge", merge_spy)
    assert_matches_sql(
        upkeep.order_merge_log(spark, busy_dir), duckdb_sql.ORDER_MERGE_LOG, busy_dir
    )
    assert input_file_counts[1:] == [4]
