"""Tests for LayeredTable write amplification, bucket splitting and failure recovery."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from funnelboard import Tables
from funnelboard.jobs import duckdb_sql
from funnelboard.sinks import layered
from funnelboard.sinks.layered import Bucket, LayeredTable, count_layers_to_keep
from funnelboard.sinks.ledger import MetadataStore
from funnelboard.sinks.order_table import OrderTable
from funnelboard.sources.schemas import TRACKED_COLUMNS
from tests.builders import append_rows, at, list_data_files, make_sale, write_tables
from tests.compare import assert_matches_sql, collect_sorted

SCHEMA = "id bigint, value string"
# Capture the production defaults before the tests patch in lower limits.
BUCKET_ROWS = layered.BUCKET_ROWS
MAX_LAYERS = layered.MAX_LAYERS


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch) -> None:
    monkeypatch.setattr(layered, "BUCKET_ROWS", 800)


@pytest.fixture
def table(spark, tmp_path) -> LayeredTable:
    return LayeredTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), "id"
    )


def make_batch(spark, keys, value: str) -> DataFrame:
    return spark.sql(
        f"SELECT explode(from_json('{list(keys)}', 'array<bigint>')) AS id, '{value}' AS value"
    )


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in files)


def size_of(bucket: Bucket) -> int:
    return sum(layer.rows for layer in bucket.layers)


def test_hourly_batches_after_single_order_load_keep_writes_and_storage_bounded(
    spark, tmp_path, monkeypatch
) -> None:
    monkeypatch.setattr(layered, "MAX_LAYERS", MAX_LAYERS)
    rng = random.Random(2)
    data_dir = write_tables(tmp_path / "tables")
    schema = Tables(spark, data_dir).updates.schema
    table_dir = tmp_path / "orders"
    existing_ids = []
    rows_changed = 0
    rows_written = 0
    compactions = 0
    for hour in range(49):
        new_ids = [hour * 10**9 + offset for offset in range(60 if hour else 1)]
        updated_ids = {
            *rng.sample(existing_ids[-200:], min(len(existing_ids), 30)),
            *rng.sample(existing_ids, min(len(existing_ids), 2)),
        }
        timestamps = dict.fromkeys(
            ["received_ts", "last_update"], at("05-29 00:00") + timedelta(hours=hour)
        )
        updates = [
            make_sale(
                order_id=order_id,
                update_id=order_id * 100 + hour,
                wok=str(hour),
                **timestamps,
            )
            for order_id in [*new_ids, *updated_ids]
        ]
        append_rows(data_dir, "order_updates", updates)
        existing_ids += new_ids

        orders = OrderTable(spark, str(table_dir))
        layers_before = {
            layer for bucket in orders.storage.buckets() for layer in bucket.layers
        }
        files_before = list_data_files(table_dir)
        orders.merge(
            spark.read.schema(schema).parquet(
                f"{data_dir}/order_updates.parquet/part-{hour + 1:04}.parquet"
            )
        )
        buckets, batch_rows_written = orders.storage.buckets(), count_parquet_rows(
            list_data_files(table_dir / "layers") - files_before
        )
        if layers_before <= {layer for bucket in buckets for layer in bucket.layers}:
            assert batch_rows_written == len(updates)
        else:
            compactions += 1
        assert max(map(size_of, buckets)) <= layered.BUCKET_ROWS
        assert max(len(bucket.layers) for bucket in buckets) <= MAX_LAYERS
        rows_changed = rows_changed + len(updates)
        rows_written = rows_written + batch_rows_written

    assert len(buckets) > 4 and compactions < 20 and rows_written < 3 * rows_changed
    assert (
        count_parquet_rows(list_data_files(table_dir / "layers"))
        < 2 * len(existing_ids)
        == 2 * orders.size()
    )
    assert_matches_sql(
        orders.read().select(*TRACKED_COLUMNS), duckdb_sql.ORDER_UPDATES_MERGE, data_dir
    )


@pytest.mark.parametrize("batch_rows", [1, 40])
def test_small_batches_never_rewrite_large_base_layer(
    monkeypatch, batch_rows: int
) -> None:
    monkeypatch.setattr(layered, "BUCKET_ROWS", BUCKET_ROWS)
    monkeypatch.setattr(layered, "MAX_LAYERS", MAX_LAYERS)
    layer_sizes = [BUCKET_ROWS // 2]
    rows_written = 0
    num_batches = 20_000
    for _ in range(num_batches):
        layer_sizes.append(batch_rows)
        num_retained = count_layers_to_keep(layer_sizes)
        layer_sizes[num_retained:] = [sum(layer_sizes[num_retained:])]
        rows_written += layer_sizes[-1]
        assert num_retained and len(layer_sizes) <= 2 + math.log2(num_batches)
    assert rows_written < num_batches * batch_rows * math.log2(num_batches)


def test_large_initial_batch_is_split_evenly_and_written_once(
    spark, table, tmp_path, monkeypatch
) -> None:
    monkeypatch.setattr(layered, "BUCKET_ROWS", 5000)
    dense_df = spark.range(30_000)
    sparse_df = spark.range(30_000).selectExpr("xxhash64(id)")
    keys_df = dense_df.union(sparse_df).union(
        make_batch(spark, [-(2**63), 2**63 - 1], "").select("id")
    )
    table.upsert(keys_df.selectExpr("id", "'first' AS value"))

    bucket_sizes = list(map(size_of, table.buckets()))
    assert sum(bucket_sizes) == count_parquet_rows(list_data_files(tmp_path)) == 60_002
    assert 1500 < min(bucket_sizes) and max(bucket_sizes) < 5000
    lookup_keys_df = make_batch(
        spark, [-(2**63), 7, 7, 30_000, 2**63 - 1], ""
    ).union(spark.sql("SELECT NULL, ''"))
    assert collect_sorted(table.find(lookup_keys_df)) == [
        (-(2**63), "first"),
        (7, "first"),
        (2**63 - 1, "first"),
    ]


def test_upserting_same_keys_does_not_split_bucket(spark, table) -> None:
    for version in range(5):
        table.upsert(make_batch(spark, range(300), f"version {version}"))
    assert len(table.buckets()) == 1
    assert collect_sorted(table.read().groupBy("value").count()) == [("version 4", 300)]


@pytest.mark.parametrize(
    "lost_keys", [range(5, 8), range(2000)], ids=["appending", "splitting"]
)
def test_failure_before_metadata_commit_leaves_table_unchanged(
    spark, table, lost_keys: range
) -> None:
    def fail_commit(*_: object, **__: object) -> None:
        raise ConnectionError("lost the cluster")

    table.upsert(make_batch(spark, [1, 5], "first"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MetadataStore, "update", fail_commit)
        table.upsert(make_batch(spark, lost_keys, "lost"))
    assert collect_sorted(table.read()) == [(1, "first"), (5, "first")]
    table.upsert(make_batch(spark, [1, 9], "second"))
    assert collect_sorted(table.read()) == [(1, "second"), (5, "first"), (9, "second")]


def test_read_snapshot_is_isolated_from_next_upsert(spark, table) -> None:
    table.upsert(make_batch(spark, range(500), "first"))
    snapshot_df = table.read()
    table.upsert(make_batch(spark, range(900), "second"))
    assert collect_sorted(snapshot_df.groupBy("value").count()) == [("first", 500)]


def test_read_shuffles_only_delta_layers(spark, table, capsys) -> None:
    table.upsert(make_batch(spark, range(500), "first"))
    table.upsert(make_batch(spark, [3, 4], "second"))
    table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    table.find(make_batch(spark, [3, 9], "")).explain("formatted")
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,9)" in capsys.readouterr().out


def test_empty_batch_writes_only_metadata(spark, table) -> None:
    table.upsert(make_batch(spark, [], ""), batch=0)
    assert table.ledger.read()["batch"] == 0
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.find(make_batch(spark, [1], "")))
        == []
    )


def test_read_rejects_incompatible_layout(table) -> None:
    table.ledger.update(batch=3)
    with pytest.raises(ValueError, match="another layout"):
        table.read()
