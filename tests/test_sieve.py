"""Tests that filtering by a large key set is exact and avoids shuffling unmatched rows."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from funnelboard.operators import skew
from funnelboard.operators.sieve import KeyFilter
from funnelboard.sinks.layered import LayeredTable
from tests.compare import collect_sorted
from tests.shuffles import count_shuffled_rows


@pytest.mark.parametrize(
    "broadcast_rows", [1, 100, 10_000], ids=["full filter", "filter", "broadcast"]
)
def test_key_filter_matches_semi_and_anti_joins(
    spark, monkeypatch, broadcast_rows: int
) -> None:
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(6000).selectExpr(
        "if(id = 0, NULL, xxhash64(id % 5000)) AS key", "id"
    )
    keys_df = spark.range(2000).selectExpr(
        "if(id = 0, NULL, xxhash64(id % 1000 * 7)) AS key"
    )
    key_filter = KeyFilter(keys_df, 2000)
    assert collect_sorted(key_filter.listed(df)) == collect_sorted(
        df.join(keys_df, "key", "left_semi")
    )
    assert collect_sorted(key_filter.unlisted(df)) == collect_sorted(
        df.join(keys_df, "key", "left_anti")
    )


def test_batch_above_broadcast_threshold_shuffles_only_matching_stored_rows(
    spark, tmp_path, monkeypatch
) -> None:
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    table = LayeredTable(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL("id bigint, value string"),
        "id",
    )
    table.upsert(spark.range(6000).selectExpr("xxhash64(id) AS id", "'first' AS value"))
    batch_df = spark.range(300).selectExpr("xxhash64(id) AS id", "'second' AS value")
    assert 300 <= count_shuffled_rows(table.find(batch_df), "value") < 330

    table.upsert(batch_df)
    assert count_shuffled_rows(table.read(), "value") < 660
    assert collect_sorted(table.read().groupBy("value").count()) == [
        ("first", 5700),
        ("second", 300),
    ]
