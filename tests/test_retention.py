"""Tests for erasing customer PII from ended services. All names and addresses are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from funnelboard import Tables
from funnelboard.jobs import duckdb_sql
from funnelboard.jobs.retention import (
    PII_COLUMNS,
    customer_data_retention,
    apply_retention_policy,
)
from funnelboard.operators import marking
from funnelboard.sources.schemas import ORDER_COLUMNS
from tests.builders import append_rows, at, list_data_files, make_sale, write_tables
from tests.compare import assert_matches_sql, collect_sorted

TERMINATED_FIELDS = {"order_type": "TERMINATE", "process_state": "COMPLETED"}
CANCELLED_FIELDS = {"process_state": "CANCELLED"}


def test_latest_order_determines_erasure_for_entire_service(
    spark, tmp_path, monkeypatch
) -> None:
    monkeypatch.setattr(marking, "BROADCAST_BYTES", 200)
    cases = [
        (True, "ended", "04-01 09:00", {}),
        (True, "ended", "05-04 23:59:59.999999", TERMINATED_FIELDS),
        (True, "ended", None, {}),
        (False, "on the cut-off", "05-05 00:00", TERMINATED_FIELDS),
        (False, "entered again", "04-01 09:00", CANCELLED_FIELDS),
        (False, "entered again", "04-01 09:00", {}),
        (
            False,
            "ending called off",
            "04-01 09:00",
            TERMINATED_FIELDS | CANCELLED_FIELDS,
        ),
        (False, "never dated", None, TERMINATED_FIELDS),
        (True, None, "04-01 09:00", CANCELLED_FIELDS),
        (False, None, "03-01 09:00", {}),
        (True, "", "04-01 09:00", CANCELLED_FIELDS),
        (False, "", "03-01 09:00", {}),
    ]
    data_dir = write_tables(tmp_path)
    for order_id, (_, service_id, updated_at, state_fields) in enumerate(cases):
        order = make_sale(
            order_id=order_id,
            service_id=service_id,
            last_update=at(updated_at),
            name="Ana",
            address="1 Lane",
        )
        append_rows(data_dir, "order_detail", [order | state_fields])
    result_df = customer_data_retention(spark, data_dir)
    expected = [
        (order_id, erased, None if erased else "Ana")
        for order_id, (erased, *_) in enumerate(cases)
    ]
    assert collect_sorted(result_df.select("order_id", "erased", "name")) == expected
    assert_matches_sql(result_df, duckdb_sql.CUSTOMER_DATA_RETENTION, data_dir)


def test_retention_changes_only_pii_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
) -> None:
    tables = Tables(spark, awkward_dir)
    cutoff = datetime(2024, 6, 3)
    input_files = list_data_files(Path(awkward_dir))
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    apply_retention_policy(tables, datetime(2024, 1, 1), first_dir)
    result_df = apply_retention_policy(tables, cutoff, first_dir)

    non_pii_columns = [name for name in ORDER_COLUMNS if name not in PII_COLUMNS]
    assert result_df.columns == [*ORDER_COLUMNS, "erased"]
    assert collect_sorted(result_df.select(non_pii_columns)) == collect_sorted(
        tables.orders.select(non_pii_columns)
    )
    assert collect_sorted(
        result_df.filter("erased").select(*PII_COLUMNS).distinct()
    ) == [(None,) * len(PII_COLUMNS)]
    assert collect_sorted(
        apply_retention_policy(Tables(spark, first_dir), cutoff, second_dir)
    ) == collect_sorted(result_df)
    assert list_data_files(Path(awkward_dir)) == input_files
    with pytest.raises(ValueError, match="holds the input"):
        apply_retention_policy(
            Tables(spark, first_dir), cutoff, f"file:{second_dir}/../first/"
        )
