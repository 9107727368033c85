"""Helpers for building small source tables from Python rows and writing them as Parquet."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from funnelboard.sources.schemas import SCHEMAS


def at(text: str | None) -> datetime | None:
    """Parse ``MM-DD HH:MM`` as a timestamp in 2024."""
    return None if text is None else datetime.fromisoformat(f"2024-{text}")


def make_sale(**overrides: object) -> dict:
    """Build an order row that is in scope for the default report, with optional column overrides."""
    defaults = {
        "region": "EAST",
        "order_type": "NEW SALES",
        "branch": "b1",
        "wok": "w1",
        "sto_co": "s1",
    }
    return defaults | {"product_commercial_name": "Fiber 50"} | overrides


def make_rows(table: str, *rows: tuple) -> list[dict]:
    """Convert tuples in the table's column order to row dictionaries."""
    return [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]


def append_rows(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are written as null."""
    table_path = Path(data_dir) / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_path.iterdir())):04}.parquet"
    # Write to a hidden file and rename it, so a stream watching the directory never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])),
        table_path / f".{file_name}",
    )
    (table_path / f".{file_name}").rename(table_path / file_name)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every source table, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def list_data_files(directory: Path) -> set[Path]:
    """Return the Spark part files under ``directory``. A rewritten file gets a new name."""
    return set(directory.rglob("part-*"))


def make_example_tables() -> dict[str, list[dict]]:
    """Build seven orders around Friday 2024-05-31, with their territories, targets and two report runs."""
    columns = "order_id service_id region branch wok sto_co order_type product_commercial_name".split()
    orders = [
        (
            1,
            "SV1",
            "EAST",
            "b1",
            "w1",
            "s1",
            "NEW SALES",
            "Fiber 50",
            "05-31 00:00",
            "05-31 09:00",
            "05-31 23:59",
        ),
        (
            2,
            "SV1",
            "EST",
            "b1",
            "w1",
            "s1",
            "NEW SALES",
            "EZnet 10",
            "05-31 10:00",
            "05-31 11:00",
            None,
        ),
        (
            3,
            None,
            "EAST",
            "b1",
            "w1",
            "s1",
            "NEW SALES",
            None,
            "05-31 12:00",
            None,
            None,
        ),
        (
            4,
            "SV4",
            "EAST",
            "b1",
            "w2",
            "s3",
            "NEW SALES",
            "Fiber 50",
            "05-30 20:00",
            "05-31 08:00",
            "05-31 15:00",
        ),
        (
            5,
            None,
            "EAST",
            "b2",
            "w3",
            "s4",
            "NEW SALES",
            "Orbit Star",
            "05-31 13:00",
            "06-01 00:00",
            None,
        ),
        (
            6,
            "SV6",
            "EAST",
            "b2",
            "w3",
            "s4",
            "CHANGE",
            "Fiber 50",
            "05-31 14:00",
            None,
            None,
        ),
        (
            7,
            "SV7",
            "WEST",
            "b9",
            "w9",
            "s9",
            "NEW SALES",
            "Fiber 50",
            "05-31 14:00",
            None,
            None,
        ),
    ]

    def make_order(row: tuple) -> dict:
        timestamps = dict(zip(("io_ts", "re_ts", "ps_ts"), map(at, row[-3:])))
        return (
            dict(zip(columns, row))
            | timestamps
            | {"last_update": max(filter(None, timestamps.values()))}
        )

    return {
        "order_detail": [make_order(row) for row in orders],
        "territory": make_rows(
            "territory",
            ("EAST", "b1", "w1", "s1"),
            ("EAST", "b1", "w1", "s2"),
            ("EAST", "b1", "w2", "s3"),
            ("EAST", "b2", "w3", "s4"),
            ("EAST", "b2", "w4", "s5"),
            ("WEST", "b9", "w9", "s9"),
        ),
        "targets": make_rows(
            "targets",
            ("s1", "202405", "weekdays", "14.25", "2", "1.25"),
            ("s1", "202405", "weekend", "99", "99", "99"),
            ("s1", "202406", "weekdays", "99", "99", "99"),
            ("s2", "202405", "weekdays", "2.25", "2", "1.25"),
            ("s3", "202405", "weekdays", "4", "0", "1"),
            ("s4", "202405", "weekdays", "5", "5", "0"),
        ),
        "report_runs": make_rows(
            "report_runs",
            (1, at("05-31 12:15"), "scheduled"),
            (2, at("06-01 08:15"), "scheduled"),
        ),
    }
