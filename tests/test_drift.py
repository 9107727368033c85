"""Schema drift tests for tables whose newer files are missing columns."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from funnelboard.jobs.history import (
    archive_extracts,
    backfill_scorecards,
    record_scorecards,
)
from funnelboard.jobs.report import ReportError, run_report
from funnelboard.jobs.upkeep import merge_updates
from funnelboard.settings import DEFAULT_DAY, DEFAULT_RUN
from funnelboard.sources.drift import find_missing_columns
from funnelboard.sources.schemas import SCHEMAS
from funnelboard.sources.tables import MissingColumnsError, Tables
from funnelboard.streaming import duckdb_sql
from funnelboard.streaming.alerts import RepeatSales
from funnelboard.streaming.milestones import HourlyFunnel
from funnelboard.streaming.report import LiveScorecard
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_rows,
    list_data_files,
    make_sale,
    make_example_tables,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted


def add_file_without_columns(
    data_dir: Path, table: str, file_name: str, *columns: str
) -> None:
    table_path = data_dir / f"{table}.parquet"
    pq.write_table(
        pq.read_table(table_path / "part-0000.parquet").drop_columns(columns),
        table_path / file_name,
    )


def test_reports_each_missing_column_once_per_file(spark, tmp_path) -> None:
    tables = Tables(spark, write_tables(tmp_path, **make_example_tables()))
    missing_by_file = {
        "a.parquet": ["ps_ts"],
        "z.parquet": ["event_date", "io_ts", "order_id", "wok"],
    }
    for file_name, columns in missing_by_file.items():
        add_file_without_columns(tmp_path, "order_detail", file_name, *columns)
    actual = find_missing_columns(
        spark, tables.path("order_detail"), SCHEMAS["order_detail"]
    ).collect()
    expected = [
        (file_name, column)
        for file_name, columns in missing_by_file.items()
        for column in columns
    ]
    assert sorted((Path(row.file).name, row.column) for row in actual) == expected


def test_null_columns_and_empty_files_pass_schema_validation(spark, tmp_path) -> None:
    write_tables(tmp_path, **make_example_tables())
    append_rows(tmp_path, "order_detail", [{}])
    append_rows(tmp_path, "order_detail", [])
    Tables(spark, str(tmp_path)).require_columns(*SCHEMAS)


def test_parquet_statistics_skip_non_timestamp_scan_for_complete_files(
    spark, sample_dir
) -> None:
    tables = Tables(spark, sample_dir)
    missing_df = find_missing_columns(
        spark, tables.path("order_detail"), SCHEMAS["order_detail"]
    )
    assert missing_df.collect() == []
    scans = missing_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = [
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    ]
    assert rows_read == [tables.orders.count(), 0]


def test_jobs_write_no_output_when_last_file_is_missing_columns(
    spark, tmp_path
) -> None:
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    write_tables(source_dir, **make_example_tables())
    append_rows(source_dir, "order_detail", [make_sale(order_id=100)])
    last_file = Path(Tables(spark, str(source_dir)).orders.inputFiles()[-1]).name
    add_file_without_columns(source_dir, "order_detail", last_file, "ps_ts")

    tables = Tables(spark, str(source_dir))
    message = f"{last_file} lacks columns: ps_ts"
    with pytest.raises(ReportError, match=message):
        run_report(tables, DEFAULT_RUN, str(output_dir))
    for job, *args in [
        (record_scorecards, DEFAULT_RUN),
        (backfill_scorecards, DEFAULT_DAY, DEFAULT_DAY),
        (archive_extracts,),
        (merge_updates,),
    ]:
        with pytest.raises(MissingColumnsError, match=message):
            job(tables, *args, str(output_dir))
    assert not list_data_files(output_dir)


@pytest.mark.parametrize(
    ("job_class", "column", "expected"),
    [
        (LiveScorecard, "ps_ts", duckdb_sql.STREAMING_SCORECARD),
        (HourlyFunnel, "region", duckdb_sql.STREAMING_HOURLY_FUNNEL),
        (RepeatSales, "order_id", duckdb_sql.STREAMING_REPEAT_SALES),
    ],
    ids=["milestone", "filter", "key"],
)
def test_stream_fails_on_missing_column_and_resumes_after_file_is_fixed(
    spark, tmp_path, job_class, column, expected
) -> None:
    rows_by_table = generate_edge_case_tables(seed=13, orders=100)
    updates = rows_by_table.pop("order_updates")
    tables = Tables(
        spark,
        write_tables(tmp_path / "tables", order_updates=updates[:100], **rows_by_table),
    )
    job = job_class(tables, str(tmp_path / "job"))
    prevalidated_stream = tables.update_stream()
    rows_before_failure = collect_sorted(job.catch_up())

    append_rows(tables.folder, "order_updates", updates[100:])
    new_file = Path(tables.path("order_updates")) / "part-0001.parquet"
    complete_table = pq.read_table(new_file)
    pq.write_table(complete_table.drop_columns(column), new_file)
    with pytest.raises(
        StreamingQueryException, match=f"{new_file.name} lacks column {column}"
    ):
        job.start(prevalidated_stream).awaitTermination()
    assert collect_sorted(job.read()) == rows_before_failure

    pq.write_table(complete_table, new_file)
    assert_matches_sql(job.catch_up(), expected, tables.folder)


def test_strict_stream_prunes_unused_columns(spark, sample_dir, tmp_path) -> None:
    updates_df = Tables(spark, sample_dir).update_stream().select("order_id", "wok")
    query = (
        updates_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path))
    )
    query.awaitTermination()
    assert (
        "ReadSchema: struct<order_id:bigint,wok:string>"
        in query._jsq.explainInternal(False)
    )
