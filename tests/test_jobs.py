"""Tests for the stored output of batch jobs after reruns, failures and runs with no data."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from funnelboard import Tables
from funnelboard.jobs import duckdb_sql, history, report, upkeep
from funnelboard.operators import marking
from funnelboard.quality import duckdb_sql as quality_sql
from funnelboard.quality import validation
from funnelboard.quality.validation import split_orders
from funnelboard.settings import DEFAULT_DAY, DEFAULT_RUN, DEFAULT_SPEC
from funnelboard.sinks import layered
from funnelboard.sinks.ledger import SettingsMismatchError
from funnelboard.sinks.parquet import DatePartitionedTable
from funnelboard.sources.schemas import ORDER_COLUMNS, TRACKED_COLUMNS
from funnelboard.sources.tables import MissingColumnsError
from tests.builders import (
    append_rows,
    at,
    list_data_files,
    make_sale,
    make_example_tables,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted


@pytest.fixture
def incomplete_tables(spark, tmp_path) -> Tables:
    tables = Tables(
        spark, write_tables(tmp_path / "incomplete", **make_example_tables())
    )
    spark.range(1).toDF("order_id").write.parquet(
        tables.path("order_detail"), mode="overwrite"
    )
    return tables


def test_report_run_is_idempotent(spark, example_dir, tmp_path) -> None:
    first_run, second_run = (
        collect_sorted(
            report.scheduled_report_run(spark, example_dir, output_dir=str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert [(row[0], *row[-3:]) for row in second_run] == [
        ("branch_scorecard", 2, 4, 2),
        ("daily_order_extract", 2, None, None),
        ("performance_digest", 1, 4, 2),
        ("performance_matrix", 9, 4, 2),
        ("wok_scorecard", 4, 4, 2),
    ]


def test_no_data_run_preserves_extract_and_empty_day_writes_header_only(
    spark, example_dir, tmp_path
) -> None:
    tables = Tables(spark, example_dir)
    report.run_report(tables, DEFAULT_RUN, str(tmp_path), outputs=[report.EXTRACT])
    published_files = list_data_files(tmp_path)

    assert (
        report.run_report(
            tables, DEFAULT_RUN, str(tmp_path), DEFAULT_SPEC.for_region("VOID")
        ).status
        == "no_data"
    )
    assert list_data_files(tmp_path) == published_files

    assert (
        report.run_report(
            tables, at("05-29 12:15"), str(tmp_path), outputs=[report.EXTRACT]
        ).status
        == "published"
    )
    assert [path.read_text() for path in list_data_files(tmp_path)] == [
        ",".join(ORDER_COLUMNS) + "\n"
    ]


def test_failed_run_raises_and_writes_nothing(incomplete_tables, tmp_path) -> None:
    with pytest.raises(report.ReportError, match="lacks columns: sto_co"):
        report.run_report(incomplete_tables, DEFAULT_RUN, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_report_is_published_atomically(spark, example_dir, tmp_path) -> None:
    tables = Tables(spark, example_dir)
    report.run_report(tables, DEFAULT_RUN, str(tmp_path))
    published_files = list_data_files(tmp_path)
    for builder_name in ("daily_extract", "digests"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            report.ReportError, match="lost the cluster"
        ):
            failing_df = spark.range(1).filter(raise_error("lost the cluster").isNull())
            patch.setattr(report, builder_name, lambda *_: failing_df)
            report.run_report(tables, at("05-30 23:15"), str(tmp_path))
        assert list_data_files(tmp_path) == published_files

    report.run_report(tables, at("05-30 23:15"), str(tmp_path))
    assert list_data_files(tmp_path).isdisjoint(published_files)
    assert (
        "05-30 21:15:00 WIB\n\nIO PERFORMANCE\nEST Today : 1 IO"
        in report.render_published_message(spark, str(tmp_path))
    )


def test_run_without_data_returns_notice(spark, empty_dir, tmp_path) -> None:
    notice = report.run_report(
        Tables(spark, empty_dir), at("06-01 01:30:00.5"), str(tmp_path)
    ).notice
    assert (notice.range_start, notice.range_end) == (
        at("06-01 00:00"),
        at("05-31 23:30"),
    )
    assert notice.message.endswith(
        "\n\nNo data found for the time range: 2024-06-01 00:00:00 to 2024-05-31 23:30:00."
    )


def test_partial_order_schema_fails_only_when_required_column_is_missing(
    spark, example_dir, tmp_path
) -> None:
    data_dir = write_tables(tmp_path / "tables", **make_example_tables())
    output_dir = tmp_path / "out"
    projected_df = Tables(spark, example_dir).orders.select(*TRACKED_COLUMNS)
    projected_df.write.parquet(f"{data_dir}/order_detail.parquet", mode="overwrite")
    scorecard_table = history.record_scorecards(
        Tables(spark, data_dir), DEFAULT_RUN, str(output_dir)
    )
    assert collect_sorted(scorecard_table.read().groupBy("level").sum("ps")) == [
        ("branch", 2),
        ("wok", 2),
    ]
    files_before = list_data_files(output_dir)

    projected_df.drop("ps_ts").write.parquet(
        f"{data_dir}/order_detail.parquet", mode="overwrite"
    )
    with pytest.raises(AnalysisException, match="ps_ts"):
        history.record_scorecards(Tables(spark, data_dir), DEFAULT_RUN, str(output_dir))
    assert list_data_files(output_dir) == files_before

    projected_df.write.parquet(f"{data_dir}/order_updates.parquet", mode="overwrite")
    with pytest.raises(MissingColumnsError, match="update_id, received_ts"):
        Tables(spark, data_dir).update_stream()


def test_backfill_rejects_changed_settings_and_recomputes_on_request(
    spark, tmp_path
) -> None:
    data_dir = write_tables(tmp_path / "tables", **make_example_tables())
    output_dir = str(tmp_path / "out")

    def backfill_and_sum_io(**options: object) -> int:
        scorecard_table = history.backfill_scorecards(
            Tables(spark, data_dir), DEFAULT_DAY, DEFAULT_DAY, output_dir, **options
        )
        return scorecard_table.read().agg(F.sum("io")).first()[0]

    assert backfill_and_sum_io() == 4
    append_rows(data_dir, "order_detail", [make_sale(io_ts=at("05-31 20:00"))])
    assert (backfill_and_sum_io(), backfill_and_sum_io(recompute=True)) == (4, 5)
    with pytest.raises(SettingsMismatchError):
        backfill_and_sum_io(spec=DEFAULT_SPEC.for_region("WEST"))


def test_run_overwrites_only_its_business_date_partition(
    spark, example_dir, tmp_path
) -> None:
    tables = Tables(spark, example_dir)
    history.record_scorecards(tables, at("05-30 23:15"), str(tmp_path))
    files_before = list_data_files(tmp_path)
    for run_ts in (DEFAULT_RUN, at("06-01 08:15"), at("06-01 08:15")):
        scorecard_table = history.record_scorecards(tables, run_ts, str(tmp_path))
    assert files_before < list_data_files(tmp_path)
    assert collect_sorted(
        scorecard_table.read().groupBy("business_date", "is_closing").count()
    ) == [
        (date(2024, 5, 30), False, 6),
        (DEFAULT_DAY, True, 6),
    ]


def test_backfill_skips_completed_partitions_and_rewrites_incomplete_ones(
    spark, example_dir, tmp_path
) -> None:
    tables = Tables(spark, example_dir)
    history.backfill_scorecards(
        tables, date(2024, 5, 29), date(2024, 5, 30), str(tmp_path)
    )
    completed_files = list_data_files(tmp_path)
    (tmp_path / "wok_scorecards" / f"business_date={DEFAULT_DAY}").mkdir()
    scorecards_df = history.backfill_scorecards(
        tables, date(2024, 5, 29), date(2024, 6, 1), str(tmp_path)
    ).read()
    assert completed_files < list_data_files(tmp_path)
    assert [
        row[1]
        for row in collect_sorted(scorecards_df.groupBy("business_date").sum("io"))
    ] == [0, 1, 4, 0]


def test_archiving_one_date_preserves_other_partitions(
    spark, example_dir, tmp_path
) -> None:
    tables = Tables(spark, example_dir)
    all_rows = collect_sorted(history.archive_extracts(tables, str(tmp_path)).read())
    other_partition_files = list_data_files(
        tmp_path / "extract_archive" / "io_date=2024-05-30"
    )
    archive_df = history.archive_extracts(tables, str(tmp_path), DEFAULT_DAY).read()
    assert archive_df.columns == [*ORDER_COLUMNS, "io_date"]
    assert collect_sorted(archive_df) == all_rows
    assert other_partition_files and other_partition_files < list_data_files(tmp_path)


def test_rebuilding_daily_counts_removes_stale_rows(
    spark, example_dir, empty_dir, tmp_path
) -> None:
    assert (
        history.daily_funnel_counts(
            spark, example_dir, output_dir=str(tmp_path)
        ).count()
        == 5
    )
    assert (
        history.daily_funnel_counts(spark, empty_dir, output_dir=str(tmp_path)).count()
        == 0
    )


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
) -> None:
    tables = Tables(spark, awkward_dir)
    clean_df, quarantined_df = split_orders(tables, str(tmp_path))
    assert not clean_df.isEmpty()
    assert collect_sorted(
        clean_df.union(quarantined_df.drop("reasons"))
    ) == collect_sorted(tables.orders)


def test_validation_does_not_shuffle_orders_even_with_many_duplicates(
    spark, tmp_path, monkeypatch, capsys
) -> None:
    data_dir = write_tables(
        tmp_path / "tables", territory=make_example_tables()["territory"]
    )
    for batch_index in range(12):
        order_ids = (
            [None] * 200
            + [-1] * 200
            + [*range(400 * batch_index, 400 * batch_index + 550)]
        )
        append_rows(
            data_dir,
            "order_detail",
            [make_sale(order_id=order_id) for order_id in order_ids * 2][:1100],
        )
    monkeypatch.setattr(marking, "BROADCAST_BYTES", 24_000)
    tables = Tables(spark, data_dir)

    validated_dfs = list(validation.validate_orders(tables.orders, tables.territory))
    for df in validated_dfs:
        df.explain()
    # The only shuffle computes the distinct STOs in the territory table.
    shuffle_keys = re.findall(r"\bExchange \w+\((\w+)", capsys.readouterr().out)
    assert len(validated_dfs) > 1 and shuffle_keys == ["sto_co"] * len(validated_dfs)
    assert_matches_sql(
        validation.order_validation(spark, data_dir),
        quality_sql.ORDER_VALIDATION,
        data_dir,
    )


def test_validation_writes_both_verdict_partitions_without_sorting(
    spark, awkward_dir, tmp_path, monkeypatch
) -> None:
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(
        writer: DataFrameWriter,
        path: str,
        mode: str | None = None,
        partitionBy: str | None = None,
    ) -> None:
        if partitionBy:
            writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path, mode, partitionBy)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    original_limit = spark.conf.get(conf_key, None)
    split_orders(Tables(spark, awkward_dir), str(tmp_path))
    # Spark sorts each task's rows unless the concurrent writer limit exceeds the number of output partitions.
    assert (
        min(writer_limits) > len(list(tmp_path.glob("validated_orders/verdict=*"))) == 2
    )
    assert spark.conf.get(conf_key, None) == original_limit


def test_validation_raises_on_missing_column(incomplete_tables, tmp_path) -> None:
    with pytest.raises(MissingColumnsError):
        split_orders(incomplete_tables, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def update(update_id: int, received_at: str, **overrides: object) -> dict:
    return (
        make_sale(
            update_id=update_id,
            received_ts=at(received_at),
            last_update=at(received_at),
        )
        | overrides
    )


@pytest.fixture
def changing_dir(tmp_path) -> str:
    """Write orders and updates: order 2 has its PS cleared and its IO date changed; order 1 gets only a stale update."""
    orders = [
        make_sale(order_id=1, io_ts=at("05-20 09:00"), last_update=at("05-20 09:00")),
        make_sale(
            order_id=2,
            io_ts=at("05-28 09:00"),
            ps_ts=at("05-29 09:00"),
            last_update=at("05-29 09:00"),
        ),
        make_sale(io_ts=at("05-20 10:00")),
    ]
    updates = [
        update(1, "05-30 09:00", order_id=2, io_ts=at("05-30 08:00")),
        update(2, "05-30 10:00", order_id=1, last_update=at("05-19 09:00")),
        update(3, "05-30 11:00"),
    ]
    return write_tables(tmp_path / "tables", order_detail=orders, order_updates=updates)


def test_merge_resumes_and_picks_up_late_arriving_updates(
    spark, changing_dir, tmp_path
) -> None:
    output_dir = tmp_path / "out"
    upkeep.order_updates_merge(spark, changing_dir, str(output_dir))
    files_before = list_data_files(output_dir)
    upkeep.order_updates_merge(spark, changing_dir, str(output_dir))
    assert list_data_files(output_dir) == files_before

    late_updates = [
        update(4, "05-30 23:00", order_id=2, wok=None),
        update(5, "05-29 23:00", order_id=9),
    ]
    append_rows(
        changing_dir, "order_updates", [*late_updates, update(6, "05-31 01:00")]
    )
    orders_df = upkeep.order_updates_merge(spark, changing_dir, str(output_dir))
    assert_matches_sql(orders_df, duckdb_sql.ORDER_UPDATES_MERGE, changing_dir)
    assert collect_sorted(
        spark.read.parquet(str(output_dir / "quarantine")).select("update_id")
    ) == [(None,), (3,), (6,)]


def test_merge_reads_only_affected_buckets_and_storage_stays_bounded(
    spark, tmp_path, monkeypatch
) -> None:
    monkeypatch.setattr(layered, "BUCKET_ROWS", 167)
    monkeypatch.setattr(layered, "MAX_LAYERS", 2)
    data_dir = write_tables(
        tmp_path / "tables",
        order_detail=[make_sale(order_id=order_id) for order_id in range(1000)],
    )
    output_dir = tmp_path / "out"
    layers_dir = tmp_path / "out" / "orders" / "layers"
    middle_buckets = upkeep.merge_updates(
        Tables(spark, data_dir), str(output_dir)
    ).storage.buckets()[1:-1]
    # Corrupt every bucket except the first and last, so that any read of them fails.
    middle_layer_dirs = [
        layers_dir / f"layer={layer.folder}"
        for bucket in middle_buckets
        for layer in bucket.layers
    ]
    original_contents = {
        path: path.read_bytes()
        for layer_dir in middle_layer_dirs
        for path in list_data_files(layer_dir)
    }
    for path in original_contents:
        path.write_bytes(b"not parquet")

    file_counts = []
    for batch_index in range(4):
        updates = [
            update(
                batch_index + order_id,
                f"05-30 0{batch_index}:00",
                order_id=order_id,
                wok="moved",
            )
            for order_id in (3, 990)
        ]
        append_rows(data_dir, "order_updates", updates)
        orders = upkeep.merge_updates(Tables(spark, data_dir), str(output_dir))
        file_counts.append(
            (len(list(output_dir.rglob("*"))), len(list_data_files(layers_dir)))
        )
    # Expect ten base layers, plus a delta layer and a directory the next delta will reuse for each of the two updated buckets.
    assert (
        len(original_contents) == 8
        and file_counts[1] == file_counts[2] == file_counts[3]
        and file_counts[3][1] == 14
    )

    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted(orders.read().groupBy("wok").count()) == [
        ("moved", 2),
        ("w1", 998),
    ]
    for path in list_data_files(layers_dir):
        order_ids = pq.ParquetFile(path).read()["order_id"].to_pylist()
        assert order_ids == sorted(order_ids)


def test_later_runs_append_to_merge_log(spark, changing_dir, tmp_path) -> None:
    output_dir = str(tmp_path / "out")
    upkeep.order_merge_log(spark, changing_dir, output_dir)
    append_rows(changing_dir, "order_updates", [update(7, "06-01 09:00", order_id=5)])
    assert collect_sorted(upkeep.order_merge_log(spark, changing_dir, output_dir)) == [
        (0, 2, 0, 2),
        (1, 0, 1, 2),
        (2, 1, 0, 3),
    ]


def test_refresh_includes_batches_merged_since_last_refresh(
    spark, changing_dir, tmp_path
) -> None:
    output_dir = str(tmp_path / "out")
    upkeep.incremental_funnel_refresh(spark, changing_dir, output_dir=output_dir)
    new_updates = [
        update(7, "06-01 09:00", order_id=1),
        update(8, "06-02 09:00", order_id=5, io_ts=at("05-30 09:00")),
    ]
    append_rows(changing_dir, "order_updates", new_updates)
    upkeep.order_updates_merge(spark, changing_dir, output_dir)
    counts_df = upkeep.incremental_funnel_refresh(
        spark, changing_dir, output_dir=output_dir
    )
    assert collect_sorted(counts_df.select("business_date", "io")) == [
        (date(2024, 5, 30), 2)
    ]


def test_refresh_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, changing_dir, tmp_path
) -> None:
    output_dir = tmp_path / "out"
    original_replace_dates = DatePartitionedTable.replace_dates

    def replace_dates_then_fail(table: DatePartitionedTable, df, days) -> None:
        original_replace_dates(table, df, days)
        if date(2024, 5, 30) in days:
            raise ConnectionError("lost the cluster")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatePartitionedTable, "replace_dates", replace_dates_then_fail)
        upkeep.incremental_funnel_refresh(
            spark, changing_dir, output_dir=str(output_dir)
        )
    unaffected_files = list_data_files(
        output_dir / "funnel" / "counts" / "business_date=2024-05-20"
    )

    counts_df = upkeep.incremental_funnel_refresh(
        spark, changing_dir, output_dir=str(output_dir)
    )
    assert collect_sorted(counts_df.select("business_date", "io", "ps")) == [
        (date(2024, 5, 20), 1, 0),
        (date(2024, 5, 30), 1, 0),
    ]
    assert unaffected_files and unaffected_files < list_data_files(output_dir)
