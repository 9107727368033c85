"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from funnelboard import Tables
from funnelboard.sinks.ledger import SettingsMismatchError
from funnelboard.streaming import duckdb_sql
from funnelboard.streaming.alerts import RepeatSales, StalledOrders
from funnelboard.streaming.milestones import HourlyFunnel, LateMilestones, TargetReached
from funnelboard.streaming.report import LiveExtract, LiveScorecard
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_rows,
    at,
    list_data_files,
    make_sale,
    make_example_tables,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted

EXPECTED_SQL = {
    LiveScorecard: duckdb_sql.STREAMING_SCORECARD,
    LiveExtract: duckdb_sql.STREAMING_DAILY_EXTRACT,
    HourlyFunnel: duckdb_sql.STREAMING_HOURLY_FUNNEL,
    LateMilestones: duckdb_sql.STREAMING_LATE_MILESTONES,
    TargetReached: duckdb_sql.STREAMING_TARGET_REACHED,
    StalledOrders: duckdb_sql.STREAMING_STALLED_ORDERS,
    RepeatSales: duckdb_sql.STREAMING_REPEAT_SALES,
}


def replay_in_batches(spark, tmp_path, job_class) -> None:
    """Replay four batches, each with a new job instance, injecting a failure just before the second commits."""

    class FailsBeforeCommit(job_class):
        def store(self, df, batch_id: int) -> None:
            super().store(df, batch_id)
            raise ConnectionError("lost the cluster")

    tables = generate_edge_case_tables(seed=11)
    updates = tables.pop("order_updates")
    data_dir = write_tables(tmp_path / "tables", **tables)
    job_dir = str(tmp_path / "job")
    boundaries = [
        0,
        len(updates) // 5,
        len(updates) // 2,
        len(updates) * 3 // 5,
        len(updates),
    ]

    for batch_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        append_rows(data_dir, "order_updates", updates[start:end])
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                FailsBeforeCommit(Tables(spark, data_dir), job_dir).catch_up()
        result_df = job_class(Tables(spark, data_dir), job_dir).catch_up()
        assert_matches_sql(result_df, EXPECTED_SQL[job_class], data_dir)
    assert not result_df.isEmpty()


@pytest.fixture(scope="module")
def replays(start_cases, spark, tmp_path_factory) -> dict:
    root = tmp_path_factory.mktemp("replays")
    return start_cases(
        "job_class",
        lambda job_class: replay_in_batches(
            spark, root / job_class.__name__, job_class
        ),
    )


@pytest.mark.parametrize(
    "job_class", EXPECTED_SQL, ids=lambda job_class: job_class.__name__
)
def test_result_matches_reference_sql_after_each_batch_and_restart(
    replays, job_class
) -> None:
    replays[job_class].result()


def test_backlog_can_be_processed_one_file_per_batch(spark, tmp_path) -> None:
    updates = generate_edge_case_tables(seed=12, orders=100)["order_updates"]
    data_dir = write_tables(tmp_path, order_updates=updates[:100])
    append_rows(data_dir, "order_updates", updates[100:])
    tables = Tables(spark, data_dir)
    job = LateMilestones(tables)
    query = job.start(tables.update_stream(files_per_batch=1))
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert_matches_sql(job.read(), EXPECTED_SQL[LateMilestones], data_dir)


def test_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, awkward_dir
) -> None:
    original_conf = spark.conf.getAll
    query = LateMilestones(Tables(spark, awkward_dir)).start()
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_closed_scorecard_is_not_rewritten(spark, tmp_path) -> None:
    data_dir = write_tables(tmp_path / "tables", **make_example_tables())
    job = LiveScorecard(Tables(spark, data_dir), str(tmp_path / "job"))
    order = make_sale(order_id=1, io_ts=at("05-31 09:00"))
    on_time_updates = [
        order | {"update_id": 1, "received_ts": at("05-31 09:05")},
        order
        | {
            "update_id": 2,
            "received_ts": at("06-01 06:15"),
            "re_ts": at("05-31 22:00"),
        },
    ]
    append_rows(data_dir, "order_updates", on_time_updates)
    job.catch_up()
    closed_partition_files = list_data_files(
        tmp_path / "job" / "wok_scorecards" / "business_date=2024-05-31"
    )

    append_rows(
        data_dir,
        "order_updates",
        [make_sale(order_id=1, update_id=3, received_ts=at("06-01 06:15:01"))],
    )
    counts_df = (
        job.catch_up().filter("io + re > 0").select("business_date", "wok", "io", "re")
    )
    assert collect_sorted(counts_df) == [(date(2024, 5, 31), "w1", 1, 1)]
    assert closed_partition_files and closed_partition_files < list_data_files(
        tmp_path / "job"
    )


def test_service_id_change_writes_only_affected_groups_and_promotes_next_order(
    spark, tmp_path
) -> None:
    def make_update(order_id: int, service_id: str, update_id: int) -> dict:
        timestamps = dict.fromkeys(
            ["received_ts", "last_update", "io_ts"], at("05-31 09:00")
        )
        return make_sale(
            order_id=order_id, service_id=service_id, update_id=update_id, **timestamps
        )

    unrelated_updates = [
        make_update(order_id, f"other {order_id}", order_id)
        for order_id in range(10, 60)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        order_updates=[
            make_update(1, "old", 1),
            make_update(2, "old", 2),
            *unrelated_updates,
        ],
    )
    job = LiveExtract(Tables(spark, data_dir), str(tmp_path / "job"))
    job.catch_up()
    initial_files = list_data_files(tmp_path / "job")

    append_rows(data_dir, "order_updates", [make_update(2, "new", 99)])
    extract_df = job.catch_up().select("service_id", "order_id")
    assert collect_sorted(extract_df.filter("order_id < 10")) == [
        ("new", 2),
        ("old", 1),
    ]
    written_df = spark.read.parquet(
        *map(str, list_data_files(tmp_path / "job") - initial_files)
    )
    assert collect_sorted(written_df.groupBy("service_id").count()) == [
        ("new", 2),
        ("old", 2),
    ]

    with pytest.raises(SettingsMismatchError):
        LiveExtract(job.tables, job.folder, job.spec.for_region("WEST")).start()


def test_running_stream_alerts_on_order_with_no_further_updates(
    spark, tmp_path
) -> None:
    initial_update = make_sale(
        order_id=1, update_id=1, received_ts=at("05-29 09:00"), io_ts=at("05-29 08:00")
    )
    data_dir = write_tables(tmp_path / "tables", order_updates=[initial_update])
    job = StalledOrders(Tables(spark, data_dir), str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    alert_counts = []
    try:
        for update_id, received_ts in enumerate(
            ["05-31 09:00:00", "05-31 09:00:01", "06-05 09:00:00"], start=2
        ):
            append_rows(
                data_dir,
                "order_updates",
                [{"update_id": update_id, "received_ts": at(received_ts)}],
            )
            query.processAllAvailable()
            alert_counts.append(job.read().count())
    finally:
        query.stop()
    assert alert_counts == [0, 1, 1]
