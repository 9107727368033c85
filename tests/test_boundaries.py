"""Boundary tests for analytics and audit queries, using small inputs and hand-computed expected results."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest

from funnelboard.analytics import arrivals, conversion, customers, fieldwork, services
from funnelboard.models.targets import proposed_sto_targets
from funnelboard.operators import nearest, skew
from funnelboard.quality import duckdb_sql, feed, gaps, validation
from funnelboard.settings import DateRange
from tests.builders import at, make_rows, make_sale, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted

TERRITORY_ROWS = make_rows(
    "territory", *(("EAST", "b1", "w1", sto) for sto in ("s1", "s2"))
)


def may_date(day: int) -> date:
    return date(2024, 5, day)


def make_update(
    order_id: int, updated_at: str, received_at: str, **overrides: object
) -> dict:
    update_id = int(at(received_at).timestamp()) * 1000 + order_id
    return (
        make_sale(
            order_id=order_id,
            update_id=update_id,
            last_update=at(updated_at),
            received_ts=at(received_at),
        )
        | overrides
    )


@pytest.mark.parametrize(
    ("samples", "first_hour"), [("sample_dir", 20), ("large_dir", 19)]
)
def test_feed_delay_audit_flags_only_known_outage_hours(
    spark, request, samples: str, first_hour: int
) -> None:
    flagged_df = feed.feed_delay_audit(spark, request.getfixturevalue(samples)).filter(
        "outage"
    )
    evening_hours = [at(f"05-31 {hour}:00") for hour in range(first_hour, 24)]
    assert [row[0] for row in collect_sorted(flagged_df)] == [
        *evening_hours,
        at("06-01 00:00"),
    ]


def test_late_update_in_low_volume_hour_is_not_an_outage(spark, tmp_path) -> None:
    updates = [
        make_update(0, "05-28 10:00", "05-29 09:30"),
        *(
            make_update(order_id, "05-29 09:00", "05-29 10:00")
            for order_id in range(1, 41)
        ),
        make_update(41, "05-29 10:00", "05-29 11:00:01"),
        *(
            make_update(order_id, "05-29 11:00", "05-29 15:00")
            for order_id in range(42, 52)
        ),
    ]
    audit_df = feed.feed_delay_audit(
        spark, write_tables(tmp_path, order_updates=updates)
    )
    assert [(row[3], row[-1]) for row in collect_sorted(audit_df)] == [
        (1, None),
        (0, False),
        (1, False),
        (10, True),
    ]


def test_order_missing_from_feed_is_reported_as_drift(spark, tmp_path) -> None:
    update_times = ["05-28 09:00", "05-29 09:00", "05-30 09:00", "05-31 09:00"]
    orders = [
        make_sale(order_id=order_id, last_update=at(ts))
        for order_id, ts in enumerate(update_times)
    ]
    updates = [
        make_update(order_id, update_times[order_id], update_times[order_id])
        for order_id in (1, 3)
    ]
    drift_df = feed.feed_table_drift(
        spark, write_tables(tmp_path, order_detail=orders, order_updates=updates)
    )
    assert collect_sorted(drift_df) == [
        (may_date(29), "same", 1),
        (may_date(30), "missing_from_feed", 1),
        (may_date(31), "same", 1),
    ]


def test_early_churn_requires_termination_strictly_after_activation_within_720_hours(
    spark, tmp_path
) -> None:
    end_times = {
        "edge": "05-01 10:00",
        "late": "05-01 10:00:00.000001",
        "same": "04-01 10:00",
        "soon": "04-11 10:00",
    }
    orders = [
        make_sale(service_id=service, ps_ts=at("04-01 10:00"), channel_name="web")
        for service in (*end_times, "")
    ]
    orders += [
        make_sale(
            service_id=service,
            ps_ts=at(end_times[service]),
            order_type="TERMINATE",
            region="WEST",
        )
        for service in end_times
    ]
    orders += [
        make_sale(service_id="soon", ps_ts=at("04-01 10:00")),
        make_sale(service_id="edge", ps_ts=at("05-02 10:00")),
    ]
    churn_df = customers.early_churn(spark, write_tables(tmp_path, order_detail=orders))
    assert collect_sorted(churn_df) == [("202404", "web", 4, 2, 0.5, 20.0)]


def test_backlog_buckets_by_age_and_excludes_closed_orders(spark, tmp_path) -> None:
    orders = [
        make_sale(io_ts=at("05-02 23:59")),
        make_sale(io_ts=at("05-06 00:00"), ps_ts=at("05-11 00:00")),
        make_sale(
            io_ts=at("05-08 12:00"),
            process_state="CANCELLED",
            last_update=at("05-10 23:59"),
        ),
        make_sale(io_ts=at("05-09 12:00"), process_state="CANCELLED"),
        make_sale(io_ts=at("05-10 12:00"), ps_ts=at("05-01 12:00")),
    ]
    backlog_df = conversion.daily_open_backlog(
        spark, write_tables(tmp_path, order_detail=orders)
    )
    assert collect_sorted(
        backlog_df.filter("business_date BETWEEN '2024-05-09' AND '2024-05-11'").drop(
            "wok"
        )
    ) == [
        (may_date(9), 3, 1, 1, 1, 0),
        (may_date(10), 2, 0, 0, 1, 1),
        (may_date(11), 1, 0, 0, 0, 1),
    ]


@pytest.fixture(scope="module")
def late_feed_dir(tmp_path_factory) -> str:
    """Write orders arriving at and just after the evening and closing cutoffs; the first is later retracted."""
    arrival_times = [
        "05-31 21:15",
        "05-31 21:15:00.000001",
        "06-01 06:15",
        "06-01 06:15:01",
        "06-02 09:00",
    ]
    updates = [
        make_update(order_id, "05-31 09:00", ts, io_ts=at("05-31 09:00"))
        for order_id, ts in enumerate(arrival_times)
    ]
    updates += [
        make_update(0, "05-31 08:00", "05-31 22:00"),
        make_update(0, "06-01 07:00", "06-01 07:00"),
    ]
    run_times = map(at, ["05-31 23:15", "05-31 23:14:59", "05-31 23:15", "06-01 08:15"])
    runs = make_rows(
        "report_runs",
        *zip(range(4), run_times, ["manual", "scheduled", "scheduled", "scheduled"]),
    )
    return write_tables(
        tmp_path_factory.mktemp("late"), order_updates=updates, report_runs=runs
    )


def test_closing_restatement_includes_updates_received_by_cutoff(
    spark, late_feed_dir
) -> None:
    assert collect_sorted(arrivals.closing_restatement(spark, late_feed_dir)) == [
        (may_date(31), "w1", "io", 1, 3, 4, 2, 1)
    ]


def test_run_counts_include_only_updates_received_by_run_time(
    spark, late_feed_dir
) -> None:
    counts_df = arrivals.as_seen_run_counts(spark, late_feed_dir)
    assert collect_sorted(counts_df) == [
        (2, "b1", may_date(31), 1, 0, 0),
        (3, "b1", may_date(31), 3, 0, 0),
    ]


def test_order_validation_rules_at_boundaries(spark, tmp_path) -> None:
    base_ts = at("05-31 09:00")
    later_ts = at("05-31 09:00:00.000001")
    orders = [
        make_sale(
            order_id=1,
            **dict.fromkeys(
                ["order_ts", "io_ts", "re_ts", "ps_ts", "last_update"], base_ts
            ),
        ),
        make_sale(order_id=2),
        make_sale(order_id=2, sto_co="S1", product_commercial_name=""),
        make_sale(order_id=3, io_ts=later_ts, ps_ts=base_ts),
        make_sale(order_id=4, io_ts=later_ts, re_ts=base_ts, last_update=base_ts),
        *[make_sale()] * 2,
    ]
    quarantine_df = validation.order_validation(
        spark, write_tables(tmp_path, order_detail=orders, territory=TERRITORY_ROWS)
    )
    assert collect_sorted(quarantine_df.select("order_id", "reasons")) == [
        (None, "no_order_id"),
        (None, "no_order_id"),
        (2, "repeated_id"),
        (2, "repeated_id,unknown_sto,no_product"),
        (3, "skipped_milestone"),
        (4, "out_of_order,after_update"),
    ]


def test_proposed_targets_exclude_campaign_and_outage_outliers(spark, tmp_path) -> None:
    """The median daily count is 4, so 3 and 5 fall just within the outlier thresholds."""
    daily_counts = {6: 3, 7: 4, 8: 5, 9: 40, 10: 0}
    orders = [
        make_sale(io_ts=at(f"05-{day:02} 09:00"))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    data_dir = write_tables(tmp_path, order_detail=orders, territory=TERRITORY_ROWS)
    proposed_df = proposed_sto_targets(
        spark, data_dir, DateRange(may_date(6), may_date(10)), stretch=0.5
    )
    assert collect_sorted(proposed_df) == [
        ("s1", "weekdays", 3, 6.0, 0.0, 0.0),
        ("s2", "weekdays", 3, 0.0, 0.0, 0.0),
    ]


def test_active_service_base_tracks_transfers_price_changes_and_terminations(
    spark, tmp_path
) -> None:
    events = [
        ("old", "01-01 09:00", "NEW SALES", "b1", "100"),
        ("old", "05-02 09:00", "CHANGE", "b1", "150"),
        ("old", "05-03 00:00", "CHANGE", "b2", "1.5"),
        ("brief", "05-01 09:00", "NEW SALES", "b2", "70"),
        ("brief", "05-01 09:00", "TERMINATE", "b2", "70"),
        ("new", "05-01 23:59", "NEW SALES", "b1", "020"),
        ("new", "05-03 09:00", "TERMINATE", "b2", None),
    ]
    orders = [
        make_sale(
            service_id=service,
            ps_ts=at(ts),
            order_type=order_type,
            branch=branch,
            price_package=price,
        )
        for service, ts, order_type, branch, price in events * 2
    ]
    service_base_df = services.active_service_base(
        spark,
        write_tables(tmp_path, order_detail=orders),
        DateRange(may_date(1), may_date(3)),
    )
    assert collect_sorted(service_base_df.filter("active + lost > 0")) == [
        (may_date(1), "b1", 2, 1, 0, 120),
        (may_date(2), "b1", 2, 0, 0, 170),
        (may_date(3), "b1", 0, 0, 2, 0),
        (may_date(3), "b2", 1, 1, 0, 0),
    ]


def test_missed_run_audit_counts_missed_slots_and_milestones_after_last_run(
    spark, tmp_path
) -> None:
    run_times = [
        "05-01 10:15:59",
        "05-01 11:16",
        "05-02 08:15:30",
        "05-02 12:15",
        "05-02 12:15:10",
        "05-04 09:15",
    ]
    runs = [
        (run_id, at(ts), "manual" if run_id == 2 else "scheduled")
        for run_id, ts in enumerate(run_times)
    ]
    orders = [
        make_sale(
            io_ts=at("05-01 23:00"),
            re_ts=at("05-02 10:15:10"),
            ps_ts=at("05-02 10:15:11"),
        )
    ]
    orders += [make_sale(io_ts=at("05-03 00:00"))] * 2
    data_dir = write_tables(
        tmp_path, order_detail=orders, report_runs=make_rows("report_runs", *runs)
    )
    assert collect_sorted(gaps.missed_run_audit(spark, data_dir)) == [
        (may_date(1), 14, True, at("05-02 06:15:30"), 0, 0, 0),
        (may_date(2), 14, False, at("05-02 10:15:10"), 0, 0, 1),
        (may_date(3), 15, False, None, 2, 0, 0),
        (may_date(4), 15, False, at("05-04 07:15"), 0, 0, 0),
    ]


def test_sto_repair_proposes_nearest_known_sto_across_antimeridian(
    spark, tmp_path
) -> None:
    locations = [
        ("s2", "-179.5", "0"),
        ("s1", "177", "0"),
        ("unlisted", "179.5", "0"),
        ("s2", "10", "10.1"),
        ("s1", "10", "9.899999996"),
        (None, "179.5", "0"),
        ("", "10", "10"),
        (None, "177.00", "-0"),
        (None, "0", "0.0"),
        (None, "1e1", "10"),
    ]
    orders = [
        make_sale(order_id=i, sto_co=sto, longitude=lon, latitude=lat)
        for i, (sto, lon, lat) in enumerate(locations)
    ]
    repaired_df = gaps.missing_sto_repair(
        spark, write_tables(tmp_path, order_detail=orders, territory=TERRITORY_ROWS)
    )
    metres_per_degree = math.radians(6_371_000)
    expected = [
        (5, "s2", metres_per_degree),
        (6, "s1", metres_per_degree / 10),
        (7, "s1", 0.0),
        (8, None, None),
        (9, None, None),
    ]
    assert_same_rows(
        collect_sorted(repaired_df.drop("longitude", "latitude")), expected
    )


def test_spatial_grid_search_matches_brute_force_at_all_scales(
    spark, tmp_path, monkeypatch
) -> None:
    monkeypatch.setattr(nearest, "LEAF_ANCHORS", 2)
    rng = random.Random(4)

    def jitter(centre: float, radius: float, limit: int) -> str:
        return f"{max(min(centre + rng.uniform(-radius, radius), limit), -limit):.9f}"

    orders = []
    for order_id in range(600):
        (lon, lat), radius = rng.choice(
            [(112, -7), (180, 0), (-180, 0), (20, 90)]
        ), 10 ** rng.uniform(-7, 2.5)
        sto = rng.choice(["s1", "s2", None])
        orders.append(
            make_sale(
                order_id=order_id,
                sto_co=sto,
                longitude=jitter(lon, radius, 180),
                latitude=jitter(lat, radius, 90),
            )
        )
    data_dir = write_tables(tmp_path, order_detail=orders, territory=TERRITORY_ROWS)
    assert_matches_sql(
        gaps.missing_sto_repair(spark, data_dir),
        duckdb_sql.MISSING_STO_REPAIR,
        data_dir,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_serial_reuse_requires_distinct_services(
    spark, tmp_path, monkeypatch, broadcast_rows: int
) -> None:
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    # The serial numbers are synthetic test data.
    orders = [
        make_sale(
            service_id="A", list_sn_ont=" x1 ,X1,own,unknown", ps_ts=at("05-01 10:00")
        ),
        make_sale(service_id="A", list_sn_ont="OWN", list_sn_stb="x1", sto_co="s2"),
        make_sale(
            service_id="a",
            list_sn_ont="X1,,UNKNOWN",
            sto_co=None,
            ps_ts=at("05-03 10:00"),
        ),
        *(
            make_sale(service_id=missing_id, list_sn_ont="own,x1", sto_co="s3")
            for missing_id in (None, "")
        ),
        *(
            make_sale(service_id=f"S{i}", list_sn_orbit="hot", sto_co=f"s{i % 3}")
            for i in range(30)
        ),
    ]
    reused_df = fieldwork.device_serial_reuse(
        spark, write_tables(tmp_path, order_detail=orders)
    )
    assert collect_sorted(reused_df) == [
        ("ont", "X1", 2, 1, at("05-01 10:00"), at("05-03 10:00")),
        ("orbit", "HOT", 30, 3, None, None),
    ]
