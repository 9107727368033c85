"""Generators for random source tables with a high rate of edge cases.

Low-cardinality values produce frequent ties and duplicates, and timestamps cluster within a microsecond of
midnight, run times and the daily cutoff. The data is skewed toward one order and one service. All names,
phone numbers, serial numbers and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from funnelboard.sources.schemas import TRACKED_COLUMNS
from tests.builders import make_rows

_TERRITORY = [
    ("EAST", "b1", "w1", "s1"),
    ("EAST", "b1", "w1", "s1"),
    ("EAST", "b1", "w1", "s2"),
    ("EST", "b1", "w1", "s2"),
    ("EAST", "b1", "SAWOK", "s3"),
    ("EAST", "Éb2", "w3", "s3"),
    ("EAST", "Éb2", "w3", "s4"),
    ("EAST", "NATIONAL", "w4", "s5"),
    ("EAST", "b1", None, "s6"),
    ("EAST", None, "w5", "idle1"),
    ("EAST", "b1", "w1", "idle2"),
    ("EAST", "b1", "w6", "idle2"),
    ("WEST", "a0", "w9", "idle2"),
    ("EAST", "b3", "w7", None),
    ("WEST", "b9", "w9", "s9"),
    ("NORTH", "b8", "w8", "s8"),
    (None, "b7", "w1", "s1 "),
]
_HIERARCHY_PATHS = [
    row[1:] for row in _TERRITORY if not str(row[3]).startswith("idle")
] + [
    ("b1", "w3", "s1"),
    (None, None, "s4"),
    ("b1", "unlisted", "unknown"),
]
_PRODUCTS = [
    "Fiber 50",
    "Fiber 50",
    "fiber 50 ",
    "ORBIT",
    "exorbitant",
    "EZnet 10",
    "EZ net",
    "orbİt",
    "",
    None,
]
_STATES = ["CREATED", "ACCEPTED", "ACCEPTED", "FALLOUT", "COMPLETED", "CANCELLED", None]
_NUMERIC_STRINGS = [
    "1",
    "2",
    "3",
    "0.5",
    "1.25",
    "2.5",
    "0",
    " 2",
    "3 units",
    "1,5",
    "2e0",
    ".5",
    "4.",
    "-1",
    "n/a",
    "",
    None,
]
_TIMES_OF_DAY = [
    timedelta(hours=hours, minutes=minutes)
    for hours, minutes in [(0, 0), (6, 15), (8, 15), (13, 0), (21, 15)]
]
_TIME_JITTERS = [
    timedelta(microseconds=offset)
    for offset in (0, 0, 0, 1, -1, 500_000, 1_000_000, 3_700_000_000)
]
_DELAYS = [timedelta(hours=hours) for hours in (0, 1, 5, 24, 24, 48, 72, 168, 720, -2)]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2034, 5, 31, 14),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 25),
]
_COORDINATES = [
    "0.29",
    "0.2999999999999999999",
    "0.3",
    "0.30",
    "0.315",
    "000.33",
    "-0.001",
    "-0.01",
    "-0.0100001",
    "0",
]
_EDGE_CASE_COORDINATES = [
    "180",
    "180.0001",
    "90.00",
    "-90",
    "999",
    "1e1",
    " 1",
    "1.",
    ".5",
    "1\n",
    "",
    None,
]
_TEXTS = [
    "plain",
    ' "quoted", with\ncomma ',
    "back\\slash\\",
    "NULL",
    "line\r\nbreak",
    "\r",
    "#⚡",
    '"',
    " ",
    "",
    None,
]


class _RandomGenerator(random.Random):
    def pick(self, *choices: object) -> object:
        return self.choice(choices)

    def moment(
        self, start: datetime = datetime(2024, 5, 29), days: int = 6
    ) -> datetime:
        return (
            start
            + timedelta(days=self.randrange(days))
            + self.choice(_TIMES_OF_DAY)
            + self.choice(_TIME_JITTERS)
        )

    def later(self, timestamp: datetime) -> datetime:
        return timestamp + self.choice(_DELAYS) + self.choice(_TIME_JITTERS)

    def or_null(self, value: object, null_probability: float = 0.08) -> object:
        return None if self.random() < null_probability else value


def generate_edge_case_tables(seed: int, orders: int = 900) -> dict[str, list[dict]]:
    """Generate all five source tables, with the updates sorted in arrival order."""
    rng = _RandomGenerator(seed)
    terms_rng = _RandomGenerator(f"terms {seed}")
    order_detail = [
        _order(rng, orders) | _random_order_terms(terms_rng) for _ in range(orders)
    ]
    updates = [
        _random_update(rng, update_id, orders)
        for update_id in rng.sample(range(10 * orders), 2 * orders)
    ]
    targets = [
        (
            sto,
            periode,
            flag_days,
            rng.choice(_NUMERIC_STRINGS),
            rng.choice(_NUMERIC_STRINGS),
            rng.choice(_NUMERIC_STRINGS),
        )
        for sto in [*dict.fromkeys(row[3] for row in _TERRITORY), "unknown"]
        for periode in ("202404", "202405", "202406", "2024-05", "202405\n", None)
        for flag_days in ("weekdays", "weekend", "WEEKDAYS")
        for _ in range(rng.pick(0, 1, 1, 1, 2))
    ]
    run_times = [rng.moment(days=7) + timedelta(hours=2) for _ in range(70)] + [
        datetime(2024, 6, 1, 1, 30)
    ] * 4
    runs = [
        (run_id, start, rng.pick("scheduled", "scheduled", "manual"))
        for run_id, start in enumerate(run_times)
    ]
    return {
        "order_detail": order_detail + rng.sample(order_detail, orders // 10),
        "order_updates": sorted(
            updates + rng.sample(updates, orders // 5),
            key=lambda row: (row["received_ts"], row["update_id"]),
        ),
        "territory": make_rows("territory", *_TERRITORY),
        "targets": make_rows("targets", *targets),
        "report_runs": make_rows("report_runs", *runs),
    }


def _order(rng: _RandomGenerator, orders: int) -> dict:
    io_ts = rng.pick(
        *[rng.moment()] * 9,
        *[rng.moment(datetime(2024, 4, 1), 60)] * 6,
        rng.choice(_EDGE_CASE_TIMESTAMPS),
    )
    appointment_start = rng.moment(days=20)
    actual_start = rng.later(appointment_start).strftime("%Y-%m-%d %H:%M:%S")
    branch, wok, sto = rng.choice(_HIERARCHY_PATHS)
    return {
        "order_id": rng.or_null(rng.pick(5, *[rng.randrange(orders)] * 7), 0.03),
        "order_id_prev": rng.or_null(rng.randrange(orders), 0.3),
        "service_id": rng.pick(
            None, "", "HOT", *[f"SV{rng.randrange(orders // 2)}"] * 9
        ),
        "customer_account_id": rng.pick(None, None, "", f"SV{rng.randrange(orders)}"),
        "no_handphone": rng.pick(
            None,
            "0000-0000-00",
            "0999",
            "٠٩٩٩٠٠٠١٢",
            f"0999-000 {rng.randrange(orders)}",
        ),
        "region": rng.pick(*["EAST"] * 9, "EST", "EST", "WEST", "east", None),
        "order_type": rng.pick(
            *["NEW SALES"] * 9, "TERMINATE", "TERMINATE", "CHANGE", None
        ),
        "branch": branch,
        "wok": wok,
        "sto_co": sto,
        "product_commercial_name": rng.choice(_PRODUCTS),
        "process_state": rng.choice(_STATES),
        "order_ts": rng.or_null(io_ts - rng.choice(_DELAYS)),
        "io_ts": rng.or_null(io_ts),
        "re_ts": rng.or_null(rng.later(io_ts), 0.3),
        "ps_ts": rng.or_null(rng.later(io_ts), 0.4),
        "last_update": rng.or_null(rng.moment()),
        "event_date": rng.or_null(rng.moment().date()),
        "order_duration": rng.choice(_NUMERIC_STRINGS),
        "price_package": rng.pick(
            "150000", "000000012", "1234567890", "12\n", "1.5", "", None
        ),
        "channel_name": rng.pick("APP", "door", "Émail", None),
        "payment_method": rng.pick("CARD", "WALLET", None),
        "sf_code": rng.pick(None, "", *[f"SF{rng.randrange(30)}"] * 9),
        "sf_name": rng.pick("Ana", "ana", "Éli", None),
        "cancel_category": rng.pick("price", " PRICE ", "préço", "unknown", " ", None),
        "fallout_category": rng.pick("PORT FULL", "port full\t", "NO ROUTE", "", None),
        "fallout_ts": rng.or_null(rng.later(io_ts), 0.6),
        "odp_name": rng.pick(None, "", "-", "BOX", f"BOX{rng.randrange(200)}"),
        "c_engineermemo": rng.choice(_TEXTS),
        "address": rng.choice(_TEXTS),
        "c_amcrew": rng.pick(None, "", "HOT", "HOT", f"CR{rng.randrange(9)}"),
        "appointment_start": rng.or_null(appointment_start),
        "appointment_end": rng.or_null(rng.later(appointment_start)),
        "c_actstart": rng.pick(
            *[actual_start] * 6,
            f"{actual_start}\n",
            f" {actual_start}",
            "2024-04-31 10:00:00",
            "2024-05-31 24:00:00",
            "",
            None,
        ),
        "longitude": rng.choice(_COORDINATES * 3 + _EDGE_CASE_COORDINATES),
        "latitude": rng.choice(_COORDINATES * 3 + _EDGE_CASE_COORDINATES),
        "list_sn_ont": rng.or_null(
            f"sn{rng.randrange(400)}, SN{rng.randrange(400)} ,,unknown"
        ),
        "list_sn_stb": rng.pick("é1", "É1", "SN1", "", None),
    }


def _random_order_terms(rng: _RandomGenerator) -> dict:
    return {
        "sla_duration": rng.pick(
            "0",
            "1",
            "24",
            "24",
            "0048",
            "72",
            "9999",
            "10000",
            "24\n",
            "12h",
            "٢٤",
            "",
            None,
        ),
        "sla_target_milestone": rng.pick("IO", "IO", "RE", "PS", "PS", "ps", "", None),
        "status_target_milestone": rng.pick(
            "WAIVED", "waived", "OPEN", "OPEN", None, None
        ),
        "product_commercial_name_before": rng.choice(_PRODUCTS),
        "price_package_before": rng.pick(
            "150000", "150000", "12", "0", "999999999", "-1", " 5", None
        ),
    }


def _random_update(rng: _RandomGenerator, update_id: int, orders: int) -> dict:
    received_ts = rng.moment()
    row = {
        name: value
        for name, value in _order(rng, orders).items()
        if name in TRACKED_COLUMNS
    }
    previous_day = datetime.fromordinal(received_ts.toordinal() - 1)
    recent_milestones = {
        name: rng.moment(previous_day, 3) for name in ("io_ts", "re_ts")
    }
    return (
        row
        | rng.pick({}, recent_milestones, recent_milestones | {"ps_ts": None})
        | {"update_id": update_id, "received_ts": received_ts}
    )
