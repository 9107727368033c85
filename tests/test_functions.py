"""Tests for column expressions: numeric parsing, rounding, labels and wall-clock arithmetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from funnelboard.functions import clock, labels, numbers
from funnelboard.operators.runs import build_run_calendar
from funnelboard.settings import DEFAULT_SPEC, DateRange, ReportSpec


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type: str, values) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_lenient_double_parses_numeric_prefix(apply) -> None:
    cases = {
        "12abc": 12,
        "abc": 0,
        "1,5": 1,
        "1e2": 100,
        "1e": 1,
        " -.5 x": -0.5,
        "\t1": 0,
        "٣": 0,
        "": 0,
        None: None,
    }
    assert apply(numbers.lenient_double, "string", cases) == list(cases.values())


def test_targets_are_summed_exactly_then_rounded_half_even(spark) -> None:
    cases = {
        (2.5000000001,): 3,
        (0.5000000001,): 1,
        (3.4999999999999996,): 3,
        (113.5,): 114,
        (-0.5,): 0,
        (None,): None,
    }
    cases |= dict.fromkeys(permutations([0.1, 0.2, 37.4, 74.8]), 112) | {
        (0.1,) * 25: 2,
        (0.7,) * 5: 4,
    }
    rows = [
        (case_id, value) for case_id, values in enumerate(cases) for value in values
    ]
    totals_df = (
        spark.createDataFrame(rows, "id int, x double")
        .groupBy("id")
        .agg(numbers.sum_and_round_targets(col("x")))
    )
    assert [total for _, total in sorted(totals_df.collect())] == list(cases.values())


@pytest.mark.parametrize("values", ["1e30, 1", "9e18, 9e18"])
def test_target_sum_raises_on_integer_overflow(spark, values: str) -> None:
    with pytest.raises(PySparkException, match="too large"):
        spark.sql(f"SELECT explode(array({values})) AS x").agg(
            numbers.sum_and_round_targets(col("x"))
        ).collect()


@pytest.mark.parametrize("digits", [1, 2])
def test_format_percent_rounds_exact_double_half_up(spark, digits: int) -> None:
    denominators = [*range(-16, 330), 800, 1600, 2000, 20_000]
    df = spark.range(130).selectExpr(
        "id AS part", f"explode(array{tuple(denominators)}) AS whole"
    )
    for numerator, denominator, text in df.withColumn(
        "text", numbers.format_percent(df.part, df.whole, digits)
    ).collect():
        exact = Decimal(numerator / denominator * 100 + 0.0) if denominator else None
        assert text == (
            "0"
            if exact is None
            else str(exact.quantize(Decimal(10) ** -digits, ROUND_HALF_UP))
        )


def test_attainment_label_rounds_half_even_and_drops_trailing_zero(apply) -> None:
    def format_label(actual):
        return numbers.format_attainment_label(numbers.attainment(actual, lit(16)))

    assert apply(format_label, "long", [1, 3, 8, 0, 16_000_000]) == [
        "6.2%",
        "18.8%",
        "50%",
        "0%",
        "100000000%",
    ]


def test_segment_matching_is_case_insensitive_for_ascii_only(apply) -> None:
    cases = {
        "EZnet 10": "ezw",
        "Exorbitant": "ezw",
        "a\nORBIT": "ezw",
        "orbİt": "ih",
        "": "ih",
        None: None,
    }
    segments = apply(
        lambda name: labels.product_segment(name, DEFAULT_SPEC.ezw_keywords),
        "string",
        cases,
    )
    assert segments == list(cases.values())


def test_segment_keywords_are_matched_literally(apply) -> None:
    names = ["4g+ (X)", "4GG x"]
    assert apply(
        lambda name: labels.product_segment(name, ["4G+ (x)"]), "string", names
    ) == ["ezw", "ih"]
    assert apply(
        lambda name: labels.product_segment(name, []), "string", ["orbit", None]
    ) == ["ih", None]


def test_timestamp_ntz_is_unaffected_by_session_timezone_dst_gap(apply) -> None:
    gap_times = [datetime(2024, 3, 10, 2, 30, 5, 250_000)]
    assert apply(clock.clock_text, "timestamp_ntz", gap_times) == [
        "2024-03-10 02:30:05"
    ]
    assert apply(clock.hour_start, "timestamp_ntz", gap_times) == [
        datetime(2024, 3, 10, 2)
    ]
    next_midnight = clock.timestamp_ntz_literal(date(2024, 3, 11))
    assert apply(
        lambda ts: clock.seconds_between(ts, next_midnight), "timestamp_ntz", gap_times
    ) == [Decimal("77394.75")]


def test_next_daily_occurrence_is_inclusive(apply) -> None:
    cutoff = datetime(2024, 6, 1, 6, 15)
    times = [cutoff - clock.MICROSECOND, cutoff, cutoff + clock.MICROSECOND]
    actual = apply(
        lambda ts: clock.next_daily_occurrence(ts, DEFAULT_SPEC.closing_cutoff),
        "timestamp_ntz",
        times,
    )
    assert actual == [cutoff, cutoff, cutoff + timedelta(days=1)]


def test_parse_clock_text_returns_null_for_invalid_or_malformed_timestamps(
    apply,
) -> None:
    invalid_values = [
        "2023-02-29 10:00:00",
        "0000-00-00 00:00:00",
        "2024-5-31 10:00:00",
        "2024-05-31 23:59:60",
        "",
    ]
    parsed = apply(
        clock.parse_clock_text, "string", ["2024-02-29 10:00:00", *invalid_values]
    )
    assert parsed == [datetime(2024, 2, 29, 10), *[None] * len(invalid_values)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(2000, 1, 1), datetime(2040, 1, 1)),
        min_size=1,
        max_size=20,
    )
)
def test_business_date_is_consistent_between_jobs_and_queries(
    spark, times: list[datetime]
) -> None:
    times = times + [ts.replace(hour=8, minute=15) for ts in times]
    runs_df = spark.createDataFrame([(ts,) for ts in times], "run_ts timestamp_ntz")
    for run in build_run_calendar(runs_df, DEFAULT_SPEC).collect():
        assert run.business_date == DEFAULT_SPEC.business_date(run.run_ts)
        assert run.periode == f"{run.business_date:%Y%m}"


def test_cutoffs_account_for_utc_offsets() -> None:
    assert DEFAULT_SPEC.closing_cutoff == timedelta(hours=30, minutes=15)
    assert ReportSpec(run_utc_offset=7).intraday_cutoffs[-1] == timedelta(
        hours=23, minutes=15
    )


def test_date_range_expands_to_whole_months_and_rejects_reversed_bounds() -> None:
    assert (
        len(DateRange(date(2023, 12, 31), date(2024, 2, 2)).whole_months().days)
        == 31 + 31 + 29
    )
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(date(2024, 2, 2), date(2024, 2, 1))
