"""Date and time expressions for wall-clock timestamps.

Timestamps are ``timestamp_ntz``. Several Spark functions (``date_trunc``, ``date_format``,
``timestampdiff``) first convert them to the session time zone, which shifts values that fall in a
daylight-saving gap. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    substring_index,
    trunc,
    unix_date,
    when,
)

from funnelboard.settings import DateRange

WEEKDAYS = "weekdays"
WEEKEND = "weekend"
MICROSECOND = timedelta(microseconds=1)


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _format_sql_dates(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def date_array_literal(days: Iterable[date]) -> Column:
    """Return a sorted, deduplicated array literal of ``days``, which may be empty."""
    return expr(f"CAST(array({_format_sql_dates(days)}) AS ARRAY<DATE>)")


def is_on_any_date(ts: str, days: Iterable[date]) -> Column:
    """Check whether a date or timestamp falls on one of ``days``."""
    return expr(f"CAST({ts} AS DATE) IN ({_format_sql_dates(days) or 'NULL'})")


def to_calendar_date(ts: Column | str) -> Column:
    """Cast a timestamp to a date; midnight belongs to the day it starts."""
    return _column(ts).cast("date")


def to_date_in_period(ts: Column | str, period: DateRange) -> Column:
    """Return the timestamp's date if it is within ``period``, otherwise null."""
    day = to_calendar_date(ts)
    return when(day.between(period.first, period.last), day)


def is_in_period(ts: Column | str, period: DateRange) -> Column:
    """Check whether a timestamp is within ``period``, using a range predicate so a database can use an index."""
    ts = _column(ts)
    return (ts >= timestamp_ntz_literal(period.first)) & (
        ts < timestamp_ntz_literal(period.last + timedelta(days=1))
    )


def is_on_date(ts: Column | str, day: date) -> Column:
    """Check whether a timestamp falls on ``day``."""
    return is_in_period(ts, DateRange(day, day))


def offset_from_midnight(day: Column | str, offset: timedelta) -> Column:
    """Return the timestamp ``offset`` after the start of ``day``."""
    return to_calendar_date(day).cast("timestamp_ntz") + interval_literal(offset)


def end_of_day(day: Column | str) -> Column:
    """Return the last microsecond of ``day``."""
    return offset_from_midnight(day, timedelta(days=1) - MICROSECOND)


def next_daily_occurrence(ts: Column | str, offset: timedelta) -> Column:
    """Return the first timestamp at or after ``ts`` that is ``offset`` past midnight."""
    return offset_from_midnight(
        _column(ts) - interval_literal(offset + MICROSECOND), offset + timedelta(days=1)
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def to_epoch_minutes(ts: Column | str) -> Column:
    """Return minutes since the Unix epoch, rounded down, as a compact key for time bucketing."""
    return (
        unix_date(to_calendar_date(ts)).cast("long") * 1440 + hour(ts) * 60 + minute(ts)
    )


def to_ordinal_seconds(ts: Column | str) -> Column:
    """Return seconds since 0001-01-01, truncating fractional seconds."""
    return (_column(ts) - timestamp_ntz_literal(date.min)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (_column(end) - _column(start)).cast("decimal(18,6)")


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Check whether ``end`` is between ``start`` and ``start + max_gap`` inclusive; false if either is null."""
    start = _column(start)
    return coalesce(
        _column(end).between(start, start + interval_literal(max_gap)), lit(False)
    )


def truncate_to_month(ts: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the ``format_year_month`` string."""
    return trunc(to_calendar_date(ts), "month")


def format_year_month(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyyMM``, the month format used by targets."""
    return date_format(to_calendar_date(ts), "yyyyMM")


def day_type(ts: Column | str) -> Column:
    """Return ``weekend`` for Saturday and Sunday, ``weekdays`` for other days, and null for null input."""
    weekday = F.weekday(to_calendar_date(ts))
    return when(weekday >= 5, WEEKEND).when(weekday < 5, WEEKDAYS)


def clock_text(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` or a date as ``yyyy-MM-dd``, preserving nulls."""
    return substring_index(_column(ts).cast("string"), ".", 1)


def parse_clock_text(text: Column | str) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, returning null for invalid input."""
    text = _column(text)
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))
