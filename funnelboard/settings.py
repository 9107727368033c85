"""Report configuration: scope, schedule and default query dates."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"date range ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> list[date]:
        """All dates in the range, in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def reaching_back(self, days: int) -> DateRange:
        """Return the range starting ``days`` days earlier, for measures with a lookback window."""
        return DateRange(self.first - timedelta(days=days), self.last)

    def whole_months(self) -> DateRange:
        """Return the range expanded to calendar month boundaries."""
        next_month = (self.last.replace(day=1) + timedelta(days=31)).replace(day=1)
        return DateRange(self.first.replace(day=1), next_month - timedelta(days=1))


@dataclass(frozen=True)
class ReportSpec:
    """Scope, schedule and thresholds of one region's report.

    Attributes:
        regional: The region's name in the territory table.
        region_labels: The values that identify the region in the order data.
        total_label: The label shown on the region's total rows.
        order_type: The order type that counts as a sale.
        ezw_keywords: Products whose name contains one of these are in the EZW segment; all others are IH.
        run_utc_offset: The UTC offset, in hours, of run timestamps.
        data_utc_offset: The UTC offset, in hours, of the local timestamps stored on orders.
        data_zone_label: The abbreviation of the data time zone, used in headings.
        closing_run: The start time of the closing run. A run started in this minute reports the previous day.
        intraday_runs: The start times of the other scheduled runs, in ascending order.
        amber_from: The minimum attainment, in percent, for amber status. Anything lower is red.
        green_from: The minimum attainment, in percent, for green status.
    """

    regional: str = "EAST"
    region_labels: tuple[str, ...] = ("EAST", "EST")
    total_label: str = "EST"
    order_type: str = "NEW SALES"
    ezw_keywords: tuple[str, ...] = ("orbit", "eznet")
    run_utc_offset: float = 9
    data_utc_offset: float = 7
    data_zone_label: str = "WIB"
    closing_run: time = time(8, 15)
    intraday_runs: tuple[time, ...] = tuple(time(hour, 15) for hour in range(10, 24))
    amber_from: float = 50
    green_from: float = 100

    def for_region(self, name: str, *aliases: str) -> ReportSpec:
        """Return a copy of this spec for another region, matching orders by ``name`` or any of ``aliases``."""
        return replace(
            self, regional=name, region_labels=(name, *aliases), total_label=name
        )

    @property
    def clock_lead(self) -> timedelta:
        """How far the run time zone is ahead of the data time zone."""
        return timedelta(hours=self.run_utc_offset - self.data_utc_offset)

    @property
    def intraday_cutoffs(self) -> list[timedelta]:
        """Intraday run start times, as offsets from midnight of the business date in the data time zone."""
        return [
            _since_midnight(run_time) - self.clock_lead
            for run_time in self.intraday_runs
        ]

    @property
    def closing_cutoff(self) -> timedelta:
        """The closing time, as an offset from midnight of the business date being closed, in the data time zone."""
        return timedelta(days=1) + _since_midnight(self.closing_run) - self.clock_lead

    def is_closing(self, run_ts: datetime) -> bool:
        """Return whether a run started at ``run_ts`` is the closing run for the previous day."""
        return (run_ts.hour, run_ts.minute) == (
            self.closing_run.hour,
            self.closing_run.minute,
        )

    def business_date(self, run_ts: datetime) -> date:
        """Return the business date reported by a run started at ``run_ts``."""
        return run_ts.date() - timedelta(days=1 if self.is_closing(run_ts) else 0)


def _since_midnight(time_of_day: time) -> timedelta:
    return timedelta(hours=time_of_day.hour, minutes=time_of_day.minute)


DEFAULT_SPEC = ReportSpec()
DEFAULT_DAY = date(2024, 5, 31)
DEFAULT_RUN = datetime(2024, 5, 31, 23, 15)
DEFAULT_PERIOD = DateRange(date(2024, 4, 1), date(2024, 6, 3))
# The snapshot timestamp of the order table.
DEFAULT_TABLE_TIME = datetime(2024, 6, 4)
