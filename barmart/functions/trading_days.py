"""The trading calendar, implemented as column expressions to avoid a join."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday market holidays for 2024 to 2026.
DEFAULT_HOLIDAYS = tuple(date.fromisoformat(day) for day in """
    2024-01-01 2024-01-15 2024-02-19 2024-03-29 2024-05-27
    2024-06-19 2024-07-04 2024-09-02 2024-11-28 2024-12-25
    2025-01-01 2025-01-20 2025-02-17 2025-04-18 2025-05-26
    2025-06-19 2025-07-04 2025-09-01 2025-11-27 2025-12-25
    2026-01-01 2026-01-19 2026-02-16 2026-04-03 2026-05-25
    2026-06-19 2026-07-03 2026-09-07 2026-11-26 2026-12-25
    """.split())

CALENDAR_START = date(1950, 1, 1)
CALENDAR_END = date(2050, 1, 1)

_WEEKDAYS_PER_WEEK = 5


@dataclass(frozen=True)
class TradingCalendar:
    """A calendar of non-holiday weekdays from ``start`` (inclusive) to ``end`` (exclusive)."""

    holidays: tuple[date, ...] = DEFAULT_HOLIDAYS
    start: date = CALENDAR_START
    end: date = CALENDAR_END

    @classmethod
    def from_table(
        cls, holidays: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
    ) -> "TradingCalendar":
        """Build a calendar from a ``holiday_date`` column, collecting distinct in-range dates."""
        day = F.col("holiday_date")
        holidays_in_range = holidays.filter((day >= start) & (day < end))
        holiday_dates = holidays_in_range.agg(F.collect_set(day)).first()[0]
        return cls(tuple(sorted(holiday_dates)), start, end)

    @property
    def last_day(self) -> date:
        """The last date in the calendar range."""
        return self.end - timedelta(days=1)

    def is_trading_day(self, day: Column) -> Column:
        """Return whether the market is open on ``day``, or null if ``day`` is null."""
        in_range = (day >= self.start) & (day < self.end)
        return (
            in_range
            & (F.weekday(day) < _WEEKDAYS_PER_WEEK)
            & ~day.isin(list(self.holidays))
        )

    def days_between(self, start_date: Column, end_date: Column) -> Column:
        """Count the trading days from ``start_date`` (exclusive) to ``end_date`` (inclusive)."""
        has_bounds = start_date.isNotNull() & end_date.isNotNull()
        return F.when(
            has_bounds, self._days_through(end_date) - self._days_through(start_date)
        ).cast("int")

    def _days_through(self, day: Column) -> Column:
        """Return an ordinal for ``day`` that increases by one on each trading day."""
        day_before_start = self.start - timedelta(days=1)
        anchor_monday = day_before_start - timedelta(days=day_before_start.weekday())
        day = F.least(F.greatest(day, F.lit(day_before_start)), F.lit(self.last_day))
        full_weeks = F.floor(F.datediff(day, F.lit(anchor_monday)) / 7)
        weekday_count = full_weeks * _WEEKDAYS_PER_WEEK + F.least(
            F.weekday(day) + 1, F.lit(_WEEKDAYS_PER_WEEK)
        )
        weekday_holidays = {
            h
            for h in self.holidays
            if self.start <= h < self.end and h.weekday() < _WEEKDAYS_PER_WEEK
        }
        holidays = F.lit(sorted(weekday_holidays)).cast("array<date>")
        return weekday_count - F.size(
            F.filter(holidays, lambda holiday: holiday <= day)
        )
