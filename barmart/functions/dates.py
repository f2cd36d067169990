"""Date keys, date attributes and timestamps, all independent of the session time zone."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmart.schemas import TIMESTAMP

DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()


def month_key(day: Column | str) -> Column:
    """Convert a date to an integer yyyyMM key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert an integer yyyyMMdd key to a date."""
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def date_literal(day: date) -> Column:
    """Convert a Python date to a literal. ``lit`` fails before year 1000, e.g. on ``date.min``."""
    return F.lit(day.isoformat()).cast("date")


def month_key_from_date(day: date) -> int:
    """Return the :func:`month_key` of a Python date."""
    return day.year * 100 + day.month


def first_date_on_or_after_key(key: int) -> date:
    """Return the earliest date whose key is at least ``key``, which need not be a valid date.

    A filter on the date column is pushed down to the Parquet scan; one on a computed key is not.
    """
    year, month_and_day = divmod(key, 10000)
    month, day = divmod(month_and_day, 100)
    if year < 1:
        return date.min
    if month < 1:
        return date(year, 1, 1)
    if month > 12:
        return date(year + 1, 1, 1)
    days_in_month = monthrange(year, month)[1]
    return date(year, month, 1) + timedelta(days=min(max(day - 1, 0), days_in_month))


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return the generated calendar's attributes: Sunday is 1 and names are unabbreviated.

    The week is the ISO week while the year is the calendar year.
    """
    return {
        "day_of_week": F.dayofweek(day),
        "day_of_week_name": _lookup_name(DAY_NAMES, F.dayofweek(day)),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "week_of_year": F.weekofyear(day),
        "month_number": F.month(day),
        "month_name": _lookup_name(MONTH_NAMES, F.month(day)),
        "quarter": F.quarter(day),
        "year": F.year(day),
    }


def date_parts(day: Column) -> dict[str, Column]:
    """Return the incremental date dimension's attributes: Sunday is 0 and names are abbreviated."""
    parts = calendar_parts(day)
    return parts | {
        "day_of_week": parts["day_of_week"] - 1,
        "day_of_week_name": F.substring(parts["day_of_week_name"], 1, 3),
        "month_name": F.substring(parts["month_name"], 1, 3),
    }


def _lookup_name(names: Sequence[str], position: Column) -> Column:
    return F.element_at(F.lit(list(names)), position)


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return the timestamp shared by a whole run as naive UTC, defaulting to the current time."""
    timestamp = run_time or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def audit_timestamp(run_time: datetime | None = None) -> Column:
    """Return the run time as a ``timestamp_ntz`` literal."""
    return F.lit(resolve_run_time(run_time).isoformat()).cast(TIMESTAMP)


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSS``.

    ``date_format`` would convert via the session time zone and shift times that fall in a DST gap.
    """
    text = timestamp.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp.cast("date").cast(TIMESTAMP) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
