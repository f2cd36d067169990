"""Intraday and bar-to-bar price changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmart.functions.decimals import round_cast, rounded_quotient
from barmart.schemas import PRICE

# Larger daily moves are mostly data errors, which would dominate any return statistic.
RETURN_LIMIT = 0.2


def intraday_change(open_price: Column, close: Column) -> Column:
    """Return close minus open."""
    return close - open_price


def intraday_return(open_price: Column, close: Column) -> Column:
    """Return the intraday change as a fraction of the open, or 0 if undefined."""
    change = intraday_change(open_price, close).cast("double")
    return F.coalesce(F.try_divide(change, open_price.cast("double")), F.lit(0.0))


def close_change(close: Column, prev_close: Column) -> Column:
    """Return close minus the previous close, or null if either is null."""
    return round_cast(close - prev_close, PRICE)


def close_change_pct(close: Column, prev_close: Column) -> Column:
    """Return the percent change from the previous close, or 0 if that close is null or zero."""
    pct_change = rounded_quotient((close - prev_close) * 100, prev_close, PRICE)
    return F.when(prev_close != 0, pct_change).otherwise(F.lit(0).cast(PRICE))


def growth(value: Column, base: Column) -> Column:
    """Return ``value / base - 1`` as a double."""
    return value.cast("double") / base.cast("double") - 1


def clipped(value: Column, limit: float = RETURN_LIMIT) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def traded_value(close: Column, volume: Column) -> Column:
    """Return close times volume as a double, or 0 unless both are positive."""
    value = close.cast("double") * volume.cast("double")
    return F.when((close > 0) & (volume > 0), value).otherwise(0.0)
