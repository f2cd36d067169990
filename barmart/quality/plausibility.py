"""Detect price anomalies that the declared checks do not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import any_of
from barmart.operators.metrics import symbol_date_window

SPIKE_FACTOR = 5
MIN_STALE_BARS = 5


def find_anomalous_bars(
    bars_df: DataFrame,
    spike_factor: int = SPIKE_FACTOR,
    min_stale_bars: int = MIN_STALE_BARS,
) -> DataFrame:
    """Return bars with an invalid OHLC range, a one-day spike or a stale price.

    Spike and stale price detection considers only a symbol's positive closes. These sort before
    the other bars in the window, so all three flags are computed in a single pass.
    """
    close = F.col("close")
    low = F.col("low")
    high = F.col("high")
    open_close = (F.col("open"), close)
    is_invalid_range = any_of(
        [low > high, *(low > p for p in open_close), *(p > high for p in open_close)]
    )

    price = F.col("price")
    window = symbol_date_window().orderBy(price.isNull(), "date")
    prev_price = F.lag(price).over(window)
    next_price = F.lead(price).over(window)
    is_spike = any_of(
        [
            (price > prev_price * spike_factor) & (price > next_price * spike_factor),
            (price * spike_factor < prev_price) & (price * spike_factor < next_price),
        ]
    )
    lagged_prices = (
        F.lag(price, offset).over(window) for offset in range(1, min_stale_bars)
    )
    ends_stale_run = price.isNotNull() & ~any_of(
        ~price.eqNullSafe(lagged) for lagged in lagged_prices
    )
    is_stale = F.max("ends_run").over(window.rowsBetween(0, min_stale_bars - 1))

    return (
        bars_df.withColumns(
            {"bad_range": is_invalid_range, "price": F.when(close > 0, close)}
        )
        .withColumns({"is_spike": is_spike, "ends_run": ends_stale_run})
        .select(
            "symbol",
            "date",
            "close",
            "bad_range",
            "is_spike",
            is_stale.alias("is_stale"),
        )
        .filter("bad_range OR is_spike OR is_stale")
    )
