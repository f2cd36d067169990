"""Per-symbol risk metrics: volatility, drawdown and beta."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.analytics.series import (
    MIN_RETURNS,
    select_adjusted_prices,
    clipped_returns,
    with_daily_return,
)
from barmart.functions.decimals import exact_difference, rounded_quotient
from barmart.operators.dedup import get_consistent_columns
from barmart.operators.metrics import (
    WINDOW_SIZES,
    symbol_date_window,
    previous,
    cumulative_window,
)
from barmart.schemas import PRICE

TRADING_DAYS_PER_YEAR = 252

_MAX_SLIDING_WINDOW_SIZE = 10


def rolling_volatility(
    bars: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute the annualised volatility of each symbol's last N returns; null until N exist.

    The variance of a long window is merged from the moments of shorter blocks (Chan, Golub and
    LeVeque, 1983). This avoids rescanning the window for every row and, unlike running sums of
    squares, an outlier stops affecting precision as soon as it leaves the window.
    """
    block_sizes = {
        size: max(n for n in range(1, _MAX_SLIDING_WINDOW_SIZE + 1) if size % n == 0)
        for size in window_sizes
    }
    moments = {"returns": F.count("daily_return").over(cumulative_window())}
    for block_size in sorted(set(block_sizes.values())):
        block_window = symbol_date_window().rowsBetween(1 - block_size, 0)
        moments[f"mean_{block_size}"] = F.avg("daily_return").over(block_window)
        moments[f"variance_{block_size}"] = F.var_pop("daily_return").over(block_window)

    def compute_volatility(size: int, block_size: int) -> Column:
        mean = F.col(f"mean_{block_size}")
        variance = F.col(f"variance_{block_size}")
        block_lags = range(block_size, size, block_size)
        mean_deltas = [previous(mean, lag) - mean for lag in block_lags]
        within_blocks = sum((previous(variance, lag) for lag in block_lags), variance)
        delta_sum = sum(mean_deltas)
        between_blocks = (
            sum(delta * delta for delta in mean_deltas)
            - delta_sum * delta_sum * block_size / size
        )
        stddev = F.sqrt((within_blocks + between_blocks) * block_size / (size - 1))
        return F.when(
            F.col("returns") >= size, stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
        )

    return (
        with_daily_return(select_adjusted_prices(bars))
        .withColumns(moments)
        .select(
            "symbol",
            "date",
            "daily_return",
            *(
                compute_volatility(size, block_size).alias(f"volatility_{size}")
                for size, block_size in block_sizes.items()
            ),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum adjusted-close drawdown and peak, trough and recovery dates."""
    price, peak, date_col, trough = (
        F.col(name) for name in ("adjclose", "peak", "date", "worst")
    )
    drawdown = rounded_quotient(exact_difference(price, peak), peak, PRICE)
    earliest_max_drawdown = F.min(F.struct(drawdown.alias("fall"), date_col, peak))
    has_drawdown = trough["fall"] < 0

    def first_date_where(condition: Column) -> Column:
        return F.min(F.when(has_drawdown & condition, date_col))

    return (
        bars.filter(price > 0)
        .withColumn("peak", F.max(price).over(cumulative_window()))
        .withColumn("worst", earliest_max_drawdown.over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.max(F.abs(trough["fall"])).alias("max_drawdown"),
            first_date_where(price == trough["peak"]).alias("peak_date"),
            first_date_where(date_col == trough["date"]).alias("trough_date"),
            first_date_where(
                (date_col > trough["date"]) & (price >= trough["peak"])
            ).alias("recovery_date"),
        )
    )


def market_beta(
    bars: DataFrame, profiles: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Regress each symbol's returns on the mean market return and join the vendor's beta."""
    returns = clipped_returns(bars)
    symbol_return = F.col("daily_return")
    market_return = F.col("market_return")
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    market_returns = F.broadcast(
        returns.groupBy("date").agg(F.avg(symbol_return).alias("market_return"))
    )

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    covariance = F.covar_pop(symbol_return, market_return)
    beta = F.when(
        has_variance(market_return), F.try_divide(covariance, F.var_pop(market_return))
    )
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(symbol_return) * F.var_pop(market_return))
    )
    return (
        returns.join(market_returns, "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (F.avg(symbol_return) - beta * F.avg(market_return)).alias("alpha"),
            F.when(
                has_variance(market_return) & has_variance(symbol_return), correlation
            ).alias("correlation"),
        )
        .filter(F.col("return_count") >= min_returns)
        .join(
            get_consistent_columns(profiles, ["beta"]).toDF("symbol", "vendor_beta"),
            "symbol",
            "left",
        )
    )
