"""Event studies and trading signal backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.analytics.series import clipped_returns
from barmart.functions.decimals import weighted_sum_is_positive
from barmart.functions.prices import growth
from barmart.operators.metrics import (
    symbol_date_window,
    previous,
    cumulative_window,
    with_rolling_totals,
)

# Market returns whose range is within this tolerance are treated as constant.
_ROUNDING_TOLERANCE = 1e-12


def event_study(
    bars: DataFrame,
    events: DataFrame,
    estimation_window: int = 90,
    horizons: Sequence[int] = (7, 30),
) -> DataFrame:
    """Compute cumulative abnormal returns after each event using a market model.

    ``events`` must have ``symbol`` and ``extracted_at`` columns. ``alpha`` and ``beta`` are fitted
    on the last ``estimation_window`` returns before the event date, and ``abnormal_N`` sums the
    residuals of the next N returns. Each is null if there are too few returns or if the market
    returns were constant.
    """
    returns = clipped_returns(bars)
    # Safe to broadcast: one row per calendar day, regardless of the number of symbols.
    market_returns = F.broadcast(
        returns.groupBy("date").agg(F.avg("daily_return").alias("market"))
    )
    point = F.struct("date", F.col("daily_return").alias("own"), "market")
    series = (
        returns.join(events, "symbol", "left_semi")
        .join(market_returns, "date")
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(point)).alias("series"))
    )

    def array_sum(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def comoment(field: str) -> Column:
        def deviation_product(obs: Column) -> Column:
            return (obs["market"] - F.col("market_mean")) * (
                obs[field] - F.col(f"{field}_mean")
            )

        return array_sum(F.transform("before", deviation_product))

    def abnormal_return(horizon: int) -> Column:
        post_event = F.slice("series", prior_count + 1, horizon)
        expected = horizon * F.col("alpha") + F.col("beta") * array_sum(
            post_event["market"]
        )
        excess = array_sum(post_event["own"]) - expected
        return F.when(F.size(post_event) == horizon, excess).alias(
            f"abnormal_{horizon}"
        )

    prior_count = F.col("earlier")
    event_date = F.col("extracted_at").cast("date")
    pre_event = F.when(
        prior_count >= estimation_window,
        F.slice("series", prior_count - estimation_window + 1, estimation_window),
    )
    market_varies = (
        F.array_max("before.market") - F.array_min("before.market")
        > _ROUNDING_TOLERANCE
    )
    return (
        events.join(series, "symbol", "left")
        .withColumn(
            "earlier",
            F.array_size(F.filter("series", lambda p: p["date"] < event_date)),
        )
        .withColumn("before", pre_event)
        .withColumns(
            {
                f"{n}_mean": array_sum(f"before.{n}") / estimation_window
                for n in ("own", "market")
            }
        )
        .withColumn(
            "beta",
            F.when(market_varies, F.try_divide(comoment("own"), comoment("market"))),
        )
        .withColumn("alpha", F.col("own_mean") - F.col("beta") * F.col("market_mean"))
        .select(*events.columns, "alpha", "beta", *map(abnormal_return, horizons))
    )


def trend_backtest(
    bars: DataFrame, fast: int = 30, slow: int = 90, stop_percent: int = 10
) -> DataFrame:
    """Backtest buying when the ``fast`` moving average crosses above the ``slow`` one.

    Returns one row per trade. An exit is signalled by a drawdown of more than ``stop_percent`` from
    the peak since entry (``stop``) or by the end of the trend (``trend``). Signals are filled at
    the next bar and expire if there is none; a position with no exit ends at the last bar
    (``open``).

    Each trade is confined to one contiguous uptrend, offset by one bar, so trades are independent.
    Window functions find them all in a single shuffle, and every comparison is exact.
    """
    price = F.col("adjclose")
    is_rising = F.col("rising")
    bar = F.struct("date", "adjclose")
    fast_sum = F.col(f"sum_{fast}")
    slow_sum = F.col(f"sum_{slow}")
    fast_above_slow = weighted_sum_is_positive((slow, fast_sum), (-fast, slow_sum))
    trade_key = ("symbol", "trend")
    trade_window = cumulative_window().partitionBy(*trade_key)
    is_stopped_out = weighted_sum_is_positive(
        (100 - stop_percent, F.col("peak")), (-100, price)
    )
    exit_reason = F.when(is_stopped_out, "stop").when(~is_rising, "trend")
    is_sold = exit_reason.isNotNull() & F.isnotnull("next")
    sale = F.when(is_sold, F.struct("next", exit_reason.alias("reason")))

    entry_bar = F.col("entry")
    exit_bar = F.coalesce("sale.next", "last")
    entry_price, exit_price = (
        fill["adjclose"].cast("double") for fill in (entry_bar, exit_bar)
    )
    return (
        with_rolling_totals(bars.filter(price > 0), "adjclose", [fast, slow])
        .withColumn("rising", (F.col(f"count_{slow}") == slow) & fast_above_slow)
        .withColumns(
            {
                "held": previous(is_rising),
                "next": F.lead(bar).over(symbol_date_window()),
            }
        )
        .withColumn("trend", F.count_if(~F.col("held")).over(cumulative_window()))
        .filter("held")
        .withColumn("peak", F.max(price).over(trade_window))
        .groupBy(*trade_key)
        .agg(
            F.min(bar).alias("entry"),
            F.min(sale).alias("sale"),
            F.max(bar).alias("last"),
        )
        .select(
            "symbol",
            entry_bar["date"].alias("entry_date"),
            entry_bar["adjclose"].alias("entry_price"),
            exit_bar["date"].alias("exit_date"),
            exit_bar["adjclose"].alias("exit_price"),
            F.coalesce("sale.reason", F.lit("open")).alias("exit_reason"),
            growth(exit_price, entry_price).alias("trade_return"),
        )
    )
