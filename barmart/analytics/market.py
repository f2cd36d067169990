"""Market-wide analytics: top movers, breadth, momentum and turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import month_key
from barmart.functions.decimals import rounded_growth
from barmart.functions.prices import growth, traded_value
from barmart.functions.trading_days import TradingCalendar
from barmart.operators.dedup import (
    drop_null_keys,
    get_consistent_columns,
    get_consistent_rows,
)
from barmart.operators.metrics import previous, with_rolling_totals
from barmart.operators.ranking import with_running_count

TOP_MOVERS = 10
BREADTH_WINDOW_SIZE = 30
MOMENTUM_MONTHS = 3

_ROLLUP_COLUMNS = ("exchange", "sector", "year", "quarter")


def top_movers(
    bars: DataFrame, listings: DataFrame, top_n: int = TOP_MOVERS
) -> DataFrame:
    """Return the top open-to-close gainers and losers per day and exchange.

    Spark applies the rank limit in each task before the shuffle, so only candidate rows are
    shuffled, even for a large exchange.
    """
    change = F.col("change_pct")
    # The double preserves the decimal's order and sorts much faster; the decimal breaks ties.
    sort_keys = {"rough_size": F.abs(change).cast("double"), "size": F.abs(change)}
    rank_window = Window.partitionBy("date", "exchange", "gains").orderBy(
        *map(F.desc, sort_keys), "symbol"
    )
    return (
        bars.filter("open > 0 AND close > 0")
        .join(_get_exchange_listings(listings), "symbol")
        .withColumn("change_pct", rounded_growth(F.col("close"), F.col("open")))
        .withColumns({"gains": change > 0, **sort_keys})
        .withColumn("rank", F.row_number().over(rank_window))
        .filter((F.col("rank") <= top_n) & (change != 0))
        .withColumn("side", F.when(F.col("gains"), "gainer").otherwise("loser"))
        .select(
            "date", "exchange", "side", "rank", "symbol", "name", "close", "change_pct"
        )
    )


def market_breadth(
    bars: DataFrame, listings: DataFrame, window_size: int = BREADTH_WINDOW_SIZE
) -> DataFrame:
    """Count advancers and decliners per exchange and day, and compute the advance-decline line."""
    close = F.col("close")
    prev_close = F.col("last_close")
    closes = bars.filter(close > 0).withColumn("last_close", previous(close))
    is_above_average = close * F.col(f"count_{window_size}").cast("int") > F.col(
        f"sum_{window_size}"
    )
    exchange_window = Window.partitionBy("exchange").orderBy("date")
    return (
        with_rolling_totals(closes, "close", [window_size])
        .join(_get_exchange_listings(listings), "symbol")
        .groupBy("exchange", "date")
        .agg(
            F.count_if(close > prev_close).alias("advancers"),
            F.count_if(close < prev_close).alias("decliners"),
            F.count_if(close == prev_close).alias("unchanged"),
            F.count_if(is_above_average).alias("above_average"),
        )
        .withColumn(
            "advance_decline",
            F.sum(F.expr("advancers - decliners")).over(exchange_window),
        )
    )


def momentum_deciles(
    raw_bars: DataFrame, lookback_months: int = MOMENTUM_MONTHS
) -> DataFrame:
    """Bucket symbols into monthly deciles by trailing return and report their next-month returns.

    Accepts raw bars. The month-end price is taken from the maximum (date, price) struct, so a
    single aggregation both deduplicates the bars and downsamples them to months.
    """
    date_col, price = F.col("date"), F.col("price")
    month_ends = (
        drop_null_keys(raw_bars)
        .filter("adjclose > 0")
        .groupBy("symbol", month_key(date_col).alias("month"))
        .agg(F.max(F.struct(date_col, "adjclose")).alias("last"))
        .select("symbol", "month", "last.date", F.col("last.adjclose").alias("price"))
    )
    month_window = Window.partitionBy("symbol").orderBy("serial")

    def get_price_at_offset(month_offset: int) -> Column:
        return F.max(price).over(month_window.rangeBetween(month_offset, month_offset))

    momentum_scores = (
        month_ends.withColumn("serial", F.year(date_col) * 12 + F.month(date_col))
        .withColumns(
            {
                "past": get_price_at_offset(-lookback_months),
                "next": get_price_at_offset(1),
            }
        )
        .dropna(subset=["past"])
        .select(
            "symbol",
            "month",
            rounded_growth(price, F.col("past")).alias("score"),
            growth(F.col("next"), price).alias("next_return"),
        )
    )
    return (
        with_running_count(momentum_scores, ["month"], ["score", "symbol"])
        .groupBy(
            "month", F.expr("int(10 * rows_before DIV group_rows) + 1").alias("decile")
        )
        .agg(
            F.count("*").alias("symbol_count"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count("next_return").alias("next_count"),
            F.avg("next_return").alias("next_return"),
        )
    )


def turnover_rollup(
    bars: DataFrame, listings: DataFrame, profiles: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Roll up traded value by exchange, sector, year and quarter.

    ``level`` is the number of grouping columns in the row's grouping set. Bars are pre-aggregated
    to one row per symbol and quarter before the joins and the rollup's row expansion.
    """
    date_col = F.col("date")
    quarterly_totals = (
        bars.filter(calendar.is_trading_day(date_col))
        .select(
            "symbol",
            date_col,
            traded_value(F.col("close"), F.col("volume")).alias("value"),
        )
        .repartition("symbol")
        .groupBy(
            "symbol",
            F.year(date_col).alias("year"),
            F.quarter(date_col).alias("quarter"),
        )
        .agg(F.count("*").alias("bars"), F.sum("value").alias("value"))
    )
    return (
        quarterly_totals.join(
            get_consistent_rows(listings).select("symbol", "exchange"), "symbol"
        )
        .join(get_consistent_columns(profiles, ["sector"]), "symbol")
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            (len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("bars").alias("bar_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("value").alias("turnover"),
        )
        .select("level", *_ROLLUP_COLUMNS, "bar_count", "symbol_count", "turnover")
    )


def _get_exchange_listings(listings: DataFrame) -> DataFrame:
    return get_consistent_rows(listings).dropna(subset=["exchange"])
