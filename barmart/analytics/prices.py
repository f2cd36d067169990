"""Per-symbol price transformations: resampling, forward fill, ranges and adjustment events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.keys import any_of
from barmart.functions.trading_days import TradingCalendar
from barmart.operators.metrics import symbol_date_window, previous
from barmart.schemas import QUANTITY
from barmart.sizing import repartition_by_keys

GRAINS = ("week", "month", "quarter", "year")
YEAR_SPAN_DAYS = 364

# Ratios of consecutive adjustment factors: the range ignored as rounding, and the split thresholds.
_ROUNDING_BAND = (0.998, 1.002)
_SPLIT_THRESHOLD = 1.25
_REVERSE_SPLIT_THRESHOLD = 0.8


def period_bars(bars: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Resample daily bars to calendar periods. Weeks start on Monday and nulls are ignored.

    Bars are repartitioned by symbol before being exploded by grain, so the exploded rows are
    aggregated without another shuffle.
    """

    def date_if_not_null(column: str) -> Column:
        return F.when(F.isnotnull(column), F.col("date"))

    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grains
    )
    return (
        bars.repartition("symbol")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.max_by("adjclose", date_if_not_null("adjclose")).alias("adjclose"),
            F.count("*").alias("bar_count"),
        )
    )


def fill_trading_days(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Forward-fill prices to one row per trading day between each symbol's first and last close."""
    date_col = F.col("date")
    source_date = F.col("source_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(date_col).over(symbol_date_window()), 1), date_col
    )
    is_filled = source_date < date_col
    return (
        bars.filter(calendar.is_trading_day(date_col) & F.isnotnull("close"))
        .withColumns({"source_date": date_col, "through": fill_end_date})
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("through", source_date))),
        )
        .withColumn("date", F.date_add(source_date, F.col("offset")))
        .filter(calendar.is_trading_day(date_col))
        .select(
            "symbol",
            "date",
            "source_date",
            "close",
            "adjclose",
            F.when(is_filled, F.lit(0).cast(QUANTITY))
            .otherwise(F.col("volume"))
            .alias("volume"),
            is_filled.alias("is_filled"),
        )
    )


def adjustment_events(bars: DataFrame) -> DataFrame:
    """Infer splits and dividends from changes in the ratio of adjusted to unadjusted close."""
    factor_ratio = F.col("step")
    factor = F.col("adjclose").cast("double") / F.col("close").cast("double")
    event_type = (
        F.when(factor_ratio >= _SPLIT_THRESHOLD, "split")
        .when(factor_ratio <= _REVERSE_SPLIT_THRESHOLD, "reverse_split")
        .when(factor_ratio > 1, "dividend")
        .otherwise("other")
    )
    return (
        bars.filter("close > 0 AND adjclose > 0")
        .select("symbol", "date", factor.alias("factor"))
        .withColumn("previous_date", previous("date"))
        .withColumn("step", F.col("factor") / previous("factor"))
        .filter(~factor_ratio.between(*_ROUNDING_BAND))
        .select("symbol", "date", "previous_date", "step", event_type.alias("kind"))
    )


def range_52_week(bars: DataFrame, window_days: int = YEAR_SPAN_DAYS) -> DataFrame:
    """Compute each bar's high and low over the trailing ``window_days``; flag new highs and lows.

    Non-positive prices are ignored. A sliding window would rescan a year of bars for every row, so
    dates are instead bucketed into blocks of ``window_days`` (van Herk, 1992). Each bar's window is
    a suffix of the previous block plus a prefix of its own, and each needs only a running max/min.
    """
    high = F.col("high")
    low = F.col("low")
    from_prev_block = F.col("carried")
    epoch_day = F.unix_date("date")
    positive_prices = bars.select(
        "symbol",
        "date",
        F.when(high > 0, high).alias("high"),
        F.when(low > 0, low).alias("low"),
    )
    exploded_bars = (
        repartition_by_keys(positive_prices, "symbol")
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumn(
            "block", F.floor(epoch_day / window_days) + from_prev_block.cast("int")
        )
        .withColumn("offset", F.pmod(epoch_day, F.lit(window_days)))
    )
    block_window = Window.partitionBy("symbol", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("offset"), from_prev_block)
    prefix_window = block_window.orderBy("offset")
    suffix_extrema = {
        "top": F.max(F.when(from_prev_block, high)).over(suffix_window),
        "bottom": F.min(F.when(from_prev_block, low)).over(suffix_window),
    }
    prior_extrema = {
        "top": F.greatest("top", F.max(high).over(prefix_window)),
        "bottom": F.least("bottom", F.min(low).over(prefix_window)),
    }
    return (
        exploded_bars.withColumns(suffix_extrema)
        .filter(~from_prev_block)
        .withColumns(prior_extrema)
        .select(
            "symbol",
            "date",
            F.greatest("top", high).alias("high_52w"),
            F.least("bottom", low).alias("low_52w"),
            any_of([high > F.col("top")]).alias("is_new_high"),
            any_of([low < F.col("bottom")]).alias("is_new_low"),
        )
    )
