"""Sector-level indexes, statistics and screens.

Data can be heavily skewed by sector, so these functions avoid processing all of a sector's
companies or bars in a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.analytics.series import clipped_returns
from barmart.functions.decimals import rounded_growth
from barmart.functions.keys import is_filled
from barmart.functions.prices import growth, intraday_return
from barmart.functions.trading_days import TradingCalendar
from barmart.operators.dedup import get_consistent_columns
from barmart.operators.joins import join_lookup
from barmart.operators.ranking import exact_median, with_running_count
from barmart.runtime import materialize

INDEX_BASE = 100
WEIGHT_CAP = 0.05
RETURN_HORIZONS = (30, 90, 365)
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The rank error of an approximate quantile is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 2000


def sector_index(
    bars: DataFrame, profiles: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compound each sector's daily returns into an index, weighted by current market cap."""
    weight = F.col("mktcap").cast("double")
    sector_window = Window.partitionBy("sector").orderBy("date")
    cumulative_growth = F.product(F.col("sector_return") + 1).over(sector_window)
    return (
        clipped_returns(bars.filter(calendar.is_trading_day(F.col("date"))))
        .join(_get_index_constituents(profiles), "symbol")
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("member_count"),
            (F.sum(F.col("daily_return") * weight) / F.sum(weight)).alias(
                "sector_return"
            ),
        )
        .withColumn("index_level", cumulative_growth * INDEX_BASE)
    )


def capped_index_weights(
    profiles: DataFrame, max_weight: float = WEIGHT_CAP
) -> DataFrame:
    """Compute market-cap weights per sector, redistributing any excess over ``max_weight``.

    Sectors with too few constituents to satisfy the limit are equal-weighted. Otherwise, capping
    the m largest constituents leaves a weight of ``1 - m * max_weight`` for the remaining market
    cap, and the scale factor is the maximum of those ratios over m. Fewer than ``1 / max_weight``
    constituents can be capped, so only that many need to be ranked.
    """
    constituents = materialize(_get_index_constituents(profiles))
    market_cap = F.col("mktcap")
    rank = F.col("rank")
    sector_size = F.col("size")
    sector_totals = constituents.groupBy("sector").agg(
        F.sum(market_cap).alias("total"), F.count("*").alias("size")
    )

    rank_window = Window.partitionBy("sector").orderBy(market_cap.desc())
    preceding_total = (
        F.sum(market_cap).over(rank_window.rowsBetween(Window.unboundedPreceding, 0))
        - market_cap
    )
    scale = (1 - (rank - 1) * max_weight) / (F.col("total") - F.col("larger")).cast(
        "double"
    )
    scale_factors = (
        constituents.withColumn("rank", F.row_number().over(rank_window))
        .filter(rank <= math.ceil(1 / max_weight))
        .withColumn("larger", preceding_total)
        .join(sector_totals, "sector")
        .groupBy("sector", "total", "size")
        .agg(F.max(scale).alias("scale"))
    )
    capped_weight = F.least(
        F.lit(max_weight), F.col("scale") * market_cap.cast("double")
    )
    return join_lookup(constituents, scale_factors, ["sector"], "inner").select(
        "symbol",
        "sector",
        (market_cap.cast("double") / F.col("total").cast("double")).alias("raw_weight"),
        F.when(sector_size * max_weight <= 1, 1 / sector_size)
        .otherwise(capped_weight)
        .alias("weight"),
    )


def calendar_seasonality(
    bars: DataFrame, profiles: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Aggregate each sector's open-to-close returns by weekday (Monday is 2) and month of year."""
    date_col, change = F.col("date"), F.col("change")
    sectors = get_consistent_columns(profiles, ["sector"]).filter(is_filled("sector"))
    returns = _compute_intraday_returns(
        bars.filter(calendar.is_trading_day(date_col))
    ).join(sectors, "symbol")
    periods = F.create_map(
        F.lit("weekday"), F.dayofweek(date_col), F.lit("month"), F.month(date_col)
    )
    group_keys = ["sector", "period_type", "period_number"]
    returns_by_period = materialize(returns.drop("symbol")).select(
        "sector", F.explode(periods).alias(*group_keys[1:]), change
    )
    return (
        returns_by_period.groupBy(group_keys)
        .agg(
            F.count("*").alias("bar_count"),
            F.avg(change).alias("mean_return"),
            (F.count_if(change > 0) / F.count("*")).alias("up_share"),
        )
        .join(exact_median(returns_by_period, group_keys, "change"), group_keys)
        .withColumnRenamed("median", "median_return")
        .select(*group_keys, "bar_count", "mean_return", "median_return", "up_share")
    )


def return_quantiles(
    bars: DataFrame, profiles: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate open-to-close return quantiles per sector and year, including the null sector."""
    estimates = F.percentile_approx(
        "change", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        _compute_intraday_returns(bars)
        .join(get_consistent_columns(profiles, ["sector"]), "symbol", "left")
        .groupBy("sector", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("bar_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def company_screen(
    bars: DataFrame, profiles: DataFrame, horizons: Sequence[int] = RETURN_HORIZONS
) -> DataFrame:
    """Return each company's latest price, trailing returns, dividend yield and valuation rank."""
    date_col, close = F.col("date"), F.col("close")

    def get_price_as_of(lookback_days: int) -> Column:
        on_or_before_cutoff = F.datediff("last_date", date_col) >= lookback_days
        return F.max_by(
            F.col("adjclose").cast("double"), F.when(on_or_before_cutoff, date_col)
        )

    trailing_returns = {
        f"return_{days}d": growth(get_price_as_of(0), get_price_as_of(days))
        for days in horizons
    }
    companies = materialize(
        bars.filter("close > 0 AND adjclose > 0")
        .withColumn("last_date", F.max(date_col).over(Window.partitionBy("symbol")))
        .groupBy("symbol", "last_date")
        .agg(
            F.max_by(close, date_col).alias("close"),
            *(expr.alias(name) for name, expr in trailing_returns.items()),
        )
        .join(get_consistent_columns(profiles, ["sector", "lastdiv", "dcf"]), "symbol")
        .select(
            "symbol",
            "sector",
            "last_date",
            "close",
            *trailing_returns,
            (F.col("lastdiv").cast("double") / close.cast("double")).alias(
                "dividend_yield"
            ),
            rounded_growth(F.col("dcf"), close).alias("dcf_upside"),
        )
    )
    rank_keys = ["sector", "dcf_upside"]
    tie_counts = (
        companies.filter(is_filled("sector") & F.isnotnull("dcf_upside"))
        .groupBy(rank_keys)
        .count()
    )
    ranks = with_running_count(
        tie_counts, ["sector"], [F.desc("dcf_upside")], F.col("count")
    ).select(*rank_keys, (F.col("rows_before") + 1).cast("int").alias("upside_rank"))
    return join_lookup(companies, ranks, rank_keys, "left")


def _get_index_constituents(profiles: DataFrame) -> DataFrame:
    companies = get_consistent_columns(profiles, ["sector", "mktcap"])
    return companies.filter(is_filled("sector") & (F.col("mktcap") > 0))


def _compute_intraday_returns(bars: DataFrame) -> DataFrame:
    change = intraday_return(F.col("open"), F.col("close"))
    return bars.filter("open > 0 AND close > 0").select(
        "symbol", "date", change.alias("change")
    )
