"""Entry points that run each market analysis on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from barmart.analytics import (
    comovement,
    issuers,
    market,
    prices,
    risk,
    sectors,
    signals,
    similarity,
    studies,
)
from barmart.operators.dedup import daily_bars
from barmart.plans.changes import detect_company_changes
from barmart.sources.catalog import Sources


def _load_bars_and_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sources]:
    sources = Sources.in_folder(spark, data_dir)
    return daily_bars(sources["stock_history"]), sources


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return prices.period_bars(bars)


def fill_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices over missing trading days."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return prices.fill_trading_days(bars, sources.calendar())


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends from adjusted closes."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return prices.adjustment_events(bars)


def range_52_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 52-week range and flag new highs and lows."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return prices.range_52_week(bars)


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a fast moving average crosses a slow one."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return signals.moving_average_crossovers(bars)


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol's volume far exceeds its trailing median."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return signals.volume_surges(bars)


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return signals.exponential_indicators(bars)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over the last 7, 30 and 90 returns."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return risk.rolling_volatility(bars)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return risk.max_drawdown(bars)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta and report it alongside the vendor's beta."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return risk.market_beta(bars, sources["company_profile"])


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per day and exchange."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return market.top_movers(bars, sources["symbols"])


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers and decliners per exchange and day."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return market.market_breadth(bars, sources["symbols"])


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum deciles and their next-month returns."""
    return market.momentum_deciles(Sources.in_folder(spark, data_dir)["stock_history"])


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded value with subtotals by exchange, sector, year and quarter."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    listings = sources["symbols"]
    profiles = sources["company_profile"]
    return market.turnover_rollup(bars, listings, profiles, sources.calendar())


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a market-cap-weighted index for each sector."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return sectors.sector_index(bars, sources["company_profile"], sources.calendar())


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's capped index weight within its sector."""
    return sectors.capped_index_weights(
        Sources.in_folder(spark, data_dir)["company_profile"]
    )


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sector's returns by weekday and by month."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return sectors.calendar_seasonality(
        bars, sources["company_profile"], sources.calendar()
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail quantiles and the median of returns per sector and year."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return sectors.return_quantiles(bars, sources["company_profile"])


def company_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of screening metrics per company."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return sectors.company_screen(bars, sources["company_profile"])


def company_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's returns with the market's after every change to its profile."""
    sources = Sources.in_folder(spark, data_dir)
    bars = daily_bars(sources.all_bars(), ["adjclose"])
    return studies.event_study(
        bars, detect_company_changes(sources["profile_extracts"])
    )


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades from backtesting a 30/90-bar moving average strategy with trailing stop."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return studies.trend_backtest(bars)


def industry_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within each industry."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return comovement.industry_pair_correlation(bars, sources["company_profile"])


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster strongly correlated symbols within each industry."""
    bars, sources = _load_bars_and_sources(spark, data_dir)
    return comovement.comovement_clusters(bars, sources["company_profile"])


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with near-identical returns across the whole market."""
    bars, _ = _load_bars_and_sources(spark, data_dir)
    return similarity.similar_symbols(bars)


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by issuer using company names and websites from all profile extracts."""
    return issuers.group_symbols_by_issuer(
        Sources.in_folder(spark, data_dir)["profile_extracts"]
    )
