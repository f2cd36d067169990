"""Entry points that fit each model to a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from barmart.learning import anomalies, factors, forecasts, segments, volatility
from barmart.operators.dedup import daily_bars
from barmart.sources.catalog import Sources


def _read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(Sources.in_folder(spark, data_dir)["stock_history"])


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.in_folder(spark, data_dir)["company_profile"]


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its description."""
    return segments.sector_classifier(_read_profiles(spark, data_dir))


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five groups by volatility, liquidity and price level."""
    return segments.symbol_risk_clusters(_read_daily_bars(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast log volumes for the test period."""
    return forecasts.volume_forecast(_read_daily_bars(spark, data_dir))


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher close for each bar in the test period."""
    return forecasts.next_bar_direction(_read_daily_bars(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors of market returns."""
    return factors.return_factors(_read_daily_bars(spark, data_dir))


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model per symbol and return its parameters and forecast."""
    return volatility.volatility_model(_read_daily_bars(spark, data_dir))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous bars, ranked for review."""
    return anomalies.bar_anomaly_scores(
        _read_daily_bars(spark, data_dir), _read_profiles(spark, data_dir)
    )
