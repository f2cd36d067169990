"""Queries that apply each column expression to the bars in a source data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.functions.dates import (
    audit_timestamp,
    calendar_parts,
    date_key,
    date_parts,
)
from barmart.functions.decimals import round_cast
from barmart.functions.keys import surrogate_key
from barmart.functions.prices import intraday_change, intraday_return
from barmart.sample_runs import FIRST_RUN_TIME
from barmart.schemas import BAR_KEY, CENTS
from barmart.sources.catalog import Sources


def _read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.in_folder(spark, data_dir)["stock_history"]


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    dated_bars = _read_raw_bars(spark, data_dir).dropna(subset=["date"])
    return dated_bars.groupBy("date").agg(F.count("*").alias("row_count"))


def hashed_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a surrogate key for each distinct symbol and date, including nulls."""
    keys = _read_raw_bars(spark, data_dir).select(*BAR_KEY).distinct()
    return keys.withColumn("bar_id", surrogate_key(F.col("symbol"), date_key("date")))


def bar_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bar date with its integer date key."""
    return _days(spark, data_dir).withColumn("date_key", date_key("date"))


def bar_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bar date with the generated calendar's attributes."""
    return _days(spark, data_dir).withColumns(calendar_parts(F.col("date")))


def bar_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bar date with the incremental date dimension's attributes."""
    return _days(spark, data_dir).withColumns(date_parts(F.col("date")))


def bar_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bar date with a trading day flag."""
    is_open = (
        Sources.in_folder(spark, data_dir).calendar().is_trading_day(F.col("date"))
    )
    return _days(spark, data_dir).withColumn("is_trading_day", is_open)


def intraday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close minus open for each raw bar."""
    change = intraday_change(F.col("open"), F.col("close"))
    return _read_raw_bars(spark, data_dir).select(
        *BAR_KEY, "open", "close", change.alias("daily_change")
    )


def intraday_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bar's intraday change as a fraction of its open."""
    change = intraday_return(F.col("open"), F.col("close"))
    return _read_raw_bars(spark, data_dir).select(
        *BAR_KEY, "open", "close", change.alias("daily_change_pct")
    )


def closes_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bar's close and adjusted close, rounded half away from zero to cents."""
    rounded_closes = (
        round_cast(F.col(name), CENTS).alias(name) for name in ("close", "adjclose")
    )
    return _read_raw_bars(spark, data_dir).select(*BAR_KEY, *rounded_closes)


def stamped_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars with a ``load_time`` audit column that is constant for the run."""
    return _read_raw_bars(spark, data_dir).withColumn(
        "load_time", audit_timestamp(FIRST_RUN_TIME)
    )
