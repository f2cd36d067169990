"""Star schema for the full refresh, defined as queries over the staged sources."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.functions.dates import (
    audit_timestamp,
    calendar_parts,
    date_key,
    date_literal,
    format_timestamp,
)
from barmart.functions.keys import surrogate_key
from barmart.functions.prices import intraday_change, intraday_return
from barmart.functions.trading_days import TradingCalendar
from barmart.operators.dedup import get_consistent_columns, get_consistent_rows
from barmart.operators.joins import join_current_version, join_copartitioned
from barmart.operators.metrics import ADJCLOSE_AVERAGE_COLUMNS, with_adjclose_averages
from barmart.plans.tables import COMPANY_ATTRIBUTES
from barmart.schemas import TIMESTAMP, TRACKED_COLUMNS

FACT_TABLE_NAME = "fact_stock_history"
MART_NAMES = ("dim_symbols", "dim_company_profile", "dim_date", FACT_TABLE_NAME)

# Maps source profile metrics to their column names in the full-refresh fact table.
PROFILE_METRIC_ALIASES = {
    "beta": "beta",
    "volavg": "avg_volume",
    "mktcap": "market_cap",
    "lastdiv": "lastdiv",
    "range": "range",
    "changes": "price_change",
    "dcfdiff": "dcfdiff",
    "dcf": "dcf",
}


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one ``full_date`` row per day from ``start_date`` to ``end_date``, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias("full_date")
    )


def build_dim_date(spark: SparkSession, calendar: TradingCalendar) -> DataFrame:
    """Build one row per day in the calendar's range, with date attributes and a trading-day flag."""
    day = F.col("full_date")
    return (
        build_date_spine(spark, calendar.start, calendar.last_day)
        .select(date_key(day).alias("date_key"), day)
        .withColumns(
            calendar_parts(day) | {"is_trading_day": calendar.is_trading_day(day)}
        )
    )


def dim_symbols(listings: DataFrame) -> DataFrame:
    """Build the symbol dimension, unfiltered so that mart checks catch vendor duplicates and nulls."""
    return listings.select("symbol", "name", "exchange")


def company_attribute_columns() -> list[Column]:
    """Return the tracked profile columns, aliased to their company dimension names."""
    return [
        F.col(name).alias(alias)
        for name, alias in zip(TRACKED_COLUMNS, COMPANY_ATTRIBUTES)
    ]


def get_company_states(profiles: DataFrame, run_time: datetime) -> DataFrame:
    """Return each symbol's tracked attributes as of ``run_time``, excluding symbols with conflicts."""
    states = get_consistent_rows(profiles.select("symbol", *TRACKED_COLUMNS))
    return states.withColumn("valid_from", audit_timestamp(run_time))


def get_extract_states(extracts: DataFrame) -> DataFrame:
    """Return the tracked attributes per symbol and extract, excluding conflicting rows."""
    states = extracts.select(
        "symbol", F.col("extracted_at").alias("valid_from"), *TRACKED_COLUMNS
    )
    return get_consistent_rows(states, ["symbol", "valid_from"])


def build_initial_snapshot(profiles: DataFrame, run_time: datetime) -> DataFrame:
    """Build the initial SCD2 company snapshot, with one open version per symbol."""
    return get_company_states(profiles, run_time).withColumn(
        "valid_to", F.lit(None).cast(TIMESTAMP)
    )


def dim_company_profile(snapshot: DataFrame) -> DataFrame:
    """Build the SCD2 company dimension from the snapshot, with a hashed surrogate key per version."""
    valid_from = F.col("valid_from")
    return snapshot.select(
        surrogate_key(F.col("symbol"), format_timestamp(valid_from)).alias(
            "company_id"
        ),
        "symbol",
        *company_attribute_columns(),
        F.isnull("valid_to").alias("is_current"),
        valid_from.alias("effective_date"),
        F.col("valid_to").alias("end_date"),
    )


def get_profile_metrics(profiles: DataFrame) -> DataFrame:
    """Return current metrics for symbols with exactly one profile, using the fact's column names."""
    return get_consistent_columns(profiles, PROFILE_METRIC_ALIASES).withColumnsRenamed(
        PROFILE_METRIC_ALIASES
    )


def star_join(
    bars: DataFrame,
    listings: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Join trading-day bars to symbols with one listing, one profile and a current company version.

    The three per-symbol tables are joined first, so the bars need only one join on symbol. These
    tables grow with the market, so Spark chooses their join strategy by size; only the date
    dimension, with one row per day, is always broadcast.
    """
    return _join_company(
        _filter_trading_days(bars, dates), listings, companies, profiles
    )


def build_full_fact(
    bars: DataFrame,
    listings: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Build the fact: :func:`star_join` plus intraday changes and adjusted-close moving averages.

    Non-trading days are filtered out first to exclude them from the window frames. Company columns
    are joined after the averages, reusing the window's partitioning, so they are never shuffled
    with the bars.
    """
    bars_with_averages = with_adjclose_averages(_filter_trading_days(bars, dates))
    open_price, close = F.col("open"), F.col("close")
    return _join_company(bars_with_averages, listings, companies, profiles).select(
        surrogate_key(F.col("symbol"), F.col("date_key"), F.col("company_id")).alias(
            "fact_id"
        ),
        "symbol",
        "company_id",
        "date_key",
        "date",
        "open",
        "close",
        "high",
        "low",
        "volume",
        "adjclose",
        *PROFILE_METRIC_ALIASES.values(),
        intraday_change(open_price, close).alias("daily_change"),
        intraday_return(open_price, close).alias("daily_change_pct"),
        *ADJCLOSE_AVERAGE_COLUMNS.values(),
    )


def build_marts(
    staged: Mapping[str, DataFrame], snapshot: DataFrame, calendar: TradingCalendar
) -> dict[str, DataFrame]:
    """Build the three dimensions and the fact table, keyed by table name."""
    listings = dim_symbols(staged["symbols"])
    companies = dim_company_profile(snapshot)
    dates = build_dim_date(snapshot.sparkSession, calendar)
    fact = build_full_fact(
        staged["stock_history"], listings, companies, dates, staged["company_profile"]
    )
    return dict(zip(MART_NAMES, (listings, companies, dates, fact)))


def _filter_trading_days(bars: DataFrame, dates: DataFrame) -> DataFrame:
    trading_days = dates.filter("is_trading_day").selectExpr(
        "full_date AS date", "date_key"
    )
    return bars.join(F.broadcast(trading_days), "date")


def _join_company(
    bars: DataFrame, listings: DataFrame, companies: DataFrame, profiles: DataFrame
) -> DataFrame:
    listed_profiles = get_profile_metrics(profiles).join(
        get_consistent_rows(listings), "symbol", "left_semi"
    )
    versions = companies.select("symbol", "company_id", "is_current")
    return join_copartitioned(
        bars, join_current_version(listed_profiles, versions, "symbol"), "symbol"
    )
