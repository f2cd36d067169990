"""Reports on bars that are late, stale or missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import date_key
from barmart.functions.trading_days import TradingCalendar
from barmart.operators.dedup import get_distinct_bar_keys, drop_null_keys
from barmart.operators.lookback import RESTATEMENT_DAYS
from barmart.operators.metrics import previous
from barmart.schemas import BAR_KEY


def build_late_bar_report(
    history_df: DataFrame, feed_df: DataFrame, restatement_days: int = RESTATEMENT_DAYS
) -> DataFrame:
    """Summarize by arrival day how an incremental load onto ``history_df`` would handle the feed.

    Each feed row is classified as ``unkeyed``, ``new``, ``restated`` or ``lost``. A ``lost`` row
    predates the restatement window and can only be loaded by a backfill.
    """
    bar_date = F.col("date")
    high_water_mark = F.col("mark")
    load_outcome = (
        F.when(F.isnull("symbol") | bar_date.isNull(), "unkeyed")
        .when(high_water_mark.isNull() | (bar_date > high_water_mark), "new")
        .when(F.datediff(high_water_mark, bar_date) <= restatement_days, "restated")
        .otherwise("lost")
    )
    grouped_feed = feed_df.groupBy(
        *BAR_KEY, F.col("arrived_at").cast("date").alias("arrival_day")
    )
    existing_keys_df = get_distinct_bar_keys(history_df).withColumn(
        "known", F.lit(True)
    )
    return (
        grouped_feed.count()
        .join(existing_keys_df, list(BAR_KEY), "left")
        .withColumn("mark", _max_bar_date(history_df))
        .groupBy("arrival_day", load_outcome.alias("fate"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("known"), F.col("count")).otherwise(0)).alias(
                "known_rows"
            ),
            F.max(F.datediff("arrival_day", bar_date)).alias("max_delay_days"),
        )
    )


def measure_source_freshness(
    history_df: DataFrame, listings_df: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return each symbol's high-water mark and its lag behind the global one in trading days."""
    bar_keys_df = history_df.select(*BAR_KEY, F.lit(False).alias("listed")).distinct()
    listed_df = listings_df.select("symbol", F.lit(True).alias("listed"))
    return (
        bar_keys_df.unionByName(listed_df, allowMissingColumns=True)
        .dropna(subset=["symbol"])
        .groupBy("symbol")
        .agg(
            F.max("listed").alias("in_symbols"),
            F.count("date").alias("bar_days"),
            F.max("date").alias("own"),
        )
        .withColumn("latest", _max_bar_date(history_df))
        .select(
            "symbol",
            "in_symbols",
            "bar_days",
            F.coalesce(date_key("own"), F.lit(0)).alias("high_water_mark"),
            F.coalesce(date_key("latest"), F.lit(0)).alias("global_mark"),
            calendar.days_between(F.col("own"), F.col("latest")).alias(
                "trading_days_behind"
            ),
        )
    )


def find_missing_trading_days(
    history_df: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return each gap of consecutive missing trading days between a symbol's first and last bar."""
    bar_date = F.col("date")
    prev_date = F.col("before")
    dates_between = F.sequence(F.date_add(prev_date, 1), F.date_sub(bar_date, 1))
    return (
        get_distinct_bar_keys(history_df.filter(calendar.is_trading_day(bar_date)))
        .withColumn("before", previous(bar_date))
        .filter(
            F.datediff(bar_date, prev_date)
            > F.when(F.weekday(bar_date) == 0, 3).otherwise(1)
        )
        .withColumn(
            "gap", F.filter(dates_between, lambda day: calendar.is_trading_day(day))
        )
        .filter(F.size("gap") > 0)
        .select(
            "symbol",
            F.array_min("gap").alias("gap_start"),
            F.array_max("gap").alias("gap_end"),
            F.size("gap").alias("missing_days"),
        )
    )


def _max_bar_date(history_df: DataFrame) -> Column:
    return drop_null_keys(history_df).agg(F.max("date")).scalar()
