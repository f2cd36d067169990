"""Individual load steps as standalone queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.functions.dates import date_key
from barmart.functions.keys import any_field_differs
from barmart.operators import history, lookback, metrics
from barmart.operators.dedup import daily_bars, drop_null_keys, get_consistent_rows
from barmart.operators.joins import join_current_version
from barmart.plans import marts
from barmart.plans.dimensions import to_company_rows
from barmart.plans.tables import COMPANY_ATTRIBUTES
from barmart.sample_runs import FIRST_RUN_TIME, SECOND_RUN_TIME
from barmart.schemas import BAR_KEY, MEASURES, TRACKED_COLUMNS
from barmart.sources.catalog import Sources, get_latest_extract


def _read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.in_folder(spark, data_dir)["stock_history"]


def keyed_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars with a non-null symbol and date."""
    return drop_null_keys(_read_raw_bars(spark, data_dir))


def distinct_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars with exact duplicates removed."""
    return _read_raw_bars(spark, data_dir).distinct()


def collapsed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one bar per non-null symbol and date, taking the column-wise maximum."""
    return daily_bars(_read_raw_bars(spark, data_dir))


def sorted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars sorted by date and symbol."""
    return collapsed_bars(spark, data_dir).orderBy("date", "symbol")


def trading_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that fall on trading days."""
    calendar = Sources.in_folder(spark, data_dir).calendar()
    return collapsed_bars(spark, data_dir).filter(
        calendar.is_trading_day(F.col("date"))
    )


def unlisted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose symbol has no matching listing."""
    listed_symbols = (
        Sources.in_folder(spark, data_dir)["symbols"].select("symbol").distinct()
    )
    return collapsed_bars(spark, data_dir).join(listed_symbols, "symbol", "left_anti")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's watermark (maximum date key) after the historical load."""
    return lookback.high_water_mark(keyed_raw_bars(spark, data_dir))


def deliveries_above_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows dated after the historical load's watermark."""
    feed = Sources.in_folder(spark, data_dir)["bar_feed"]
    return feed.filter(date_key("date") > high_water_mark(spark, data_dir).scalar())


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars and metrics merged when the feed is loaded after the historical load."""
    return _get_restated_bars(spark, data_dir, lookback.LookbackMode.ROWS)


def restated_bars_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`restated_bars`, but using the date-key lookback mode."""
    return _get_restated_bars(spark, data_dir, lookback.LookbackMode.DATE_KEY)


def _get_restated_bars(
    spark: SparkSession, data_dir: str, mode: lookback.LookbackMode
) -> DataFrame:
    watermark = high_water_mark(spark, data_dir).first()[0]
    raw_bars = Sources.in_folder(spark, data_dir).all_bars()
    bars = lookback.Lookback(mode).restated_bars(raw_bars, watermark)
    return bars.select(*BAR_KEY, *MEASURES, *metrics.CLOSE_METRIC_COLUMNS)


def close_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's change from the symbol's previous close."""
    return _select_close_metrics(spark, data_dir, "daily_change")


def close_change_percents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's percentage change from the symbol's previous close."""
    return _select_close_metrics(spark, data_dir, "daily_change_pct")


def close_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-, 30- and 90-bar moving averages of each symbol's close."""
    return _select_close_metrics(
        spark, data_dir, *metrics.CLOSE_AVERAGE_COLUMNS.values()
    )


def _select_close_metrics(
    spark: SparkSession, data_dir: str, *metric_columns: str
) -> DataFrame:
    bars = metrics.with_close_metrics(collapsed_bars(spark, data_dir))
    return bars.select(*BAR_KEY, "close", *metric_columns)


def adjclose_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 7-, 30- and 90-bar adjusted-close moving averages over trading days."""
    bars = trading_day_bars(spark, data_dir).select(*BAR_KEY, "adjclose")
    return metrics.with_adjclose_averages(bars)


def changed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company in both the profiles and the latest extract, flag whether it changed."""
    old_states, new_states = (
        states.select("symbol", F.struct(*COMPANY_ATTRIBUTES).alias(alias))
        for alias, states in zip(("old", "new"), _get_company_states(spark, data_dir))
    )
    is_changed = any_field_differs(F.col("old"), F.col("new"), COMPANY_ATTRIBUTES)
    return old_states.join(new_states, "symbol").select(
        "symbol", is_changed.alias("is_changed")
    )


def closed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial company dimension after the second load closes changed SCD2 versions."""
    old_states, new_states = _get_company_states(spark, data_dir)
    dimension = history.build_initial_versions(old_states, FIRST_RUN_TIME)
    return history.scd2_close(
        dimension, new_states, "symbol", COMPANY_ATTRIBUTES, SECOND_RUN_TIME
    )


def reopened_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`closed_companies` with the second load's new SCD2 versions inserted."""
    _, new_states = _get_company_states(spark, data_dir)
    return history.scd2_insert(
        closed_companies(spark, data_dir), new_states, "symbol", SECOND_RUN_TIME
    )


def _get_company_states(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        get_consistent_rows(to_company_rows(profiles))
        for profiles in _get_profiles_per_run(spark, data_dir)
    ]


def _get_profiles_per_run(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources.in_folder(spark, data_dir)
    return sources["company_profile"], get_latest_extract(sources["profile_extracts"])


def company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 company history after snapshotting the profiles, then the latest extract."""
    old_profiles, new_profiles = _get_profiles_per_run(spark, data_dir)
    initial_snapshot = marts.build_initial_snapshot(old_profiles, FIRST_RUN_TIME)
    return history.scd2_snapshot(
        initial_snapshot,
        marts.get_company_states(new_profiles, SECOND_RUN_TIME),
        "symbol",
        TRACKED_COLUMNS,
    )


def bars_with_current_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each close to the current version of its company, regardless of the bar's date."""
    companies = marts.dim_company_profile(company_snapshot(spark, data_dir))
    bars = join_current_version(collapsed_bars(spark, data_dir), companies, "symbol")
    return bars.select(*BAR_KEY, "close", "company_id", "sector", "effective_date")
