"""Data quality checks, audits and reports that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from barmart.operators.dedup import daily_bars
from barmart.operators.history import build_scd2_versions
from barmart.operators.lookback import LookbackMode
from barmart.plans import marts
from barmart.plans.staging import stage_sources
from barmart.quality import (
    conflicts,
    inspection,
    plausibility,
    profiling,
    quarantine,
    reconciliation,
    timeliness,
)
from barmart.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    RowCheck,
    build_check_report,
)
from barmart.quality.declared import BAR_CHECKS, MART_CHECKS, SOURCE_CHECKS
from barmart.runtime import materialize
from barmart.sample_runs import FIRST_RUN_TIME
from barmart.schemas import TRACKED_COLUMNS
from barmart.sources.catalog import Sources
from barmart.sources.stored import TableReader
from barmart.sources.warehouse import Warehouse


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the three raw sources and return the report."""
    return build_check_report(
        SOURCE_CHECKS, Sources.in_folder(spark, data_dir).vendor_tables()
    )


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the marts from an initial rebuild and return the report."""
    sources = Sources.in_folder(spark, data_dir)
    snapshot_df = materialize(
        marts.build_initial_snapshot(sources["company_profile"], FIRST_RUN_TIME)
    )
    mart_tables = marts.build_marts(
        stage_sources(sources), snapshot_df, sources.calendar()
    )
    checked_columns = sorted(
        {check.column for check in MART_CHECKS if check.table == marts.FACT_TABLE_NAME}
    )
    fact_df = materialize(mart_tables[marts.FACT_TABLE_NAME].select(checked_columns))
    return build_check_report(
        MART_CHECKS, mart_tables | {marts.FACT_TABLE_NAME: fact_df}
    )


def bars_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw bars that fail not-null checks, with those failures listed in ``reasons``."""
    return _get_failing_bars(NotNull, Sources.in_folder(spark, data_dir))


def bars_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw bars that fail range checks, with those failures listed in ``reasons``."""
    return _get_failing_bars(AcceptedRange, Sources.in_folder(spark, data_dir))


def _get_failing_bars(check_type: type[RowCheck], sources: Sources) -> DataFrame:
    checks = [check for check in BAR_CHECKS if isinstance(check, check_type)]
    tables = {"stock_history": sources["stock_history"]}
    _, invalid_df = quarantine.split_by_checks("stock_history", checks, tables)
    return invalid_df


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the accepted-values check on the company dimension built from all extracts."""
    states_df = marts.get_extract_states(
        Sources.in_folder(spark, data_dir)["profile_extracts"]
    )
    company_dim_df = marts.dim_company_profile(
        build_scd2_versions(states_df, "symbol", TRACKED_COLUMNS)
    )
    checks = [check for check in MART_CHECKS if isinstance(check, AcceptedValues)]
    return build_check_report(checks, {"dim_company_profile": company_dim_df})


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate symbols in the listings or profiles and report how their rows differ."""
    sources = Sources.in_folder(spark, data_dir)
    tables = {name: sources[name] for name in ("symbols", "company_profile")}
    return conflicts.find_duplicate_symbols(tables)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bar and profile symbols that have no listing, and suggest a likely match for each."""
    sources = Sources.in_folder(spark, data_dir)
    child_tables = {
        name: sources[name] for name in ("stock_history", "company_profile")
    }
    return conflicts.find_orphan_symbols(child_tables, sources["symbols"])


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw bars, write the clean and quarantine tables, and return the latter."""
    sources = Sources.in_folder(spark, data_dir)
    _, quarantined_df = quarantine.quarantine_bars(sources, Warehouse.scratch(spark))
    return quarantined_df


def duplicate_bar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bars with conflicting values."""
    return conflicts.find_conflicting_bars(
        Sources.in_folder(spark, data_dir)["stock_history"]
    )


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-symbol differences between the full-rebuild and incremental fact tables."""
    sources = Sources.in_folder(spark, data_dir)
    return reconciliation.reconcile_facts(
        daily_bars(sources["stock_history"]),
        sources["symbols"],
        sources["company_profile"],
        sources.calendar(),
    )


def lookback_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metrics that a reload in date-key mode would change by truncating the lookback."""
    return reconciliation.measure_lookback_drift(
        Sources.in_folder(spark, data_dir)["stock_history"]
    )


def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's arrival delays and how many late rows the daily load would drop."""
    sources = Sources.in_folder(spark, data_dir)
    return timeliness.build_late_bar_report(
        sources["stock_history"], sources["bar_feed"]
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each symbol lags behind the global high-water mark."""
    sources = Sources.in_folder(spark, data_dir)
    history_df = sources["stock_history"]
    listings_df = sources["symbols"]
    return timeliness.measure_source_freshness(
        history_df, listings_df, sources.calendar()
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history relative to the trading calendar."""
    sources = Sources.in_folder(spark, data_dir)
    return timeliness.find_missing_trading_days(
        sources["stock_history"], sources.calendar()
    )


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with inconsistent price ranges, one-day spikes or stale quotes."""
    raw_df = Sources.in_folder(spark, data_dir)["stock_history"]
    return plausibility.find_anomalous_bars(daily_bars(raw_df))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of the raw bars."""
    return profiling.profile_source(Sources.in_folder(spark, data_dir)["stock_history"])


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter symbols by approximate row count across the history and the feed."""
    return profiling.find_heavy_hitter_symbols(
        Sources.in_folder(spark, data_dir).all_bars()
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded in the trailing 7, 30 and 90 days."""
    return profiling.estimate_active_symbols(
        Sources.in_folder(spark, data_dir)["stock_history"]
    )
