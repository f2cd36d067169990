"""Idempotent loads for the incremental warehouse's three dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import date_key, date_parts
from barmart.operators.conform import conform_rows
from barmart.operators.dedup import get_consistent_rows
from barmart.operators.history import scd2_close, scd2_insert
from barmart.operators.lookback import LookbackMode, filter_above_watermark
from barmart.operators.merge import merge_insert_only, scd1_upsert
from barmart.plans.marts import company_attribute_columns
from barmart.plans.records import write_run_results, set_aside_conflicts
from barmart.plans.tables import COMPANY_ATTRIBUTES, DIM_COMPANY, DIM_DATE, DIM_SYMBOL
from barmart.runtime import run_concurrently, materialized
from barmart.sources.specs import CURRENT
from barmart.sources.warehouse import Warehouse


def to_company_rows(profiles: DataFrame) -> DataFrame:
    """Map profiles to the company dimension's columns. ``company_id`` is always the symbol."""
    return profiles.select(
        F.col("symbol").alias("company_id"), "symbol", *company_attribute_columns()
    )


def build_observed_dates(raw_bars: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct bar date, marking each as a trading day."""
    day = F.col("full_date")
    return (
        raw_bars.select(F.col("date").alias("full_date"))
        .filter(day.isNotNull())
        .distinct()
        .select(date_key(day).alias("date_key"), day)
        .withColumns(date_parts(day) | {"is_trading_day": F.lit(True)})
    )


def load_symbols(warehouse: Warehouse, listings: DataFrame, run_time: datetime) -> None:
    """Upsert listings into the symbol dimension (SCD1) and quarantine conflicting rows."""
    table = warehouse.table(DIM_SYMBOL)
    upserted = scd1_upsert(table.read(), get_consistent_rows(listings), DIM_SYMBOL.key)
    run_concurrently(
        warehouse.spark,
        lambda: table.overwrite_partitions(upserted),
        lambda: set_aside_conflicts(warehouse, "symbols", listings, run_time),
    )


def load_companies(
    warehouse: Warehouse, profiles: DataFrame, run_time: datetime
) -> None:
    """Merge profiles into the company dimension (SCD2) and quarantine conflicting rows.

    Current versions are replaced in a single write, so readers never see a company without one.
    """
    table = warehouse.table(DIM_COMPANY)

    def apply_scd2() -> None:
        incoming = get_consistent_rows(to_company_rows(profiles))
        current = table.resume_history([CURRENT])
        closed = scd2_close(current, incoming, "symbol", COMPANY_ATTRIBUTES, run_time)
        with materialized(
            scd2_insert(closed, incoming, "symbol", run_time)
        ) as versions:
            table.store_versions(versions)

    run_concurrently(
        warehouse.spark,
        apply_scd2,
        lambda: set_aside_conflicts(warehouse, "company_profile", profiles, run_time),
    )


def load_dates(
    warehouse: Warehouse, raw_bars: DataFrame, mode: LookbackMode = LookbackMode.ROWS
) -> None:
    """Append new bar dates. In date-key mode, only append those above the dimension's watermark."""
    table = warehouse.table(DIM_DATE)
    if mode == LookbackMode.DATE_KEY:
        raw_bars = filter_above_watermark(raw_bars, table.highest("date_key"))
    table.append(
        merge_insert_only(table.read(), build_observed_dates(raw_bars), ["full_date"])
    )


def conform_companies(
    warehouse: Warehouse, profiles: DataFrame, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Conform profiles to the company dimension's column widths, for consumers that enforce them.

    Returns the stored valid rows and the quarantined rows.
    """
    conformed = conform_rows(to_company_rows(profiles), DIM_COMPANY, run_time)
    is_valid = F.isnull("rejected_for")
    valid_rows = conformed.filter(is_valid).drop("rejected_for")
    accepted, rejected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("conformed_companies", valid_rows),
        lambda: write_run_results(
            warehouse, "rejected_companies", conformed.filter(~is_valid), run_time
        ).read(),
    )
    return accepted, rejected
