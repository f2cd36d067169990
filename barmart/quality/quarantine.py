"""Quarantine rows that fail data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import any_of
from barmart.operators.joins import join_lookup
from barmart.quality.checks import Check, Relationships, RowCheck, Tables
from barmart.quality.declared import BAR_CHECKS, LISTING_CHECKS, PROFILE_CHECKS
from barmart.runtime import run_concurrently, materialize
from barmart.sources.catalog import Sources
from barmart.sources.warehouse import Warehouse

CLEAN_BARS_TABLE = "clean_stock_history"
QUARANTINED_BARS_TABLE = "quarantined_stock_history"


def split_by_checks(
    table_name: str, checks: Sequence[Check], tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid rows, which pass every check, and invalid rows.

    Invalid rows get a ``reasons`` column: a sorted, comma-separated list of the failed checks,
    each formatted as ``column:check``.
    """
    df = tables[table_name]
    columns = tables[table_name].columns
    violations = {}
    for check in checks:
        reason = f"{check.column}:{check.kind}"
        if isinstance(check, RowCheck):
            violations[reason] = check.is_broken()
        else:
            flag_name = f"_broken_{len(violations)}"
            failed_keys_df = check.failing(tables).select(
                check.column, F.lit(True).alias(flag_name)
            )
            df = join_lookup(df, failed_keys_df, [check.column], "left")
            violations[reason] = F.col(flag_name)
    is_invalid = any_of(violations.values())
    reasons = F.concat_ws(
        ",", *(F.when(violations[reason], reason) for reason in sorted(violations))
    )
    invalid_df = df.filter(is_invalid).select(*columns, reasons.alias("reasons"))
    return df.filter(~is_invalid).select(columns), invalid_df


def quarantine_bars(
    sources: Sources, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write raw bars to a clean table and a quarantine table with failure reasons; return both."""
    tables = {name: sources[name] for name in ("stock_history", "symbols")}
    valid_df, invalid_df = split_by_checks("stock_history", BAR_CHECKS, tables)
    clean_df, quarantined_df = run_concurrently(
        sources.spark,
        lambda: warehouse.replace(CLEAN_BARS_TABLE, valid_df),
        lambda: warehouse.replace(QUARANTINED_BARS_TABLE, invalid_df),
    )
    return clean_df, quarantined_df


def clean_sources(sources: Sources) -> Sources:
    """Return the sources without the rows that would fail a strict rebuild.

    Listings are cleaned first so that dropping a listing also drops its bars and profiles.
    """
    tables = sources.vendor_tables()
    listings_df, _ = split_by_checks("symbols", LISTING_CHECKS, tables)
    tables["symbols"] = materialize(listings_df)
    foreign_key_check = Relationships("company_profile", "symbol", parent="symbols")
    (bars_df, _), (profiles_df, _) = run_concurrently(
        sources.spark,
        lambda: split_by_checks("stock_history", BAR_CHECKS, tables),
        lambda: split_by_checks(
            "company_profile", [*PROFILE_CHECKS, foreign_key_check], tables
        ),
    )
    return sources.replacing(
        stock_history=bars_df,
        symbols=tables["symbols"],
        company_profile=materialize(profiles_df),
    )
