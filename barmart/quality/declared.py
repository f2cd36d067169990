"""Data quality check definitions for the warehouse's sources, marts and key constraints."""

from barmart.plans.tables import DIM_COMPANY, DIM_SYMBOL, FACT
from barmart.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Relationships,
    Unique,
    MaxLength,
)
from barmart.schemas import MEASURES, STOCK_HISTORY_SCHEMA, SYMBOLS_SCHEMA

BAR_CHECKS = (
    *(NotNull("stock_history", column) for column in STOCK_HISTORY_SCHEMA.names),
    *(AcceptedRange("stock_history", column, min_value=0) for column in MEASURES),
    Relationships("stock_history", "symbol", parent="symbols"),
)

LISTING_CHECKS = (
    Unique("symbols", "symbol"),
    *(NotNull("symbols", column) for column in SYMBOLS_SCHEMA.names),
)

PROFILE_CHECKS = (
    Unique("company_profile", "symbol"),
    NotNull("company_profile", "symbol"),
    NotNull("company_profile", "companyname"),
    AcceptedRange("company_profile", "mktcap", min_value=0),
    AcceptedRange("company_profile", "volavg", min_value=0),
    AcceptedRange("company_profile", "price", min_value=0),
)

SOURCE_CHECKS = (*BAR_CHECKS, *LISTING_CHECKS, *PROFILE_CHECKS)

MART_CHECKS = (
    Unique("dim_company_profile", "company_id"),
    NotNull("dim_company_profile", "company_id"),
    NotNull("dim_company_profile", "symbol"),
    Relationships("dim_company_profile", "symbol", parent="dim_symbols"),
    NotNull("dim_company_profile", "effective_date"),
    NotNull("dim_company_profile", "is_current"),
    AcceptedValues("dim_company_profile", "is_current", accepted=(True, False)),
    Unique("dim_symbols", "symbol"),
    NotNull("dim_symbols", "symbol"),
    Unique("fact_stock_history", "fact_id"),
    NotNull("fact_stock_history", "fact_id"),
    NotNull("fact_stock_history", "company_id"),
    Relationships("fact_stock_history", "company_id", parent="dim_company_profile"),
    NotNull("fact_stock_history", "date"),
)

# Key constraints of the incremental warehouse. Parquet cannot enforce them, so they run as checks.
PRIMARY_KEY_CHECKS = (
    PrimaryKey("dim_symbol", "symbol"),
    PrimaryKey("dim_date", "date_key"),
    PrimaryKey("fact_stock_history", "fact_id"),
)

FOREIGN_KEY_CHECKS = (
    ForeignKey("fact_stock_history", "symbol", parent="dim_symbol"),
    ForeignKey("fact_stock_history", "date_key", parent="dim_date"),
    ForeignKey("fact_stock_history", "company_id", parent="dim_company_profile"),
)

MAX_LENGTH_CHECKS = tuple(
    MaxLength(spec.name, column, limit)
    for spec in (DIM_SYMBOL, DIM_COMPANY, FACT)
    for column, limit in spec.widths.items()
)

INCREMENTAL_CHECKS = (*PRIMARY_KEY_CHECKS, *FOREIGN_KEY_CHECKS, *MAX_LENGTH_CHECKS)
