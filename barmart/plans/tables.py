"""Specifications for the tables maintained across runs.

The full refresh and the incremental load use some of the same names for different tables, so each
needs its own namespace.
"""

from pyspark.sql import functions as F

from barmart.functions.dates import audit_timestamp
from barmart.operators.metrics import CLOSE_METRIC_COLUMNS
from barmart.schemas import (
    BAR_KEY,
    COMPANY_PROFILE_SCHEMA,
    DATE,
    BOOLEAN,
    INT,
    LONG,
    MEASURE_TYPES,
    PRICE,
    SOURCE_SCHEMAS,
    STOCK_HISTORY_SCHEMA,
    SYMBOLS_SCHEMA,
    STRING,
    TIMESTAMP,
    TRACKED_COLUMNS,
    schema,
    get_column_types,
)
from barmart.sources.specs import (
    BY_BATCH,
    BY_MONTH,
    BY_DATE_KEY_MONTH,
    SINGLE_PARTITION,
    TableSpec,
    partition_by_current_status,
)

FACT_KEY = ("symbol", "date_key")

# Column names of the tracked attributes in the company dimensions.
COMPANY_ATTRIBUTES = (
    "company_name",
    "industry",
    "website",
    "description",
    "ceo",
    "sector",
)

# Profile metrics included in the incremental fact table.
FACT_PROFILE_METRICS = ("beta", "mktcap", "lastdiv", "range", "dcf", "dcfdiff")

COMPANY_SNAPSHOT = TableSpec(
    "snap_company_profile",
    schema(
        symbol=STRING,
        **dict.fromkeys(TRACKED_COLUMNS, STRING),
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
    key=("symbol", "valid_from"),
    partitioning=partition_by_current_status("valid_to"),
)

DIM_SYMBOL = TableSpec(
    "dim_symbol",
    SYMBOLS_SCHEMA,
    key=("symbol",),
    partitioning=SINGLE_PARTITION,
    required=("symbol",),
    widths={"symbol": 16, "name": 256, "exchange": 64},
)

DIM_COMPANY = TableSpec(
    "dim_company_profile",
    schema(
        company_id=STRING,
        symbol=STRING,
        **dict.fromkeys(COMPANY_ATTRIBUTES, STRING),
        is_current=BOOLEAN,
        effective_date=TIMESTAMP,
        end_date=TIMESTAMP,
    ),
    key=("symbol", "effective_date"),
    partitioning=partition_by_current_status("end_date"),
    required=("symbol",),
    widths={
        "symbol": 16,
        "company_name": 512,
        "industry": 64,
        "website": 64,
        "description": 2048,
        "ceo": 64,
        "sector": 64,
        "company_id": 32,
    },
    defaults={
        "is_current": lambda run_time: F.lit(True),
        "effective_date": audit_timestamp,
    },
)

DIM_DATE = TableSpec(
    "dim_date",
    schema(
        date_key=INT,
        full_date=DATE,
        day_of_week=INT,
        day_of_week_name=STRING,
        day_of_month=INT,
        day_of_year=INT,
        week_of_year=INT,
        month_number=INT,
        month_name=STRING,
        quarter=INT,
        year=INT,
        is_trading_day=BOOLEAN,
    ),
    key=("date_key",),
    required=("date_key", "full_date"),
    defaults={"is_trading_day": lambda run_time: F.lit(True)},
)

FACT = TableSpec(
    "fact_stock_history",
    schema(
        fact_id=LONG,
        company_id=STRING,
        symbol=STRING,
        date_key=INT,
        **MEASURE_TYPES,
        **dict.fromkeys(CLOSE_METRIC_COLUMNS, PRICE),
        **{
            name: COMPANY_PROFILE_SCHEMA[name].dataType for name in FACT_PROFILE_METRICS
        },
        load_time=TIMESTAMP,
    ),
    key=FACT_KEY,
    partitioning=BY_DATE_KEY_MONTH,
    identity="fact_id",
    required=FACT_KEY,
    widths={"symbol": 16, "company_id": 64, "range": 64},
    defaults={"load_time": audit_timestamp},
)

FACT_IDS = TableSpec(
    "fact_ids",
    schema(symbol=STRING, date_key=INT, fact_id=LONG, run=INT),
    key=FACT_KEY,
)

BARS = TableSpec(
    "bars", STOCK_HISTORY_SCHEMA, key=BAR_KEY, partitioning=BY_MONTH, required=BAR_KEY
)

TIMESTAMPED_BARS = TableSpec(
    "stamped_bars",
    schema(fact_id=LONG, **get_column_types(STOCK_HISTORY_SCHEMA), load_time=TIMESTAMP),
    key=BAR_KEY,
    partitioning=BY_MONTH,
    identity="fact_id",
    required=BAR_KEY,
)

CORRECTED_BARS = TableSpec(
    "corrected_bars",
    schema(
        **get_column_types(STOCK_HISTORY_SCHEMA),
        feed_id=LONG,
        deliveries=LONG,
        arrived_at=TIMESTAMP,
    ),
    key=BAR_KEY,
    partitioning=BY_MONTH,
    required=BAR_KEY,
)

BAR_VERSIONS = TableSpec(
    "bar_versions",
    schema(
        symbol=STRING,
        date=DATE,
        version=INT,
        **MEASURE_TYPES,
        known_from=TIMESTAMP,
        known_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    key=(*BAR_KEY, "version"),
    partitioning=BY_MONTH,
)

LANDED_FEED = TableSpec(
    "landed_bar_feed",
    schema(**get_column_types(SOURCE_SCHEMAS["bar_feed"]), batch_id=LONG),
    partitioning=BY_BATCH,
)

STAGING_BARS = TableSpec("stg_stock_history", STOCK_HISTORY_SCHEMA)

LOADED_LINES = TableSpec(
    "loaded_bar_lines", schema(line_id=LONG, **get_column_types(STOCK_HISTORY_SCHEMA))
)

QUARANTINED_LINES = TableSpec(
    "quarantined_bar_lines",
    schema(**get_column_types(SOURCE_SCHEMAS["bar_lines"]), status=STRING),
)
