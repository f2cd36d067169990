"""Declared schemas of the vendor tables, and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(18, 8)
QUANTITY = DecimalType(38, 8)
CENTS = DecimalType(38, 2)
WHOLE_NUMBER = DecimalType(38, 0)


def schema(**columns: DataType) -> StructType:
    """Build a schema with all columns nullable so that invalid rows reach the quality checks."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(struct: StructType) -> dict[str, DataType]:
    """Return a mapping of column name to data type, as accepted by :func:`schema`."""
    return {field.name: field.dataType for field in struct}


MEASURE_TYPES = {
    "open": PRICE,
    "high": PRICE,
    "low": PRICE,
    "close": PRICE,
    "volume": QUANTITY,
    "adjclose": QUANTITY,
}

BAR_KEY = ("symbol", "date")
MEASURES = tuple(MEASURE_TYPES)

# Company attributes with SCD Type 2 history. The other profile columns hold current values only.
TRACKED_COLUMNS = ("companyname", "industry", "website", "description", "ceo", "sector")

STOCK_HISTORY_SCHEMA = schema(symbol=STRING, date=DATE, **MEASURE_TYPES)

SYMBOLS_SCHEMA = schema(symbol=STRING, name=STRING, exchange=STRING)

COMPANY_PROFILE_SCHEMA = schema(
    symbol=STRING,
    **dict.fromkeys(TRACKED_COLUMNS, STRING),
    price=PRICE,
    beta=PRICE,
    volavg=WHOLE_NUMBER,
    mktcap=WHOLE_NUMBER,
    lastdiv=PRICE,
    range=STRING,
    changes=PRICE,
    dcf=PRICE,
    dcfdiff=PRICE,
)

SOURCE_SCHEMAS = {
    "stock_history": STOCK_HISTORY_SCHEMA,
    "symbols": SYMBOLS_SCHEMA,
    "company_profile": COMPANY_PROFILE_SCHEMA,
    "bar_feed": schema(
        feed_id=LONG, arrived_at=TIMESTAMP, **get_column_types(STOCK_HISTORY_SCHEMA)
    ),
    "symbol_extracts": schema(
        extracted_at=TIMESTAMP, **get_column_types(SYMBOLS_SCHEMA)
    ),
    "profile_extracts": schema(
        extracted_at=TIMESTAMP, **get_column_types(COMPANY_PROFILE_SCHEMA)
    ),
    "bar_lines": schema(line_id=LONG, file_name=STRING, line=STRING),
    "market_holidays": schema(holiday_date=DATE),
}

# The three sources that every load reads.
VENDOR_SOURCES = ("stock_history", "symbols", "company_profile")
