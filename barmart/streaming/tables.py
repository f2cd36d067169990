"""Specifications for the state and output tables of the streaming jobs."""

from pyspark.sql.types import ArrayType

from barmart.operators.metrics import CLOSE_METRIC_COLUMNS
from barmart.plans.tables import COMPANY_ATTRIBUTES, LANDED_FEED
from barmart.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    PRICE,
    QUANTITY,
    STOCK_HISTORY_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
    get_column_types,
)
from barmart.sources.specs import (
    BY_BATCH,
    BY_EXTRACT_DAY,
    BY_MONTH,
    SINGLE_PARTITION,
    TableSpec,
)

UNKEYED_FEED = TableSpec("unkeyed_bar_feed", LANDED_FEED.schema, partitioning=BY_BATCH)

STAGED_BARS = TableSpec(
    "staged_bars",
    schema(
        **get_column_types(STOCK_HISTORY_SCHEMA),
        deliveries=LONG,
        first_arrived_at=TIMESTAMP,
        last_arrived_at=TIMESTAMP,
        batch_id=LONG,
    ),
    key=BAR_KEY,
    partitioning=BY_MONTH,
)

FEED_CHECKS = TableSpec(
    "feed_checks",
    schema(
        hour_start=TIMESTAMP,
        row_count=LONG,
        null_rows=LONG,
        negative_rows=LONG,
        orphan_rows=LONG,
        failed_rows=LONG,
        batch_id=LONG,
    ),
    key=("hour_start",),
    partitioning=SINGLE_PARTITION,
)

LATEST_METRICS = TableSpec(
    "latest_metrics",
    schema(
        symbol=STRING,
        date=DATE,
        close=PRICE,
        **dict.fromkeys(CLOSE_METRIC_COLUMNS, PRICE),
        recent=ArrayType(schema(date=DATE, close=PRICE)),
    ),
    key=("symbol",),
    partitioning=SINGLE_PARTITION,
)

TURNOVER_BARS = TableSpec(
    "turnover_bars",
    schema(
        symbol=STRING,
        date=DATE,
        open=PRICE,
        close=PRICE,
        volume=QUANTITY,
        batch_id=LONG,
    ),
    key=BAR_KEY,
    partitioning=BY_MONTH,
)

SECTOR_TURNOVER = TableSpec(
    "sector_turnover",
    schema(date=DATE, sector=STRING, bar_count=LONG, up_count=LONG, turnover=DOUBLE),
    key=("date", "sector"),
    partitioning=SINGLE_PARTITION,
)


def _build_observations_spec(name: str, attributes: tuple[str, ...]) -> TableSpec:
    state_schema = schema(**dict.fromkeys(attributes, STRING))
    return TableSpec(
        name,
        schema(
            symbol=STRING,
            extracted_at=TIMESTAMP,
            state=state_schema,
            conflicted=BOOLEAN,
            batch_id=LONG,
        ),
        key=("symbol", "extracted_at"),
        partitioning=BY_EXTRACT_DAY,
    )


COMPANY_OBSERVATIONS = _build_observations_spec(
    "company_observations", COMPANY_ATTRIBUTES
)

LISTING_OBSERVATIONS = _build_observations_spec(
    "listing_observations", ("name", "exchange")
)

COMPANY_VERSIONS = TableSpec(
    "company_versions",
    schema(
        symbol=STRING,
        version=INT,
        **dict.fromkeys(COMPANY_ATTRIBUTES, STRING),
        is_current=BOOLEAN,
        effective_date=TIMESTAMP,
        end_date=TIMESTAMP,
    ),
    key=("symbol", "version"),
    partitioning=SINGLE_PARTITION,
)

CURRENT_SYMBOLS = TableSpec(
    "current_symbols",
    schema(
        symbol=STRING,
        name=STRING,
        exchange=STRING,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
    ),
    key=("symbol",),
    partitioning=SINGLE_PARTITION,
)
