"""Resolve logical source names to DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmart.functions.trading_days import TradingCalendar
from barmart.schemas import (
    SOURCE_SCHEMAS,
    STOCK_HISTORY_SCHEMA,
    TIMESTAMP,
    VENDOR_SOURCES,
)

Location = str | DataFrame

_TEXT_FORMATS = ("csv", "json")


@dataclass(frozen=True)
class Sources:
    """Maps each source name to a path (any string with a slash), a catalog table or a DataFrame.

    ``sources[name]`` returns the source with its declared schema, dropping any extra columns. Paths
    are read as ``file_format`` with ``options``.
    """

    spark: SparkSession
    locations: Mapping[str, Location]
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        file_format: str = "parquet",
        **options: str,
    ) -> "Sources":
        """Create sources located at ``<data_dir>/<name>.<file_format>``."""
        locations = {
            name: f"{data_dir}/{name}.{file_format}" for name in SOURCE_SCHEMAS
        }
        return cls(spark, locations, file_format, options)

    def __getitem__(self, name: str) -> DataFrame:
        location = self._location(name)
        if _is_path(location):
            return self._load(location, SOURCE_SCHEMAS[name])
        return self.whole(name).to(SOURCE_SCHEMAS[name])

    def whole(self, name: str) -> DataFrame:
        """Read a source with its actual schema instead of the declared one.

        CSV and JSON files have no embedded schema, so they are still read with the declared one.
        """
        location = self._location(name)
        if not _is_path(location):
            return self.spark.table(location) if isinstance(location, str) else location
        return (
            self[name]
            if self.file_format in _TEXT_FORMATS
            else self._load(location, None)
        )

    def _location(self, name: str) -> Location:
        if name not in self.locations or name not in SOURCE_SCHEMAS:
            configured_names = sorted(self.locations.keys() & SOURCE_SCHEMAS.keys())
            raise KeyError(
                f"no source named {name!r}; the configured ones are {configured_names}"
            )
        return self.locations[name]

    def _load(self, path: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(path, self.file_format, schema, **self.options)

    def replacing(self, **locations: Location) -> "Sources":
        """Return a copy with the given source locations overridden."""
        return replace(self, locations={**self.locations, **locations})

    def vendor_tables(self) -> dict[str, DataFrame]:
        """Return the bars, listings and profiles, keyed by source name."""
        return {name: self[name] for name in VENDOR_SOURCES}

    def calendar(self) -> TradingCalendar:
        """Return the trading calendar, using default holidays if no holiday table is configured."""
        if "market_holidays" not in self.locations:
            return TradingCalendar()
        return TradingCalendar.from_table(self["market_holidays"])

    def delivered_bars(self) -> DataFrame:
        """Return the feed projected to the ``stock_history`` columns."""
        return self["bar_feed"].select(STOCK_HISTORY_SCHEMA.names)

    def all_bars(self) -> DataFrame:
        """Return the union of the raw history and feed rows."""
        return self["stock_history"].unionByName(self.delivered_bars())

    def caught_up(self) -> "Sources":
        """Return the vendor sources with the entire feed and the latest extracts applied."""
        return self.replacing(
            stock_history=self.all_bars(),
            symbols=get_latest_extract(self["symbol_extracts"]),
            company_profile=get_latest_extract(self["profile_extracts"]),
        )


def _is_path(location: Location) -> bool:
    return isinstance(location, str) and "/" in location


def filter_latest_extract_rows(extracts_df: DataFrame) -> DataFrame:
    """Filter to the latest ``extracted_at``, using a literal to allow predicate pushdown."""
    max_extracted_at = extracts_df.agg(F.max("extracted_at").cast("string")).first()[0]
    return extracts_df.filter(
        F.col("extracted_at") == F.lit(max_extracted_at).cast(TIMESTAMP)
    )


def get_latest_extract(extracts_df: DataFrame) -> DataFrame:
    """Return the latest extract, dropping ``extracted_at`` to match the source schema."""
    return filter_latest_extract_rows(extracts_df).drop("extracted_at")


def get_first_delivery(feed_df: DataFrame) -> DataFrame:
    """Return the feed rows with the earliest arrival date."""
    arrival_date = F.col("arrived_at").cast("date")
    return feed_df.filter(
        arrival_date == F.lit(feed_df.agg(F.min(arrival_date)).first()[0])
    )
