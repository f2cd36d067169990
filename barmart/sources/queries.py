"""Example queries that read sources and create tables from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from barmart.schemas import SYMBOLS_SCHEMA
from barmart.sources.catalog import Sources
from barmart.sources.specs import BY_YEAR, TableSpec
from barmart.sources.warehouse import Warehouse


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bars by logical source name, using the declared schema."""
    return Sources.in_folder(spark, data_dir)["stock_history"]


def replaced_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to a table, overwrite it with the history, and read it back."""
    sources = Sources.in_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("raw_bars", sources["bar_feed"])
    return warehouse.replace("raw_bars", sources["stock_history"], BY_YEAR)


def stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from a spec, append the listings and read them back; creation is idempotent."""
    warehouse = Warehouse.scratch(spark)
    spec = TableSpec("listings", SYMBOLS_SCHEMA)
    warehouse.table(spec).append(Sources.in_folder(spark, data_dir)["symbols"])
    return warehouse.table(spec).read()


def stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with the profile schema, load it and read it back; creation is idempotent."""
    warehouse = Warehouse.scratch(spark)
    profiles_df = Sources.in_folder(spark, data_dir)["company_profile"]
    warehouse.table_like("profiles", profiles_df).append(profiles_df)
    return warehouse.table_like("profiles", profiles_df).read()
