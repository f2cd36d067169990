"""Replay streaming jobs from a directory of source tables into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from barmart.sources.catalog import Sources
from barmart.sources.warehouse import Warehouse
from barmart.streaming import extracts


def _create_sources_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, Warehouse]:
    return Sources.in_folder(spark, data_dir), Warehouse.scratch(spark)
