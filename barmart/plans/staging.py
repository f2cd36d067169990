"""The staging layer: views over the sources and landing tables for raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.operators.dedup import dedup_bars
from barmart.plans.tables import LOADED_LINES, QUARANTINED_LINES, STAGING_BARS
from barmart.quality.profiling import profile_columns
from barmart.runtime import run_concurrently, materialized
from barmart.schemas import SOURCE_SCHEMAS, STOCK_HISTORY_SCHEMA, VENDOR_SOURCES
from barmart.sources.catalog import Sources
from barmart.sources.lines import LOADED, parse_bar_lines
from barmart.sources.table import Table
from barmart.sources.warehouse import Warehouse

_STAGED_MEASURES = ("open", "high", "low", "close", "adjclose", "volume")


def create_staging_view(sources: Sources, name: str) -> DataFrame:
    """Register a source as the temporary view ``stg_<name>``, without persisting any data.

    Listings and profiles pass through unchanged, including any columns the vendor has added. Bars
    are deduplicated by symbol and date, treating null as a regular key value.
    """
    is_bars = name == "stock_history"
    staged_df = (
        dedup_bars(sources[name], _STAGED_MEASURES) if is_bars else sources.whole(name)
    )
    staged_df.createOrReplaceTempView(f"stg_{name}")
    return staged_df


def stage_sources(sources: Sources) -> dict[str, DataFrame]:
    """Register the three staging views and return their declared columns, keyed by source name."""
    return {
        name: create_staging_view(sources, name).to(SOURCE_SCHEMAS[name])
        for name in VENDOR_SOURCES
    }


def describe_staging(spark: SparkSession, name: str) -> DataFrame:
    """Profile each column of ``stg_<name>``; ``is_declared`` flags those in the source schema."""
    view_name = f"stg_{name}"
    profile_df = profile_columns(spark.table(view_name))
    is_declared = (
        F.col("column_name").isin(SOURCE_SCHEMAS[name].names).alias("is_declared")
    )
    schema_cols = profile_df.columns[:3]
    count_cols = profile_df.columns[3:]
    return profile_df.select(
        F.lit(view_name).alias("view_name"), *schema_cols, is_declared, *count_cols
    )


def bootstrap_staging(sources: Sources, warehouse: Warehouse) -> list[Table]:
    """Create an empty ``stg_<name>`` table with each source's schema, unless it already exists."""
    return [
        warehouse.table_like(f"stg_{name}", sources.whole(name))
        for name in VENDOR_SOURCES
    ]


def load_bar_lines(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Parse lines into the bar staging table and quarantine those that don't match its schema.

    The staging table holds only bar columns; ``loaded_bar_lines`` maps each bar to its source line.
    Lines already loaded or quarantined are skipped, so reloading a file is idempotent. If a load
    is interrupted between writes, the next load completes it.
    """
    bars_table = warehouse.table(STAGING_BARS)
    loaded_table = warehouse.table(LOADED_LINES)
    if loaded_table.descriptor.read().get("unfinished"):
        loaded_df, staged_df = (
            table.read().select(STOCK_HISTORY_SCHEMA.names)
            for table in (loaded_table, bars_table)
        )
        bars_table.append(loaded_df.exceptAll(staged_df))

    processed_ids_df = get_line_statuses(warehouse).select("line_id")
    is_loaded = F.col("status") == LOADED
    with materialized(
        parse_bar_lines(lines_df.join(processed_ids_df, "line_id", "left_anti"))
    ) as parsed_df:
        loaded_table.descriptor.update(unfinished=True)
        run_concurrently(
            warehouse.spark,
            lambda: loaded_table.append(parsed_df.filter(is_loaded)),
            lambda: warehouse.table(QUARANTINED_LINES).append(
                parsed_df.filter(~is_loaded)
            ),
        )
        bars_table.append(parsed_df.filter(is_loaded))
        loaded_table.descriptor.update(unfinished=False)


def get_line_statuses(warehouse: Warehouse) -> DataFrame:
    """Return every ingested line with its status and, if it was loaded, its parsed values."""
    loaded_df = warehouse.table(LOADED_LINES).read().withColumn("status", F.lit(LOADED))
    quarantined_df = warehouse.table(QUARANTINED_LINES).read()
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "line_id", "status", *STOCK_HISTORY_SCHEMA.names
    )
