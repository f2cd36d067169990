"""Bar version history with validity intervals, for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import audit_timestamp
from barmart.operators.dedup import dedup_max, drop_null_keys
from barmart.plans.tables import BAR_VERSIONS
from barmart.schemas import BAR_KEY, MEASURES
from barmart.sources.catalog import Sources
from barmart.sources.stored import TableReader
from barmart.sources.warehouse import Warehouse


def bar_versions(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return each bar's initial version, plus a new one whenever the feed increases a measure.

    Historical rows are valid from the start, so their ``known_from`` is null. Rows with the same
    arrival time are merged, and duplicates or lower values do not create a version. Windows are
    partitioned by bar key rather than by symbol.
    """
    bars_df = drop_null_keys(feed_df.unionByName(history_df, allowMissingColumns=True))
    arrival_window = Window.partitionBy(*BAR_KEY).orderBy("arrived_at")
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    measures = F.struct(*MEASURES)
    known_to = F.lead("arrived_at").over(arrival_window)
    return (
        dedup_max(bars_df, [*BAR_KEY, "arrived_at"], MEASURES)
        .withColumns({name: F.max(name).over(cumulative_window) for name in MEASURES})
        .withColumn("opens", ~measures.eqNullSafe(F.lag(measures).over(arrival_window)))
        .filter("opens")
        .select(
            *BAR_KEY,
            F.row_number().over(arrival_window).alias("version"),
            *MEASURES,
            F.col("arrived_at").alias("known_from"),
            known_to.alias("known_to"),
            known_to.isNull().alias("is_current"),
        )
    )


def write_bar_versions(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the bar versions table from the history and feed, and return its contents."""
    table = warehouse.table(BAR_VERSIONS)
    table.overwrite(bar_versions(sources["stock_history"], sources["bar_feed"]))
    return table.read()


def read_bars_as_of(warehouse: TableReader, as_of: datetime) -> DataFrame:
    """Return the bars valid at ``as_of`` by filtering the stored versions."""
    as_of_ts = audit_timestamp(as_of)
    known_from = F.col("known_from")
    known_to = F.col("known_to")
    is_valid = (known_from.isNull() | (known_from <= as_of_ts)) & (
        known_to.isNull() | (as_of_ts < known_to)
    )
    return (
        warehouse.read(BAR_VERSIONS.name).filter(is_valid).select(*BAR_KEY, *MEASURES)
    )
