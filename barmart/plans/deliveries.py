"""Append and upsert strategies for incoming bars, each minimizing the data rewritten."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import audit_timestamp, date_key
from barmart.operators.dedup import (
    get_distinct_bar_keys,
    daily_bars,
    dedup_max,
    drop_null_keys,
)
from barmart.operators.joins import bloom_semi_join
from barmart.operators.merge import (
    assert_unique,
    is_inserted_or_updated,
    merge_changed,
    merge_insert_only,
)
from barmart.operators.ranking import assign_surrogate_keys
from barmart.plans.tables import (
    BARS,
    CORRECTED_BARS,
    FACT_IDS,
    FACT_KEY,
    TIMESTAMPED_BARS,
)
from barmart.runtime import materialize, materialized
from barmart.schemas import BAR_KEY, MEASURES
from barmart.sizing import is_small
from barmart.sources.table import COMPRESSION, Table
from barmart.sources.warehouse import Warehouse


def append_new_bars(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Append and return the bars whose keys are not yet in the table. Existing rows are unchanged."""
    table = warehouse.table(BARS)
    inserted = materialize(
        merge_insert_only(table.read(table.partitions_of(bars)), bars, BAR_KEY)
    )
    table.append(inserted)
    return inserted


def upsert_bars_by_max(warehouse: Warehouse, raw_bars: DataFrame) -> list[int]:
    """Upsert raw bars using the column-wise maximum and return the rewritten month partitions.

    Partitions with no inserted or updated rows are not rewritten.
    """
    table = warehouse.table(BARS)
    incoming = daily_bars(raw_bars)
    existing = table.read(table.partitions_of(drop_null_keys(raw_bars)))
    matched = bloom_semi_join(existing, incoming, BAR_KEY)
    combined = dedup_max(matched.unionByName(incoming), BAR_KEY, MEASURES)
    with materialized(
        merge_changed(matched, combined, BAR_KEY).filter(is_inserted_or_updated())
    ) as changes:
        return table.upsert(changes)


def init_timestamped_bars(
    warehouse: Warehouse, bars: DataFrame, run_time: datetime
) -> None:
    """Run the initial load of the table maintained by :func:`upsert_timestamped_bars`."""
    timestamped = assert_unique(bars, BAR_KEY).withColumn(
        "load_time", audit_timestamp(run_time)
    )
    _write_initial_load(warehouse.table(TIMESTAMPED_BARS), timestamped)


def upsert_timestamped_bars(
    warehouse: Warehouse, bars: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert incoming bars, setting ``load_time`` only on new or changed rows.

    Returns the key and ``action`` of every incoming bar. Fails without modifying the table if
    ``bars`` contains duplicate keys.
    """
    table = warehouse.table(TIMESTAMPED_BARS)
    existing = bloom_semi_join(table.read(table.partitions_of(bars)), bars, BAR_KEY)
    merged = merge_changed(existing, bars, BAR_KEY, run_time, keep_absent=False)
    merge_results = materialize(merged, COMPRESSION)
    table.upsert(merge_results.filter(is_inserted_or_updated()))
    return merge_results.select(*BAR_KEY, "action")


def init_corrected_bars(warehouse: Warehouse, bars: DataFrame) -> None:
    """Run the initial load of the table maintained by :func:`apply_corrections`."""
    _write_initial_load(
        warehouse.table(CORRECTED_BARS), bars.withColumn("deliveries", F.lit(0))
    )


def apply_corrections(warehouse: Warehouse, feed: DataFrame) -> None:
    """Overwrite each bar's measures with its latest delivery, even if the values are lower or null.

    The table stores the latest delivery's ``arrived_at`` and ``feed_id``, so batches can be applied
    in any order. This is not idempotent: replaying a batch double-counts its rows in ``deliveries``.
    """
    incoming = drop_null_keys(feed).withColumn("deliveries", F.lit(1))

    def merge_latest(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy(*BAR_KEY)
            .agg(
                F.max(F.struct("arrived_at", "feed_id", *MEASURES)).alias("latest"),
                F.sum("deliveries").alias("deliveries"),
            )
            .select(*BAR_KEY, "latest.*", "deliveries")
        )

    warehouse.table(CORRECTED_BARS).revise(incoming, merge_latest)


def assign_fact_ids(warehouse: Warehouse, raw_bars: DataFrame, run_id: int) -> None:
    """Assign the next consecutive surrogate keys to new bars. Existing ids never change."""
    table = warehouse.table(FACT_IDS)
    fact_keys = get_distinct_bar_keys(raw_bars).withColumn("date_key", date_key("date"))
    with materialized(
        fact_keys.join(table.read(), list(FACT_KEY), "left_anti")
    ) as new_keys:
        keys_with_ids = assign_surrogate_keys(new_keys, table.highest("fact_id"))
        table.append(keys_with_ids.withColumn("run", F.lit(run_id)))


def _write_initial_load(table: Table, bars: DataFrame) -> None:
    """Write the initial load, skipping the repartition for large inputs to avoid another shuffle."""
    target = table if is_small(bars) else table.without_regrouping()
    target.overwrite_partitions(bars)
