"""Type 2 slowly changing dimensions.

Each version is valid over the half-open interval [start, end), and a key's versions have no gaps or
overlaps. Keys deleted from the source remain current. Snapshots must have one row per key and
timestamp, as produced by :func:`barmart.operators.dedup.get_consistent_rows`. Change detection is
null-safe.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import audit_timestamp
from barmart.schemas import TIMESTAMP


def build_scd2_versions(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicates per key in ``valid_from`` order and add ``valid_to``."""
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_columns)
    return (
        snapshots.withColumn(
            "_opens", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("_opens")
        .select(
            key,
            *tracked_columns,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to")
        )
    )


def scd2_snapshot(
    history: DataFrame, snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Merge snapshots taken at ``valid_from`` into a ``valid_from``/``valid_to`` history.

    Any number of snapshots are applied in one pass. Rows no newer than their key's current version
    are ignored, which makes the merge idempotent. Closed versions are never shuffled.
    """
    columns = [key, *tracked_columns, "valid_from"]
    is_current = F.col("valid_to").isNull()
    current = history.filter(is_current).select(*columns, F.lit(True).alias("_stored"))
    incoming = snapshots.select(*columns, F.lit(False).alias("_stored"))

    current_valid_from = F.max(F.when(F.col("_stored"), F.col("valid_from")))
    is_stale = ~F.col("_stored") & (
        F.col("valid_from") <= current_valid_from.over(Window.partitionBy(key))
    )
    timeline = (
        current.unionByName(incoming)
        .withColumn("_stale", is_stale)
        .filter("_stale IS NOT TRUE")
    )
    return history.filter(~is_current).unionByName(
        build_scd2_versions(timeline, key, tracked_columns)
    )


def scd2_close(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Return the dimension with the current versions of changed keys expired at ``run_time``.

    Versions that started at or after ``run_time`` are never expired, so a rerun cannot create an
    empty or inverted interval.
    """
    run_timestamp = audit_timestamp(run_time)
    incoming = snapshot.select(key, F.struct(*tracked_columns).alias("_state"))
    should_expire = (
        F.col("is_current")
        & (F.col("effective_date") < run_timestamp)
        & (F.col("_state") != F.struct(*tracked_columns))
    )
    expiry_updates = {
        "is_current": F.when(should_expire, False).otherwise(F.col("is_current")),
        "end_date": F.when(should_expire, run_timestamp).otherwise(F.col("end_date")),
    }
    return (
        dimension.join(incoming, key, "left")
        .withColumns(expiry_updates)
        .select(dimension.columns)
    )


def scd2_insert(
    dimension: DataFrame, snapshot: DataFrame, key: str, run_time: datetime
) -> DataFrame:
    """Append a version effective at ``run_time`` for each key without a current version."""
    rows_to_insert = snapshot.join(dimension.filter("is_current"), key, "left_anti")
    return dimension.unionByName(build_initial_versions(rows_to_insert, run_time))


def build_initial_versions(snapshot: DataFrame, run_time: datetime) -> DataFrame:
    """Convert snapshot rows to current versions effective at ``run_time``."""
    return snapshot.withColumns(
        {
            "is_current": F.lit(True),
            "effective_date": audit_timestamp(run_time),
            "end_date": F.lit(None).cast(TIMESTAMP),
        }
    )
