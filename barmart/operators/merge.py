"""Source-to-target merges. Each returns a DataFrame that the caller is responsible for writing.

Merges never delete: keys missing from the source remain in the target. Keys must not be null.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import audit_timestamp
from barmart.functions.keys import any_of

INSERT = "insert"
UPDATE = "update"
SAME = "same"
NOT_IN_SOURCE = "absent"


def assert_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails the job on duplicate keys.

    The check shares its shuffle and sort with the downstream join, so it needs no extra pass.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    message = F.concat(
        F.lit("the merge source repeats the key "), F.struct(*keys).cast("string")
    )
    uniqueness_check = F.assert_true(F.col("_copy") == 1, message).isNull()
    return rows.withColumn("_copy", row_number).filter(uniqueness_check).drop("_copy")


def merge_insert_only(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, for the caller to append."""
    unmatched = assert_unique(source, keys).join(target, list(keys), "left_anti")
    return unmatched.select(source.columns)


def scd1_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the source into the target, overwriting existing values even with nulls."""
    target_only_rows = target.join(source, list(keys), "left_anti")
    return target_only_rows.unionByName(assert_unique(source, keys)).select(
        target.columns
    )


def merge_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    run_time: datetime | None = None,
    keep_absent: bool = True,
    rising: Sequence[str] = (),
) -> DataFrame:
    """Upsert new and changed rows, recording each row's outcome in an ``action`` column.

    A new key is an ``insert``. An existing key that differs in any source column is an ``update``
    and takes all source values, including nulls. Only inserts and updates set ``load_time`` to
    ``run_time``, if the target has that column. Unchanged rows are ``same``. Keys missing from the
    source are ``absent``, or dropped if ``keep_absent`` is false. Target-only columns, such as an
    ID, keep their values and are null on inserted rows. Columns in ``rising`` never decrease: they
    take the source value only if it is greater.
    """
    source_aliases = {
        name: f"_new_{name}" for name in source.columns if name not in keys
    }
    existing = target.withColumn("_stored", F.lit(True))
    incoming = (
        assert_unique(source, keys)
        .withColumnsRenamed(source_aliases)
        .withColumn("_sent", F.lit(True))
    )

    new_values = {
        name: F.greatest(name, alias) if name in rising else F.col(alias)
        for name, alias in source_aliases.items()
    }
    has_changed = any_of(
        ~F.col(name).eqNullSafe(value) for name, value in new_values.items()
    )
    action = (
        F.when(F.col("_stored").isNull(), INSERT)
        .when(F.col("_sent").isNull(), NOT_IN_SOURCE)
        .when(has_changed, UPDATE)
        .otherwise(SAME)
    )
    if "load_time" in target.columns:
        new_values["load_time"] = audit_timestamp(run_time)
    is_upserted = is_inserted_or_updated()
    merged_columns = {
        name: F.when(is_upserted, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return (
        existing.join(incoming, list(keys), "full" if keep_absent else "right")
        .withColumn("action", action)
        .withColumns(merged_columns)
        .select(*target.columns, "action")
    )


def is_inserted_or_updated() -> Column:
    """Return a predicate matching rows that :func:`merge_changed` inserted or updated."""
    return F.col("action").isin(INSERT, UPDATE)
