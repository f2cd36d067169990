"""Shared helpers for column expressions, temporary column names and staging DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.runtime import new_temp_path, create_directory, materialize, qualify_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element lambda evaluation."""
    return F.transform(F.array(value), body)[0]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is not null and has no null or non-finite elements."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add each of its fields as a column."""
    temp_name = unique_column_name(df, "_fields")
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def stage_to_disk(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with shuffles_freed(df.sparkSession):
        return materialize(df, compression="zstd")


def mounted_scratch_folder(spark: SparkSession) -> str | None:
    """Create a scratch directory on shared storage if tasks can access it as a local mount."""
    path = qualify_path(spark, new_temp_path(spark))
    if path.startswith("file:") and create_directory(spark, path):
        return path.removeprefix("file:")
    return None


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block as soon as it finishes.

    Spark otherwise keeps them until garbage collection, so a multi-step job would need enough
    local disk for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
