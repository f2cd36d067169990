"""Scale partition counts with input size so that data per task stays bounded as tables grow.

Spark sizes partitions by compressed bytes. Bars expand up to tenfold when sorted or aggregated,
so partitions of the default size spill to disk.
"""

import math
import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barmart.runtime import get_file_size

# Target on-disk input size for each sort or aggregation task.
TARGET_TASK_BYTES = 16 * 2**20

_MAX_SAMPLED_FILES = 64

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

_LOCK = threading.Lock()
_ACTIVE_WRITERS: Counter[SparkSession] = Counter()
_SAVED_SETTINGS: dict[SparkSession, dict[str, str | None]] = {}


def tasks_for(rows: DataFrame) -> int:
    """Estimate the number of tasks needed for ``rows`` from a sample of its input file sizes."""
    files = sorted(rows.inputFiles())
    if not files:
        return 1
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    avg_bytes = sum(
        get_file_size(rows.sparkSession, file) for file in sampled_files
    ) / len(sampled_files)
    return max(math.ceil(avg_bytes * len(files) / TARGET_TASK_BYTES), 1)


def is_small(rows: DataFrame) -> bool:
    """Return whether the input files are so small that avoiding a shuffle is not worthwhile."""
    return tasks_for(rows) == 1


def needs_more_shuffle_partitions(rows: DataFrame) -> bool:
    """Return whether the estimated task count exceeds ``spark.sql.shuffle.partitions``."""
    return tasks_for(rows) > int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def repartition_by_keys(
    rows: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, which must not be skewed, scaling the partition count to the input.

    To co-partition with another DataFrame, pass it as ``like`` so that its size sets the count.
    """
    num_partitions = tasks_for(rows if like is None else like)
    if num_partitions == 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Cap input splits so that they sort in memory, and let joins reuse partitioning by symbol.

    These settings are session-wide, so the original values are restored only after the last
    concurrent write finishes.
    """
    with _LOCK:
        if not _ACTIVE_WRITERS[spark]:
            split_bytes = min(
                _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_CONF)),
                2 * TARGET_TASK_BYTES,
            )
            overrides = {
                _MAX_PARTITION_BYTES_CONF: str(split_bytes),
                _REQUIRE_ALL_CLUSTER_KEYS_CONF: "false",
            }
            _SAVED_SETTINGS[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            _apply_settings(spark, overrides)
        _ACTIVE_WRITERS[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _ACTIVE_WRITERS[spark] -= 1
            if not _ACTIVE_WRITERS[spark]:
                del _ACTIVE_WRITERS[spark]
                _apply_settings(spark, _SAVED_SETTINGS.pop(spark))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``128m`` to bytes."""
    count, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(count) * 1024 ** "bkmgtp".index(unit)
