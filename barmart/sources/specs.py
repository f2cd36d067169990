"""Table specifications and partitioning schemes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmart.functions.dates import date_key, month_key


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the expression that derives it from each row.

    Set ``spans_many`` if a single write covers many partitions. Rows are then rebalanced first so
    that tasks don't each write a small file to every partition. Adaptive query execution splits
    any partition that is too large for one task.
    """

    column: str
    value: Callable[[], Column]
    spans_many: bool = False


def _timestamp_key(column: str) -> Column:
    time_key = F.hour(column) * 10000 + F.minute(column) * 100 + F.second(column)
    return date_key(column).cast("long") * 1000000 + time_key


def run_key(run_time: datetime) -> int:
    """Return the :data:`BY_RUN` partition value for a run."""
    return int(f"{run_time:%Y%m%d%H%M%S}")


CURRENT, CLOSED = 0, 1


def partition_by_current_status(end_column: str) -> Partitioning:
    """Return a partitioning that splits an SCD2 table into ``CURRENT`` and ``CLOSED`` versions."""
    return Partitioning(
        "part", lambda: F.when(F.isnull(end_column), CURRENT).otherwise(CLOSED)
    )


# For tables that are read and fully overwritten by the same job. A constant partition makes Spark
# swap in the new files at commit instead of deleting the old ones first. Multiple tasks can still
# write to it in parallel.
SINGLE_PARTITION = Partitioning("part", lambda: F.lit(0))
BY_MONTH = Partitioning("month", lambda: month_key("date"), spans_many=True)
BY_DATE_KEY_MONTH = Partitioning(
    "month", lambda: F.floor(F.col("date_key") / 100), spans_many=True
)
BY_YEAR = Partitioning("year", lambda: F.year("date"))
BY_RUN = Partitioning("run", lambda: _timestamp_key("run_time"))
BY_EXTRACT_DAY = Partitioning(
    "extract_day", lambda: date_key("extracted_at"), spans_many=True
)
BY_BATCH = Partitioning("batch", lambda: F.col("batch_id"))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, storage layout and write constraints.

    Attributes:
        key: Columns that identify a row. Also the sort order within files.
        partitioning: The partitioning used for overwrites. Unpartitioned tables are append-only.
        identity: A bigint column whose nulls are filled with new, unique IDs on write.
        required: Non-nullable columns. A null in any of them fails the write.
        widths: Maximum length of each string column in code points, enforced by
            :func:`barmart.operators.conform.conform_rows`.
        defaults: Functions of the run time that ``conform_rows`` uses to fill missing columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    identity: str | None = None
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, Callable[[datetime], Column]] = field(default_factory=dict)

    @property
    def partition_columns(self) -> list[str]:
        """The partition column, if any, which is stored in addition to ``schema``."""
        return [self.partitioning.column] if self.partitioning else []
