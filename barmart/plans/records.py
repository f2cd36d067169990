"""Per-run audit records: quarantined rows and reported counts.

Records are partitioned by run time, so a retry overwrites only the rows of its own run.
"""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from barmart.functions.dates import audit_timestamp, resolve_run_time
from barmart.operators.dedup import get_conflicting_rows
from barmart.runtime import scratch_scope
from barmart.sources.specs import BY_RUN, TableSpec, run_key
from barmart.sources.table import Table
from barmart.sources.warehouse import Warehouse


def write_run_results(
    warehouse: Warehouse, name: str, rows: DataFrame, run_time: datetime
) -> Table:
    """Overwrite this run's partition of table ``name`` with ``rows`` plus a ``run_time`` column."""
    timestamped_df = rows.withColumn("run_time", audit_timestamp(run_time))
    table = warehouse.table(TableSpec(name, timestamped_df.schema, partitioning=BY_RUN))
    table.overwrite(timestamped_df, [run_key(resolve_run_time(run_time))])
    return table


def write_quality_report(
    warehouse: Warehouse, name: str, report: list[Row], run_time: datetime
) -> None:
    """Persist check or audit results so that trends can be queried across runs."""
    arrow_table = pa.Table.from_pylist([result.asDict() for result in report])
    write_run_results(
        warehouse,
        name,
        warehouse.spark.createDataFrame(arrow_table).coalesce(1),
        run_time,
    )


def set_aside_conflicts(
    warehouse: Warehouse,
    source: str,
    rows: DataFrame,
    run_time: datetime,
    keys: Sequence[str] = ("symbol",),
) -> None:
    """Quarantine rows that share a key but differ in value in the table ``conflicting_<source>``."""
    with scratch_scope():
        write_run_results(
            warehouse,
            f"conflicting_{source}",
            get_conflicting_rows(rows, keys),
            run_time,
        )
