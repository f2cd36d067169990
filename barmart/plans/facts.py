"""Daily merge into the incremental fact table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import audit_timestamp, date_key, month_key_from_date
from barmart.operators.dedup import daily_bars, get_consistent_columns
from barmart.operators.joins import join_copartitioned
from barmart.operators.lookback import Lookback, filter_above_watermark
from barmart.operators.merge import merge_changed
from barmart.plans.tables import FACT, FACT_PROFILE_METRICS, FACT_KEY
from barmart.runtime import scratch_scope
from barmart.sizing import is_small
from barmart.sources.table import Table
from barmart.sources.warehouse import Warehouse


class FactLoadPlan(NamedTuple):
    """The fact rows to write and the existing month partitions they replace.

    Only small loads are worth repartitioning by month. Fact rows are twice as wide as the input
    bars, so large loads skip that shuffle and write from the tasks that compute them.
    """

    rows: DataFrame
    months: list[int]
    regroup: bool = True


def with_profile(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``company_id`` and current profile metrics; null unless the symbol has exactly one profile."""
    profile_metrics = get_consistent_columns(profiles, FACT_PROFILE_METRICS).withColumn(
        "company_id", F.col("symbol")
    )
    return join_copartitioned(bars, profile_metrics, "symbol", "left")


def fact_rows(bars: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Map bars and their metrics to fact rows, omitting company columns if ``profiles`` is None."""
    rows = bars.withColumn("date_key", date_key("date")).drop("date")
    return rows if profiles is None else with_profile(rows, profiles)


def ensure_fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table, creating it if needed and adding any missing columns."""
    fact = warehouse.table(FACT)
    fact.add_missing_columns()
    return fact


def read_watermark(fact: Table) -> int:
    """Return the maximum date key, scanning only the latest partition, or 0 if the table is empty."""
    return fact.highest("date_key", fact.partitions()[-1:])


def load_fact(
    fact: Table,
    raw: DataFrame,
    profiles: DataFrame | None,
    run_time: datetime,
    lookback: Lookback = Lookback(),
) -> None:
    """Merge the bars in the restatement window into the fact table, or all bars if it is empty.

    Only the month partitions overlapping the window are read and rewritten.
    """
    with scratch_scope():
        commit_load(fact, plan_load(fact, raw, profiles, run_time, lookback))


def plan_load(
    fact: Table,
    raw: DataFrame,
    profiles: DataFrame | None,
    run_time: datetime,
    lookback: Lookback,
) -> FactLoadPlan:
    """Record the watermark and resolve the lookback for :func:`load_fact`. Writes no fact rows."""
    watermark = _get_run_start_watermark(fact, run_time)
    restated = fact_rows(lookback.restated_bars(raw, watermark), profiles)
    months = fact.partitions(
        since=month_key_from_date(lookback.restated_from(watermark))
    )
    if months:
        merged = merge_changed(fact.read(months), restated, FACT_KEY, run_time)
    else:
        merged = restated.withColumn("load_time", audit_timestamp(run_time))
    return FactLoadPlan(merged, months, regroup=is_small(raw))


def commit_load(fact: Table, plan: FactLoadPlan) -> None:
    """Overwrite the month partitions planned by :func:`plan_load` and mark the load as finished."""
    target = fact if plan.regroup else fact.without_regrouping()
    target.overwrite_partitions(plan.rows, plan.months)
    fact.descriptor.update(load_finished=True)


def _get_run_start_watermark(fact: Table, run_time: datetime) -> int:
    """Return the watermark from when this run, or an earlier unfinished run, first started.

    An attempt that failed while overwriting partitions may already have advanced the watermark.
    A retry must restate the same window, so the watermark is saved to table metadata before writing.
    """
    metadata = fact.descriptor.read()
    run_id = run_time.isoformat()
    is_retry = (
        metadata.get("load_run") == run_id or metadata.get("load_finished") is False
    )
    watermark = metadata["load_mark"] if is_retry else read_watermark(fact)
    fact.descriptor.update(load_run=run_id, load_mark=watermark, load_finished=False)
    return watermark


def append_bars(fact: Table, raw: DataFrame, run_time: datetime) -> None:
    """Append bars above the watermark with their measures only, without rewriting existing files.

    New prices become queryable immediately; the next daily load backfills the remaining columns.
    """
    new_bars = daily_bars(filter_above_watermark(raw, read_watermark(fact)))
    timestamped = fact_rows(new_bars, None).withColumn(
        "load_time", audit_timestamp(run_time)
    )
    fact.append(timestamped, reached=fact.partitions()[-1:])
