"""Daily full refresh. The company snapshot is the only state carried between runs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from barmart.functions.dates import resolve_run_time
from barmart.operators.history import scd2_snapshot
from barmart.plans.marts import (
    FACT_TABLE_NAME,
    MART_NAMES,
    build_marts,
    get_company_states,
    dim_company_profile,
    get_extract_states,
)
from barmart.plans.records import write_quality_report, set_aside_conflicts
from barmart.plans.staging import stage_sources
from barmart.plans.tables import COMPANY_SNAPSHOT
from barmart.quality.checks import run_checks
from barmart.quality.declared import MART_CHECKS, SOURCE_CHECKS
from barmart.runtime import run_concurrently, materialized
from barmart.schemas import TRACKED_COLUMNS
from barmart.sources.catalog import Sources
from barmart.sources.specs import BY_YEAR, CURRENT, TableSpec
from barmart.sources.stored import TableReader
from barmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RebuildResult:
    """The published marts, keyed by table name, and the data quality check results."""

    marts: dict[str, DataFrame]
    source_checks: list[Row]
    mart_checks: list[Row]


def refresh_full(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    strict: bool = False,
) -> RebuildResult:
    """Validate and stage the sources, snapshot the companies, then rebuild and validate the marts.

    By default, failed checks are only logged and recorded in ``check_results``. If ``strict``, the
    marts are published only after all source and mart checks pass (write-audit-publish), so a
    failed check leaves the last good tables in place.

    Raises:
        ChecksFailed: If ``strict`` and any check fails. The message lists the failed checks.
    """
    run_time = resolve_run_time(run_time)
    staged = stage_sources(sources)
    calendar = sources.calendar()
    check_sources = partial(run_checks, SOURCE_CHECKS, sources.vendor_tables(), strict)

    def rebuild() -> list[Row]:
        existing = warehouse.table(COMPANY_SNAPSHOT).resume_history()
        states = get_company_states(staged["company_profile"], run_time)
        with materialized(
            scd2_snapshot(existing, states, "symbol", TRACKED_COLUMNS)
        ) as snapshot:
            marts = build_marts(staged, snapshot, calendar)
            publish = partial(_publish_marts, warehouse, staged, snapshot, run_time)
            if not strict:
                publish(marts)
                return run_checks(MART_CHECKS, read_marts(warehouse))
            with materialized(marts[FACT_TABLE_NAME]) as fact:
                results = run_checks(
                    MART_CHECKS, marts | {FACT_TABLE_NAME: fact}, strict
                )
                publish(marts | {FACT_TABLE_NAME: fact})
                return results

    if strict:
        source_checks = check_sources()
        mart_checks = rebuild()
    else:
        source_checks, mart_checks = run_concurrently(
            warehouse.spark, check_sources, rebuild
        )
    write_quality_report(
        warehouse, "check_results", source_checks + mart_checks, run_time
    )
    return RebuildResult(read_marts(warehouse), source_checks, mart_checks)


def read_marts(warehouse: TableReader) -> dict[str, DataFrame]:
    """Read the most recently published marts, keyed by table name."""
    marts = {name: warehouse.read(name) for name in MART_NAMES}
    return marts | {FACT_TABLE_NAME: marts[FACT_TABLE_NAME].drop(BY_YEAR.column)}


def snapshot_companies(warehouse: Warehouse, states: DataFrame) -> DataFrame:
    """Merge ``states`` into the SCD2 company snapshot and return the updated table."""
    table = warehouse.table(COMPANY_SNAPSHOT)
    current = table.resume_history([CURRENT])
    with materialized(
        scd2_snapshot(current, states, "symbol", TRACKED_COLUMNS)
    ) as versions:
        table.store_versions(versions)
    return table.read()


def load_profile_extracts(
    warehouse: Warehouse, extracts: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Apply dated profile extracts to the snapshot in one pass and overwrite the company dimension."""
    run_time = resolve_run_time(run_time)
    keys = ["symbol", "extracted_at"]
    tracked_attributes = extracts.select(*keys, *TRACKED_COLUMNS)
    snapshot, _ = run_concurrently(
        warehouse.spark,
        lambda: snapshot_companies(warehouse, get_extract_states(extracts)),
        lambda: set_aside_conflicts(
            warehouse, "profile_extracts", tracked_attributes, run_time, keys
        ),
    )
    return warehouse.replace("dim_company_profile", dim_company_profile(snapshot))


def _publish_marts(
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    snapshot: DataFrame,
    run_time: datetime,
    marts: Mapping[str, DataFrame],
) -> None:
    """Write the fact before the dimensions, so a failed fact write leaves the old marts consistent."""
    dimensions = dict(marts)
    fact = dimensions.pop(FACT_TABLE_NAME)
    fact_table = warehouse.table(
        TableSpec(FACT_TABLE_NAME, fact.schema, partitioning=BY_YEAR)
    )
    fact_table.add_missing_columns()
    run_concurrently(
        warehouse.spark,
        partial(fact_table.overwrite, fact),
        *(
            partial(set_aside_conflicts, warehouse, name, staged[name], run_time)
            for name in ("symbols", "company_profile")
        ),
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table(COMPANY_SNAPSHOT).store_versions, snapshot),
        *(partial(warehouse.replace, name, df) for name, df in dimensions.items()),
    )
