"""Validate an existing warehouse without reading sources or modifying tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from barmart.plans.full import read_marts
from barmart.plans.incremental import stored_tables
from barmart.plans.tables import DIM_SYMBOL
from barmart.quality.checks import Check, Tables, build_check_report, run_checks
from barmart.quality.declared import INCREMENTAL_CHECKS, MART_CHECKS
from barmart.sources.stored import TableReader


def build_warehouse_report(warehouse: TableReader) -> DataFrame:
    """Return one row per check: key and length checks if incremental, otherwise mart checks."""
    return build_check_report(*_get_checks_and_tables(warehouse))


def check_warehouse(warehouse: TableReader, strict: bool = False) -> list[Row]:
    """Run the checks in :func:`build_warehouse_report`, log any failures and return all results.

    Raises:
        ChecksFailedError: If ``strict`` is set and any check failed.
    """
    return run_checks(*_get_checks_and_tables(warehouse), strict)


def _get_checks_and_tables(warehouse: TableReader) -> tuple[Sequence[Check], Tables]:
    if warehouse.has(DIM_SYMBOL.name):
        return INCREMENTAL_CHECKS, stored_tables(warehouse)
    return MART_CHECKS, read_marts(warehouse)
