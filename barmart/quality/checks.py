"""Declarative data quality checks.

Nulls fail only :class:`NotNull` and :class:`PrimaryKey`. String comparisons are exact.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barmart.operators.joins import join_lookup
from barmart.runtime import scratch_scope
from barmart.sizing import is_small

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check(ABC):
    """A constraint on one column of a table. Only failures of severity ``error`` can abort a run."""

    kind: ClassVar[str]

    table: str
    column: str
    _: KW_ONLY
    severity: str = ERROR

    @abstractmethod
    def failing(self, tables: Tables) -> DataFrame:
        """Return the constraint violations; the check passes if the result is empty."""


class RowCheck(Check):
    """A check evaluated on each row independently."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows; null is treated as false."""

    def failing(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.is_broken())


class ValueCheck(Check):
    """A check on a column's distinct values, which are pre-aggregated to reduce skew from hot keys."""

    sees_nulls: ClassVar[bool] = False

    def failing(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        grouped = (df if self.sees_nulls else df.dropna(subset=self.column)).groupBy(
            self.column
        )
        return self.offenders(grouped.agg(F.count("*").alias("row_count")), tables)

    @abstractmethod
    def offenders(self, value_counts_df: DataFrame, tables: Tables) -> DataFrame:
        """Filter ``value_counts_df`` to the failing values, each with its ``row_count``."""

    def failure_count(self) -> Column:
        """Return the aggregate over the failing values that is reported as the failure count."""
        return F.count("*")


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null."""

    kind = "not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that the column is at least ``min_value``, or strictly greater if not ``inclusive``."""

    kind = "accepted_range"

    min_value: Any = 0
    inclusive: bool = True

    def is_broken(self) -> Column:
        value = F.col(self.column)
        return value < self.min_value if self.inclusive else value <= self.min_value


@dataclass(frozen=True)
class MaxLength(RowCheck):
    """Check that the string has at most ``limit`` code points."""

    kind = "width"

    limit: int

    def is_broken(self) -> Column:
        return F.length(self.column) > self.limit


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that the column has no duplicates. Failures are counted per distinct value."""

    kind = "unique"

    def failing(self, tables: Tables) -> DataFrame:
        """Return duplicate values, pre-filtering large tables to rows with a duplicate hash."""
        df = tables[self.table].select(self.column).dropna()
        if not is_small(df):
            hashed_df = df.withColumn("_hash", F.xxhash64(self.column))
            duplicate_hashes_df = (
                hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
            )
            df = join_lookup(hashed_df, duplicate_hashes_df, ["_hash"], "left_semi")
        return super().failing({**tables, self.table: df})

    def offenders(self, value_counts_df: DataFrame, tables: Tables) -> DataFrame:
        return value_counts_df.filter(F.col("row_count") > 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that every value is in ``accepted``. Failures are counted per distinct value."""

    kind = "accepted_values"

    accepted: tuple[Any, ...]

    def offenders(self, value_counts_df: DataFrame, tables: Tables) -> DataFrame:
        return value_counts_df.filter(~F.col(self.column).isin(*self.accepted))


@dataclass(frozen=True)
class Relationships(ValueCheck):
    """Check that every value exists in ``parent``, by default in the column of the same name.

    Failures are counted per row.
    """

    kind = "relationships"

    parent: str
    parent_column: str | None = None

    def offenders(self, value_counts_df: DataFrame, tables: Tables) -> DataFrame:
        parent_key = F.col(self.parent_column or self.column).alias(self.column)
        return value_counts_df.join(
            tables[self.parent].select(parent_key).distinct(), self.column, "left_anti"
        )

    def failure_count(self) -> Column:
        return F.coalesce(F.sum("row_count"), F.lit(0))


@dataclass(frozen=True)
class ForeignKey(Relationships):
    """A referential integrity check for a foreign key declared by the warehouse."""

    kind = "foreign"


@dataclass(frozen=True)
class PrimaryKey(ValueCheck):
    """Check that the column is non-null and unique.

    Failures are counted per row, including every occurrence of a duplicate key.
    """

    kind = "primary"
    sees_nulls = True

    def offenders(self, value_counts_df: DataFrame, tables: Tables) -> DataFrame:
        return value_counts_df.filter(F.isnull(self.column) | (F.col("row_count") > 1))

    def failure_count(self) -> Column:
        return F.zeroifnull(F.sum("row_count"))


class ChecksFailedError(Exception):
    """Raised in strict mode when ``error`` checks fail. ``results`` holds their report rows."""

    def __init__(self, results: Sequence[Row]):
        super().__init__(
            "failed checks: "
            + "; ".join(_format_check_result(result) for result in results)
        )
        self.results = list(results)


def build_check_report(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check with its ``failures`` count. A table's row checks share one scan."""
    row_checks_by_table: dict[str, list[RowCheck]] = {}
    result_dfs = []
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks_by_table.setdefault(check.table, []).append(check)
        else:
            result_dfs.append(
                _aggregate_check_results(
                    check.failing(tables), {check: check.failure_count()}
                )
            )
    for table, row_checks in row_checks_by_table.items():
        result_dfs.append(
            _aggregate_check_results(
                tables[table], {c: F.count_if(c.is_broken()) for c in row_checks}
            )
        )
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "passed", F.col("failures") == 0
    )


def run_checks(
    checks: Sequence[Check], tables: Tables, strict: bool = False
) -> list[Row]:
    """Run the checks, log any failures and return one result row per check.

    Raises:
        ChecksFailedError: If ``strict`` is set and a check of severity ``error`` failed.
    """
    with scratch_scope():
        results = sorted(build_check_report(checks, tables).collect())
    failed = [result for result in results if not result.passed]
    if failed:
        logger.warning(
            "failed checks: %s",
            "; ".join(_format_check_result(result) for result in failed),
        )
    errors = [result for result in failed if result.severity == ERROR]
    if strict and errors:
        raise ChecksFailedError(errors)
    return results


def _aggregate_check_results(
    df: DataFrame, failure_counts: Mapping[Check, Column]
) -> DataFrame:
    result_structs = (
        F.struct(
            *map(F.lit, (check.table, check.column, check.kind, check.severity)), count
        )
        for check, count in failure_counts.items()
    )
    return (
        df.agg(F.array(*result_structs).alias("results"))
        .select(F.inline("results"))
        .toDF("table_name", "column_name", "check_name", "severity", "failures")
    )


def _format_check_result(result: Row) -> str:
    return f"{result.table_name}.{result.column_name} {result.check_name} ({result.failures})"
