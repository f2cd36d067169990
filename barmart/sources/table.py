"""An incrementally maintained Parquet table.

Parquet does not support in-place updates, so updates use Spark's dynamic partition overwrite: new
files are staged and swapped in when the job commits. A job can therefore read the partitions it
overwrites, and a failed job leaves them unchanged. The swap is not atomic across partitions, and
concurrent writers are not supported.
"""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barmart.operators.joins import split_by_bloom_filter, bloom_anti_join
from barmart.runtime import find_data_file, exists, create_directory
from barmart.schemas import LONG
from barmart.sizing import is_small, write_settings
from barmart.sources import ddl
from barmart.sources.specs import CLOSED, CURRENT, TableSpec
from barmart.sources.stored import TableMetadata

COMPRESSION = "zstd"


class TableKindMismatchError(Exception):
    """Raised when a write is incompatible with the existing table and could cause data loss."""


class Table:
    """A catalog table that is loaded incrementally by appends or partition overwrites."""

    def __init__(self, name: str, spec: TableSpec, descriptor: TableMetadata):
        self.spark = descriptor.spark
        self.name = name
        self.spec = spec
        self.descriptor = descriptor

    def create_if_absent(self) -> None:
        """Register the table in the catalog, preserving any existing data and schema."""
        metadata = self.descriptor.read()
        if not metadata:
            partition_fields = [
                StructField(name, LONG) for name in self.spec.partition_columns
            ]
            table_schema = StructType([*self.spec.schema, *partition_fields])
            spec_metadata = TableMetadata.entries(
                table_schema, self._partition, maintained=True
            )
            metadata = (self.descriptor.read_or_infer() or spec_metadata) | {
                "maintained": True
            }
            self.descriptor.update(**metadata)
        if self.spark.catalog.tableExists(self.name):
            return

        is_new = create_directory(self.spark, self.descriptor.folder)
        partition = metadata["partition"]
        columns_ddl = ddl.format_column_definitions(
            StructType.fromJson(metadata["schema"])
        )
        partition_ddl = (
            f"PARTITIONED BY ({ddl.quote_identifier(partition)})" if partition else ""
        )
        options = f"partitionOverwriteMode 'dynamic', compression '{COMPRESSION}'"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) "
            f"USING parquet OPTIONS ({options}) {partition_ddl} "
            f"LOCATION {ddl.quote_literal(self.descriptor.folder)}"
        )
        if partition and not is_new:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table, without the partition column."""
        df = ddl.refresh_and_read_table(self.spark, self.name)
        if partitions is not None:
            df = df.filter(F.col(self._partition).isin(list(partitions)))
        return df.drop(*self.spec.partition_columns)

    def describe(self) -> DataFrame:
        """Return one row per column with its position, its type and the table's ``row_count``."""
        df = self.read()
        column_structs = (
            F.struct(
                F.lit(self.spec.name).alias("table_name"),
                F.lit(position).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
            )
            for position, field in enumerate(df.schema, start=1)
        )
        count_df = df.agg(F.count("*").alias("row_count"))
        return count_df.select(F.inline(F.array(*column_structs)), "row_count")

    def partitions(self, since: int | None = None) -> list[int]:
        """Return the sorted partition values in the catalog, from ``since`` onward if given."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (_parse_partition_value(row.partition) for row in partition_rows)
        return sorted(value for value in values if since is None or value >= since)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of the rows in ``df``."""
        return sorted(df.agg(F.collect_set(self.spec.partitioning.value())).first()[0])

    def highest(self, column: str, partitions: Collection[int] | None = None) -> int:
        """Return the maximum of an integer column, or 0 if it has no values."""
        if self.spec.partitioning and not self.partitions():
            return 0
        return self.read(partitions).agg(F.max(column)).first()[0] or 0

    def without_regrouping(self) -> "Table":
        """Return a table handle that skips rebalancing, writing a file per task and partition."""
        partitioning = replace(self.spec.partitioning, spans_many=False)
        return Table(
            self.name, replace(self.spec, partitioning=partitioning), self.descriptor
        )

    def append(self, df: DataFrame, reached: Collection[int] | None = None) -> None:
        """Append rows without modifying existing files. See :meth:`overwrite_partitions`."""
        self._write(df, reached, overwrite=False)

    def overwrite_partitions(
        self, df: DataFrame, reached: Collection[int] | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        If ``reached`` lists the existing partitions that the write can affect, the rest are skipped
        when scanning for the new maximum ID.

        Raises:
            TableKindMismatchError: If the table is unpartitioned, partitioned differently or not
                incrementally maintained. Spark would overwrite the entire table.
        """
        if not self.spec.partitioning:
            raise TableKindMismatchError(
                f"{self.name} has no partitions and can only be appended to"
            )
        self._write(df, reached, overwrite=True)

    def overwrite(
        self, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the table, or only ``partitions``. Old rows remain until the write completes.

        Dynamic overwrite skips partitions with no rows in ``df``. These are detected by checking
        whether one of their old files still exists after the write, and are then truncated.
        """
        sample_files = {
            value: find_data_file(
                self.spark, f"{self.descriptor.folder}/{self._partition}={value}"
            )
            for value in (self.partitions() if partitions is None else partitions)
        }
        self.overwrite_partitions(df, partitions)
        for value, sample_file in sample_files.items():
            if sample_file and exists(self.spark, sample_file):
                nulls = ", ".join("NULL" for _ in self.read().columns)
                target = f"{self.name} PARTITION ({ddl.quote_identifier(self._partition)} = {value})"
                self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")

    def store_versions(self, versions_df: DataFrame) -> None:
        """Update an SCD2 table: append newly closed versions, then overwrite the current ones.

        History cannot be rebuilt, so files of closed versions are never rewritten. Before current
        versions are overwritten, ``versions_df`` is staged alongside the table so that
        :meth:`resume_history` can complete an interrupted write. Materialize ``versions_df`` first.
        """
        self._require_maintained()
        if CURRENT in self.partitions():
            versions_df.write.parquet(self.descriptor.versions_folder, mode="overwrite")
            self.descriptor.update(versions_pending=True)
        self._swap_versions(versions_df)

    def resume_history(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Complete any interrupted :meth:`store_versions` call, then read the stored versions."""
        if self.descriptor.read().get("versions_pending"):
            self._swap_versions(
                self.spark.read.parquet(self.descriptor.versions_folder)
            )
        return self.read(partitions)

    def upsert(self, df: DataFrame) -> list[int]:
        """Upsert rows by key and return the rewritten partitions.

        ``df`` is evaluated several times, so materialize it first. The key must determine the
        partition. Rebalancing only pays off for small inputs, so large ones skip it.
        """

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(df, list(self.spec.key), "left_anti")
            return unchanged_df.unionByName(df, allowMissingColumns=True)

        if is_small(df):
            return self.revise(df, merge_updates)
        if partitions := self.partitions_of(df):
            unchanged_df = bloom_anti_join(
                self.read(partitions), self._may_be_stored(df), self.spec.key
            )
            merged_df = unchanged_df.unionByName(df, allowMissingColumns=True)
            self.without_regrouping().overwrite_partitions(merged_df, partitions)
        return partitions

    def revise(
        self, keys_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Update the rows matching ``keys_df`` with ``merge`` and return the rewritten partitions.

        ``merge`` may also receive non-matching rows and must return them unchanged. For large
        tables, the remaining rows in the affected partitions are rewritten without a shuffle.
        """
        partitions = self.partitions_of(keys_df)
        if not partitions:
            return partitions
        existing_df = self.read(partitions)
        if is_small(existing_df):
            self.overwrite_partitions(merge(existing_df), partitions)
            return partitions

        candidates_df, unchanged_df = split_by_bloom_filter(
            existing_df, self._may_be_stored(keys_df), self.spec.key
        )
        merged_df = self._grouped(merge(candidates_df)).drop(self._partition)
        self.without_regrouping().overwrite_partitions(
            unchanged_df.unionByName(merged_df), partitions
        )
        return partitions

    def add_missing_columns(self) -> list[str]:
        """Add any columns in the spec that are missing from the table and return their names.

        No columns are dropped or retyped and no files are rewritten. The new columns are null for
        existing rows.
        """
        self._require_maintained()
        table_schema = self.spark.table(self.name).schema
        existing_names = {name.lower() for name in table_schema.names}
        missing = [
            field
            for field in self.spec.schema
            if field.name.lower() not in existing_names
        ]
        fields = sorted(
            [*table_schema, *missing], key=lambda field: field.name == self._partition
        )
        self.descriptor.update(schema=StructType(fields).toNullable().jsonValue())
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({ddl.format_column_definitions(missing)})"
            )
        return [field.name for field in missing]

    @property
    def _partition(self) -> str | None:
        return self.spec.partitioning.column if self.spec.partitioning else None

    def _may_be_stored(self, df: DataFrame) -> DataFrame:
        return df.filter(self.spec.partitioning.value().isin(self.partitions()))

    def _require_maintained(self) -> None:
        metadata = self.descriptor.read()
        if not metadata["maintained"] or metadata["partition"] != self._partition:
            raise TableKindMismatchError(
                f"{self.name} was not created to be loaded in this way"
            )

    def _swap_versions(self, versions_df: DataFrame) -> None:
        """Write closed and current versions idempotently, so a retry never adds duplicates."""
        is_closed = self.spec.partitioning.value() == CLOSED
        closed_df = versions_df.filter(is_closed)
        if not closed_df.isEmpty():
            self.append(
                closed_df.join(self.read([CLOSED]), list(self.spec.key), "left_anti")
            )
        self.overwrite_partitions(versions_df.filter(~is_closed))
        self.descriptor.update(versions_pending=False)

    def _write(
        self, df: DataFrame, reached: Collection[int] | None, overwrite: bool
    ) -> None:
        """Write rows, filling missing IDs from per-task ranges above the current maximum.

        IDs stay unique across task retries because no shuffle follows their assignment and only one
        attempt per task commits. They are not consecutive; for gapless IDs, use
        :func:`barmart.operators.ranking.assign_surrogate_keys`.
        """
        self._require_maintained()
        df = self._laid_out(df)
        id_column = self.spec.identity
        if not id_column:
            self._insert(df, overwrite)
            return

        # The cached maximum ID is missing only after an interrupted write.
        max_id = self.descriptor.read().get("highest_id") or self.highest(id_column)
        unaffected = set() if reached is None else set(self.partitions()) - set(reached)
        new_id = F.monotonically_increasing_id() + (max_id + 1)
        with_ids_df = df.withColumn(id_column, F.coalesce(id_column, new_id))
        self.descriptor.update(highest_id=None)
        self._insert(with_ids_df, overwrite)
        written_partitions = set(self.partitions()) - unaffected if unaffected else None
        self.descriptor.update(
            highest_id=max(max_id, self.highest(id_column, written_partitions))
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        with write_settings(df.sparkSession):
            df.write.insertInto(self.name, overwrite)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` as the spec requires, to produce well-sized, sorted files."""
        df = self._grouped(df)
        if self.spec.key:
            df = df.sortWithinPartitions(*self.spec.partition_columns, *self.spec.key)
        return df

    def _grouped(self, df: DataFrame) -> DataFrame:
        df = self._in_stored_columns(df)
        if partitioning := self.spec.partitioning:
            df = df.withColumn(partitioning.column, partitioning.value().cast(LONG))
            if partitioning.spans_many:
                df = df.hint("rebalance", partitioning.column)
        return df

    def _in_stored_columns(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, dropping extra columns and null-filling missing ones.

        A null in a required column fails the write.
        """
        table_schema = (
            self.spark.table(self.name).drop(*self.spec.partition_columns).schema
        )
        input_columns = set(df.columns)
        missing = {
            c.name: F.lit(None).cast(c.dataType)
            for c in table_schema
            if c.name not in input_columns
        }
        not_null_checks = {
            name: F.coalesce(
                name, F.raise_error(f"{self.spec.name}.{name} is required")
            )
            for name in self.spec.required
        }
        return df.withColumns(missing).to(table_schema).withColumns(not_null_checks)


def _parse_partition_value(name: str) -> int:
    """Parse the integer value from a partition name such as ``month=202602``."""
    return int(name.partition("=")[2])
