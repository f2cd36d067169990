"""A namespace of Parquet tables in the Spark catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from barmart.runtime import register_exit_hook, new_temp_path, is_local, qualify_path
from barmart.sources import ddl
from barmart.sources.specs import Partitioning, TableSpec
from barmart.sources.stored import TableMetadata, TableReader
from barmart.sources.table import Table, TableKindMismatchError


class Warehouse(TableReader):
    """A catalog namespace with tables stored under ``location`` or the catalog's default location.

    Raises:
        ValueError: If no location is given on a cluster and the default is a driver-local path.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        # The catalog would otherwise resolve a relative path against its own warehouse directory.
        if location and not location.startswith("/"):
            location = qualify_path(spark, location)
        location_ddl = f"LOCATION {ddl.quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {ddl.quote_identifier(namespace)} {location_ddl}"
        )
        super().__init__(
            spark, location or spark.catalog.getDatabase(namespace).locationUri
        )
        self.namespace = namespace
        if not location and self.location.startswith("file:") and not is_local(spark):
            raise ValueError(f"give {namespace} a location that all executors share")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse on shared storage, dropped on process exit."""
        warehouse = cls(spark, f"barmart_{uuid.uuid4().hex}", new_temp_path(spark))
        register_exit_hook(_drop_scratch_namespace, warehouse.namespace)
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        """Get or create an incrementally maintained table. An existing table is not modified."""
        table = Table(self._qualified(spec.name), spec, self.descriptor(spec.name))
        table.create_if_absent()
        return table

    def table_like(self, name: str, source: DataFrame) -> Table:
        """Get a table, or create an empty one with the schema of ``source``."""
        return self.table(TableSpec(name, source.schema))

    def replace(
        self, name: str, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Replace a table's data and schema with ``rows`` and read it back.

        The old files are deleted first, so use this only for derived tables that can be rebuilt.

        Raises:
            TableKindMismatchError: If ``name`` refers to an incrementally maintained table.
        """
        qualified_name = self._qualified(name)
        descriptor = self.descriptor(name)
        if descriptor.read_or_infer().get("maintained"):
            raise TableKindMismatchError(
                f"{qualified_name} is maintained by a load; use another location"
            )
        partition = partitioning.column if partitioning else None
        output_df = (
            rows.withColumn(partition, partitioning.value()) if partition else rows
        )
        descriptor.update(
            **TableMetadata.entries(output_df.schema, partition, maintained=False)
        )
        output_df.write.saveAsTable(
            qualified_name,
            format="parquet",
            mode="overwrite",
            partitionBy=partition,
            path=descriptor.folder,
            partitionOverwriteMode="static",
        )
        return self.read(name).select(rows.columns)

    def _qualified(self, name: str) -> str:
        return f"{ddl.quote_identifier(self.namespace)}.{ddl.quote_identifier(name)}"


def _drop_scratch_namespace(namespace: str) -> None:
    """Drop a temporary namespace so that it doesn't outlive its files in a shared metastore."""
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {ddl.quote_identifier(namespace)} CASCADE")
