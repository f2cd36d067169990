"""File-based table metadata and read-only access to warehouse tables.

Without a metastore, the catalog starts empty in every new process. Metadata needed by later runs is
therefore persisted alongside the data, in ``<location>/_tables/<name>.json``.
"""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barmart.runtime import find_data_file, read_text, write_text
from barmart.schemas import LONG, schema, get_column_types


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist at the location."""


class TableMetadata:
    """A table's persisted ``schema``, ``partition`` column and ``maintained`` flag (set for
    incrementally loaded tables), plus any state that loads save for retries and later runs.

    Two copies are written, so a crash while writing either one leaves the other intact.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        self.spark = spark
        self.folder = f"{location}/{name}"
        self.versions_folder = f"{location}/_tables/{name}.versions"
        self._path = f"{location}/_tables/{name}.json"
        self._spare = f"{self._path}.spare"

    def read(self) -> dict[str, Any]:
        """Return the stored metadata, or an empty dict if there is none."""
        try:
            text = read_text(self.spark, self._path)
            return {} if text is None else json.loads(text)
        except (ValueError, Py4JJavaError):
            return json.loads(read_text(self.spark, self._spare))

    def read_or_infer(self) -> dict[str, Any]:
        """Return the stored metadata, or infer it from the files of an externally written table."""
        metadata = self.read()
        if metadata or not (sample_file := find_data_file(self.spark, self.folder)):
            return metadata
        columns = get_column_types(
            self.spark.read.parquet(self.folder, mergeSchema=True).schema
        )
        name, is_partitioned, _ = sample_file.split("/")[-2].partition("=")
        partition = name if is_partitioned else None
        inferred_schema = schema(**columns | ({partition: LONG} if partition else {}))
        return self.entries(
            inferred_schema, partition, maintained=partition is not None
        )

    def update(self, **changes: Any) -> None:
        """Merge ``changes`` into the stored metadata."""
        metadata = self.read()
        if metadata | changes != metadata:
            for path in (self._spare, self._path):
                write_text(self.spark, path, json.dumps(metadata | changes))

    @staticmethod
    def entries(
        columns: StructType, partition: str | None, maintained: bool
    ) -> dict[str, Any]:
        """Build the metadata for a new table. ``columns`` must include any partition column."""
        schema_json = columns.toNullable().jsonValue()
        return {"schema": schema_json, "partition": partition, "maintained": maintained}


class TableReader:
    """Read-only access to the tables under a location, bypassing the catalog."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def descriptor(self, name: str) -> TableMetadata:
        """Return the metadata handle for a table, whether or not the table exists."""
        return TableMetadata(self.spark, self.location, name)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(self.descriptor(name).read_or_infer())

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema and partition column, as it appears in SQL."""
        descriptor = self.descriptor(name)
        if not (metadata := descriptor.read_or_infer()):
            raise TableNotFoundError(f"{self.location} has no table {name}")
        table_schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.schema(table_schema).parquet(descriptor.folder)
