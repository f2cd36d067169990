"""SQL quoting for DDL statements, and table reads that refresh the catalog cache."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField


def quote_identifier(name: str) -> str:
    """Escape and quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_column_definitions(columns: Iterable[StructField]) -> str:
    """Format the column definitions for a ``CREATE TABLE`` statement."""
    return ", ".join(
        f"{quote_identifier(c.name)} {c.dataType.simpleString()}" for c in columns
    )


def refresh_and_read_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a table whose files a streaming session or another job may have replaced."""
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
