"""Helpers for building small test inputs and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from barmart.schemas import SOURCE_SCHEMAS, VENDOR_SOURCES
from barmart.sources.catalog import Sources
from barmart.sources.warehouse import Warehouse
from barmart.statements import prepend_shared_ctes


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, converting values in decimal columns to ``Decimal``."""
    if isinstance(schema, str):
        schema = SOURCE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in (
                row.items() if isinstance(row, dict) else zip(schema.names, row)
            )
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sources(spark, **rows_by_source):
    """Build ``Sources`` from the given rows. Omitted vendor sources default to empty."""
    tables = dict.fromkeys(VENDOR_SOURCES, []) | rows_by_source
    return Sources(
        spark, {name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def make_flat_bars(symbol, prices, start_date=date(2024, 1, 1)):
    """Build bars for consecutive days, with all six measures set to that day's price."""
    return [
        (symbol, start_date + timedelta(n), *[price] * 6)
        for n, price in enumerate(prices)
    ]


def bars_from_returns(returns_by_symbol, start_price=1000):
    """Build flat bars by compounding each symbol's daily returns from ``start_price``."""
    return [
        bar
        for symbol, returns in returns_by_symbol.items()
        for bar in make_flat_bars(
            symbol, np.round(np.cumprod([start_price, *np.add(returns, 1)]), 8)
        )
    ]


def reopen_warehouse(warehouse):
    """Simulate a process restart by reopening the warehouse location with no catalog entries."""
    return Warehouse(
        warehouse.spark, f"reopened_{uuid.uuid4().hex}", warehouse.location
    )


def list_data_files(warehouse, subdir=""):
    """Return the Parquet files in a warehouse or subdirectory. Each write uses new filenames."""
    files = set(Path(warehouse.location, subdir).rglob("*.parquet"))
    assert files
    return files


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_duckdb_sql(data_dir, sql):
    """Run a self-contained SQL statement in DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_select_to_pandas(data_dir, select_sql):
    """Run a query that may reference the shared CTEs and return a pandas DataFrame."""
    return run_duckdb_sql(data_dir, prepend_shared_ctes(select_sql)).to_pandas()


def build_returns_matrix(data_dir):
    """Pivot clipped returns by symbol and date, keeping symbols with at least 60 returns."""
    select_sql = "SELECT * FROM clipped_returns QUALIFY count(*) OVER (PARTITION BY symbol) >= 60"
    return run_select_to_pandas(data_dir, select_sql).pivot(
        index="symbol", columns="date", values="r"
    )


def assert_matches_select(df, data_dir, select_sql):
    """Call :func:`assert_matches_sql` with a query that may reference the shared CTEs."""
    assert_matches_sql(df, data_dir, prepend_shared_ctes(select_sql))


def assert_matches_sql(df, data_dir, sql):
    """Assert that columns and rows match the DuckDB result, with a tolerance only for doubles."""
    actual = df.toArrow()
    expected = run_duckdb_sql(data_dir, sql)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows, f"row counts differ on {data_dir}"
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}
    sort_keys = [
        (name, "ascending")
        for name in sorted(df.columns, key=double_columns.__contains__)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        # The cast raises rather than losing precision.
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        matches = (
            _is_close(actual_col, expected_col)
            if name in double_columns
            else pc.equal(actual_col, expected_col)
        )
        matches = pc.coalesce(
            matches, pc.and_(actual_col.is_null(), expected_col.is_null())
        )
        mismatch_idx = pc.index(matches, False).as_py()
        assert (
            mismatch_idx < 0
        ), f"{name} is not {expected_col[mismatch_idx]} in {actual.take([mismatch_idx])} on {data_dir}"


def assert_unique_ids(df):
    """Assert that ``fact_id`` is unique and non-null."""
    ids = df.select("fact_id").toArrow()["fact_id"]
    assert ids.null_count == 0 and len(ids.unique()) == len(ids)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(actual, expected):
    tolerance = pc.multiply(pc.max_element_wise(pc.abs(expected), 1.0), 1e-10)
    return pc.less_equal(pc.abs(pc.subtract(actual, expected)), tolerance)
