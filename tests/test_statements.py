"""Compare built-in queries with their reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from barmart.registry import discover_queries
from barmart.runtime import run_concurrently
from barmart.statements import get_query_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(QUERIES[name])]
QUERIES_WITH_SQL_EXCLUDING_IDS = [
    name for name in QUERIES if get_query_sql(QUERIES[name], "_without_ids")
]
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name not in QUERIES_WITH_SQL + QUERIES_WITH_SQL_EXCLUDING_IDS
]


@pytest.fixture(scope="module")
def on_every_folder(spark, sample_dir, awkward_dir, empty_dir):
    """Return a function that runs ``check(spark, data_dir)`` concurrently on all three datasets."""
    sessions = {
        data_dir: spark.newSession()
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    }

    def run(check):
        run_concurrently(
            spark,
            *(partial(check, sessions[data_dir], data_dir) for data_dir in sessions),
        )

    return run


@pytest.mark.parametrize(
    ("value", "stated"),
    [
        ("1.00000001", "1.00000002"),
        ("1.00000001", "1.000000011"),
        ("1D", "1.000001::DOUBLE"),
        ("double('nan')", "1::DOUBLE"),
        ("string(NULL)", "''"),
    ],
)
def test_assert_matches_sql_detects_small_differences(spark, empty_dir, value, stated):
    with pytest.raises((AssertionError, ValueError)):
        assert_matches_sql(
            spark.sql(f"SELECT {value} AS v"), empty_dir, f"SELECT {stated} AS v"
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(on_every_folder, name):
    def check(spark, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_query_sql(QUERIES[name])
        )

    on_every_folder(check)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_query_runs_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df, empty_df = (
        QUERIES[name](spark, data_dir) for data_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(edge_case_df.collect()) >= len(empty_df.collect())
