"""Test the CLI using the test suite's Spark session."""

import shutil

import pytest

from barmart import cli
from barmart.plans.tables import FACT
from barmart.registry import discover_queries
from tests.support import run_select_to_pandas


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def run(spark, warehouse, folder, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    common_args = ["--folder", folder, "--namespace", warehouse.namespace]
    return lambda *args: cli.main([*args, *common_args])


def list_table_names(warehouse):
    tables = warehouse.spark.catalog.listTables(warehouse.namespace)
    return {table.name for table in tables if not table.isTemporary}


def test_strict_rebuild_exits_with_error_on_dirty_sources(run, warehouse):
    assert run("rebuild", "--strict") == 1
    assert list_table_names(warehouse) == set()


def test_load_backfill_and_stream_write_to_same_warehouse(
    run, warehouse, folder, tmp_path
):
    feed_path = f"{folder}/bar_feed.parquet"
    shutil.copy(feed_path, tmp_path)
    assert run("load", "--run-time", "2026-02-14", "--mode", "date_key") == 0
    date_range_args = ["--first", "2025-01-01", "--last", "2025-06-30"]
    assert (
        run("backfill", *date_range_args, "--source", f"stock_history={feed_path}") == 0
    )
    assert run("stream", "warehouse", "--landing", str(tmp_path)) == 0
    expected = run_select_to_pandas(folder, "SELECT symbol FROM all_bars")
    assert warehouse.read("fact_stock_history").count() == len(expected)


def test_staging_commands_create_their_tables(run, warehouse):
    assert (run("bootstrap"), run("load-lines")) == (0, 0)
    assert list_table_names(warehouse) == {
        "stg_stock_history",
        "stg_symbols",
        "stg_company_profile",
        "loaded_bar_lines",
        "quarantined_bar_lines",
    }


@pytest.mark.usefixtures("run")
def test_query_writes_to_output_path(spark, folder, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        cli.main(
            ["query", "check_sources", "--folder", folder, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 25


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_unknown_source_exits_with_usage_error(run):
    with pytest.raises(SystemExit):
        run("load", "--source", "prices=/somewhere")
