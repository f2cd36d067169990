"""Tests for source reads, line parsing and table maintenance."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barmart.plans.tables import BARS
from barmart.runtime import (
    run_concurrently,
    exists,
    new_temp_path,
    materialize,
    materialized,
    scratch_scope,
    get_checkpoint_dir,
)
from barmart.schemas import INT, LONG, STRING, schema
from barmart.sources.catalog import Sources
from barmart.sources.lines import parse_bar_lines
from barmart.sources.specs import BY_YEAR, SINGLE_PARTITION, TableSpec
from barmart.sources.table import TableKindMismatchError
from barmart.sources.warehouse import Warehouse
from tests.support import (
    list_data_files,
    make_flat_bars,
    make_df,
    collect_sorted_rows,
    settings,
)

NOTES_SPEC = TableSpec(
    "notes", schema(k=STRING, v=INT), ("k",), SINGLE_PARTITION, required=("k",)
)
LISTINGS = [("A", "Alpha, Ltd", "X"), ("B", None, "Börse")]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_sources_read_supported_file_formats(spark, tmp_path, file_format):
    path = str(tmp_path / f"symbols.{file_format}")
    make_df(spark, "symbols", LISTINGS).write.save(path, file_format, header="true")
    sources = Sources.in_folder(spark, str(tmp_path), file_format, header="true")
    assert collect_sorted_rows(sources["symbols"]) == LISTINGS


def test_catalog_source_returns_only_declared_columns(spark, warehouse):
    warehouse.replace(
        "vendor", make_df(spark, "symbols", LISTINGS).select(F.lit(1).alias("x"), "*")
    )
    sources = Sources(spark, {"symbols": f"{warehouse.namespace}.vendor"})
    assert collect_sorted_rows(sources["symbols"]) == LISTINGS
    with pytest.raises(KeyError, match="no source named 'bar_feed'"):
        sources["bar_feed"]


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    ("line", "status", "open_price"),
    [
        (" \r", "blank", None),
        ("A,2026-02-03,1", "field_count", None),
        ("SYMBOL,Date,open,high,low,close,volume,adjclose\r", "header", None),
        ("A" * 17 + ",never,1,,,,,", "bad_symbol", None),
        ("A,2026-02-30,x,,,,,", "bad_date", None),
        ("A,2026-02-03,9999999999.999999995,,,,,", "bad_number", None),
        (" A , , -0.000000005 ,,,,,\r", "loaded", Decimal("-0.00000001")),
    ],
)
def test_parser_assigns_first_matching_status(spark, line, status, open_price):
    parsed_df = parse_bar_lines(make_df(spark, "line string", [(line,)]))
    assert collect_sorted_rows(parsed_df, "status", "open") == [(status, open_price)]


def test_opening_existing_table_preserves_rows_and_schema(spark, warehouse):
    warehouse.table(NOTES_SPEC).append(make_df(spark, NOTES_SPEC.schema, [("a", 1)]))
    original_schema = warehouse.read("notes").schema
    warehouse.table_like("notes", make_df(spark, "symbols", []))
    assert warehouse.read("notes").schema == original_schema
    assert collect_sorted_rows(warehouse.table(NOTES_SPEC).read()) == [("a", 1)]


def test_table_like_copies_source_schema_and_is_append_only(spark, warehouse):
    listings_df = make_df(spark, "symbols", LISTINGS)
    table = warehouse.table_like("copy", listings_df)
    assert warehouse.read("copy").dtypes == listings_df.dtypes
    with pytest.raises(TableKindMismatchError, match="only be appended to"):
        table.overwrite_partitions(listings_df)


def test_schema_evolution_only_adds_columns(spark, warehouse):
    warehouse.table(NOTES_SPEC).append(make_df(spark, NOTES_SPEC.schema, [("old", 1)]))
    table = warehouse.table(replace(NOTES_SPEC, schema=schema(K=LONG, added=STRING)))
    assert table.add_missing_columns() == ["added"]
    assert table.add_missing_columns() == []
    table.append(make_df(spark, "k string, added string", [("new", "x")]))
    assert collect_sorted_rows(table.read()) == [("new", None, "x"), ("old", 1, None)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(make_df(spark, NOTES_SPEC.schema, [("a", 1)]))
    with pytest.raises(Exception, match="notes.k is required"):
        table.overwrite_partitions(
            make_df(spark, NOTES_SPEC.schema, [("b", 2), (None, 3)]).repartition(2)
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(BARS)
    table.append(make_df(spark, "stock_history", make_flat_bars("A", [1] * 60)))
    january_files = list_data_files(warehouse, "bars/month=202401")
    correction_df = make_df(
        spark, "stock_history", make_flat_bars("A", [7], date(2024, 2, 9))
    )
    assert table.upsert(correction_df) == [202402]
    assert list_data_files(warehouse, "bars/month=202401") == january_files
    assert collect_sorted_rows(table.read().groupBy("close").count()) == [
        (1, 59),
        (7, 1),
    ]


def test_overwrite_rejects_table_kind_mismatch(spark, warehouse):
    df = make_df(spark, NOTES_SPEC.schema, [("a", 1)])
    warehouse.table(NOTES_SPEC).append(df)
    with pytest.raises(TableKindMismatchError, match="maintained by a load"):
        warehouse.replace("notes", df)
    warehouse.replace("report", df)
    with pytest.raises(TableKindMismatchError, match="not created to be loaded"):
        warehouse.table(replace(NOTES_SPEC, name="report")).overwrite_partitions(df)


def test_overwrite_clears_partitions_missing_from_new_data(spark, warehouse):
    table = warehouse.table(BARS)
    for days in (70, 20, 0, 40):
        bars = make_flat_bars("A", [days] * days)
        table.overwrite(make_df(spark, "stock_history", bars))
        assert collect_sorted_rows(table.read()) == bars


def test_replace_drops_stale_partitions_in_dynamic_overwrite_mode(spark, warehouse):
    old_bars, new_bars = (
        make_flat_bars("A", [1], date(year, 1, 1)) for year in (2023, 2024)
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.replace("bars", make_df(spark, "stock_history", old_bars), BY_YEAR)
        result_df = warehouse.replace(
            "bars", make_df(spark, "stock_history", new_bars), BY_YEAR
        )
    assert collect_sorted_rows(result_df) == new_bars


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    location = str(tmp_path / "the team's warehouse")
    original_warehouse = Warehouse(spark, "earlier", location)
    original_warehouse.table(NOTES_SPEC).append(
        make_df(spark, NOTES_SPEC.schema, [("a", 1)])
    )
    assert collect_sorted_rows(
        Warehouse(spark, "later", location).table(NOTES_SPEC).read()
    ) == [("a", 1)]


def test_scratch_scope_cleans_up_only_tracked_dataframes_across_threads(spark):
    outer_df = materialize(spark.range(1))
    with pytest.raises(KeyError), scratch_scope() as tracked_dfs:
        released_df, retained_df = run_concurrently(
            spark, *[lambda: materialize(spark.range(2))] * 2
        )
        files = released_df.inputFiles()
        tracked_dfs.remove(retained_df)
        with materialized(spark.range(3)):
            raise KeyError
    assert files and not any(exists(spark, file) for file in files)
    assert (outer_df.count(), retained_df.count()) == (1, 2)


def test_materialized_context_deletes_only_its_own_files(spark):
    temp_dir = Path(new_temp_path(spark)).parent
    assert temp_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    materialize(spark.range(1))
    paths_before = set(temp_dir.iterdir())
    with materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        assert len(set(temp_dir.iterdir()) - paths_before) == 1
    assert set(temp_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert get_checkpoint_dir(make_stub_session("local[2]")).startswith("file:/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
