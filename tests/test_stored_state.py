"""Tests for persisted state and crash recovery, using a fresh catalog to simulate a restart."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from barmart.operators.lookback import Lookback
from barmart.plans import facts, staging, tables
from barmart.plans.dimensions import load_companies
from barmart.plans.full import refresh_full, snapshot_companies, read_marts
from barmart.plans.marts import get_company_states
from barmart.plans.records import set_aside_conflicts
from barmart.plans.revisions import read_bars_as_of, write_bar_versions
from barmart.quality.inspection import check_warehouse
from barmart.schemas import INT, LONG, QUANTITY, STOCK_HISTORY_SCHEMA, STRING, schema
from barmart.sources import warehouse as warehouse_module
from barmart.sources.specs import CURRENT
from barmart.sources.stored import TableNotFoundError, TableReader
from barmart.sources.table import Table
from barmart.sources.warehouse import Warehouse
from tests.support import (
    list_data_files,
    make_flat_bars,
    make_df,
    reopen_warehouse,
    collect_sorted_rows,
    make_sources,
)
from tests.test_loads import (
    ALPHA_PROFILE,
    LISTINGS,
    RISING_BARS,
    T1,
    T2,
    run_initial_load,
    collect_fact_values,
    vendor,
)

T3 = datetime(2024, 3, 1)

LEGACY_FACT_SPEC = replace(
    tables.FACT,
    schema=schema(
        fact_id=LONG, symbol=STRING, date_key=INT, close=QUANTITY, origin=STRING
    ),
)


@pytest.fixture
def die_while_swapping(monkeypatch):
    """Return a runner that crashes a job after it writes only the rows matching a condition."""

    def run(condition, job, *args):
        original_overwrite = Table.overwrite_partitions

        def partially_overwrite_and_fail(table, df, reached=None):
            original_overwrite(table, df.filter(condition), reached)
            raise ConnectionError("died while swapping")

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "overwrite_partitions", partially_overwrite_and_fail)
            job(*args)

    return run


@pytest.mark.parametrize("next_run", [T2, T3], ids=["retry", "next day"])
def test_fact_load_recovers_from_partial_overwrite(
    spark, warehouse, die_while_swapping, next_run
):
    sources = vendor(spark, RISING_BARS)
    lookback = Lookback(days=5)
    fact_table = facts.ensure_fact_table(warehouse)
    raw_df = sources["stock_history"]
    profiles = sources["company_profile"]
    facts.load_fact(fact_table, raw_df.filter("close <= 20"), profiles, T1, lookback)
    die_while_swapping(
        "date_key > 20240000",
        facts.load_fact,
        fact_table,
        raw_df,
        profiles,
        T2,
        lookback,
    )

    reopened_table = facts.ensure_fact_table(reopen_warehouse(warehouse))
    facts.load_fact(reopened_table, raw_df, profiles, next_run, lookback)
    assert collect_fact_values(reopened_table.read()) == run_initial_load(sources)
    assert len(set(collect_sorted_rows(reopened_table.read(), "fact_id"))) == len(
        RISING_BARS
    )


@pytest.mark.parametrize("described", [True, False], ids=["own table", "bare files"])
def test_legacy_fact_table_preserves_columns_and_types(spark, warehouse, described):
    legacy_df = make_df(
        spark, LEGACY_FACT_SPEC.schema, [(7, "AAA", 20231001, 10**20, "legacy")]
    )
    if described:
        warehouse.table(LEGACY_FACT_SPEC).append(legacy_df)
    else:
        legacy_df.write.parquet(
            f"{warehouse.location}/{LEGACY_FACT_SPEC.name}/month=202310"
        )

    fact_table = facts.ensure_fact_table(reopen_warehouse(warehouse))
    facts.append_bars(fact_table, make_df(spark, "stock_history", RISING_BARS[:2]), T2)
    stored_df = facts.ensure_fact_table(reopen_warehouse(warehouse)).read()
    assert stored_df.dtypes[:5] == legacy_df.dtypes and len(stored_df.columns) == 23
    assert collect_sorted_rows(stored_df, "close", "origin") == [
        (2, None),
        (10**20, "legacy"),
    ]
    assert min(collect_sorted_rows(stored_df.filter("origin IS NULL"), "fact_id")) > (
        7,
    )


def test_marts_can_be_read_and_validated_by_location(spark, warehouse):
    published_marts = refresh_full(vendor(spark), warehouse, T1).marts
    reader = TableReader(spark, warehouse.location)
    for name, mart_df in read_marts(reader).items():
        assert (mart_df.dtypes, mart_df.count()) == (
            published_marts[name].dtypes,
            published_marts[name].count(),
        )
    assert len(check_warehouse(reader, strict=True)) == 14
    with pytest.raises(TableNotFoundError):
        reader.read("dim_weather")


def test_truncated_descriptor_falls_back_to_backup(warehouse):
    expected_dtypes = warehouse.table(tables.DIM_DATE).read().dtypes
    Path(warehouse.location, "_tables", "dim_date.json").write_text('{"sche')
    assert reopen_warehouse(warehouse).read("dim_date").dtypes == expected_dtypes


def test_scd2_load_does_not_rewrite_closed_version_files(
    spark, warehouse, die_while_swapping
):
    def load_profile(ceo, run_time):
        profiles = make_df(spark, "company_profile", [ALPHA_PROFILE | {"ceo": ceo}])
        load_companies(reopen_warehouse(warehouse), profiles, run_time)

    load_profile("first", T1)
    die_while_swapping("false", load_profile, "second", T2)
    load_profile("second", T2)
    closed_version_files = list_data_files(warehouse, "dim_company_profile/part=1")
    load_profile("third", T3)
    assert closed_version_files < list_data_files(
        warehouse, "dim_company_profile/part=1"
    )
    versions = collect_sorted_rows(
        warehouse.read("dim_company_profile"), "effective_date", "end_date", "ceo"
    )
    assert versions == [(T1, T2, "first"), (T2, T3, "second"), (T3, None, "third")]


def snapshot_profiles(warehouse, profiles, run_time):
    snapshot_companies(warehouse, get_company_states(profiles, run_time))


@pytest.mark.parametrize(
    ("load", "spec", "period"),
    [
        (load_companies, tables.DIM_COMPANY, ("effective_date", "end_date")),
        (snapshot_profiles, tables.COMPANY_SNAPSHOT, ("valid_from", "valid_to")),
    ],
    ids=["dimension", "snapshot"],
)
def test_current_versions_are_restored_after_failed_overwrite(
    spark, warehouse, monkeypatch, load, spec, period
):
    def run_load(run_time, *profiles):
        load(
            reopen_warehouse(warehouse),
            make_df(spark, "company_profile", list(profiles)),
            run_time,
        )

    def truncate_partition_and_fail(table, df):
        nulls = ", ".join("NULL" for _ in spec.schema)
        target = f"{table.name} PARTITION (part = {CURRENT})"
        spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")
        raise ConnectionError("died while swapping")

    run_load(T1, ALPHA_PROFILE | {"ceo": "first"}, {"symbol": "GONE", "ceo": "last"})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "overwrite_partitions", truncate_partition_and_fail)
        run_load(T2, ALPHA_PROFILE | {"ceo": "second"})
    assert collect_sorted_rows(warehouse.read(spec.name), "ceo") == [("first",)]

    run_load(T3, ALPHA_PROFILE | {"ceo": "third"})
    assert collect_sorted_rows(warehouse.read(spec.name), "symbol", *period, "ceo") == [
        ("AAA", T1, T2, "first"),
        ("AAA", T2, T3, "second"),
        ("AAA", T3, None, "third"),
        ("GONE", T1, None, "last"),
    ]


def test_retry_with_corrected_sources_clears_only_its_own_conflicts(spark, warehouse):
    conflicting_df = make_df(spark, "symbols", [*LISTINGS, ("BBB", "Beta", "Y")])
    for run_time in (T1, T2):
        set_aside_conflicts(warehouse, "symbols", conflicting_df, run_time)
    set_aside_conflicts(
        reopen_warehouse(warehouse), "symbols", make_df(spark, "symbols", LISTINGS), T2
    )
    assert collect_sorted_rows(warehouse.read("conflicting_symbols"), "run_time") == [
        (T1,),
        (T1,),
    ]


def test_lines_are_staged_exactly_once_after_failed_load(spark, warehouse, monkeypatch):
    lines_df = make_df(
        spark, "bar_lines", [(n, "a.csv", "A,2026-02-03,1,1,1,1,1,1") for n in range(3)]
    )
    staging.load_bar_lines(warehouse, lines_df.filter("line_id = 0"))
    original_append = Table.append

    def fail_on_staging_append(table, df):
        if table.spec == tables.STAGING_BARS:
            raise ConnectionError("died between the writes")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_on_staging_append)
        staging.load_bar_lines(warehouse, lines_df)
    staging.load_bar_lines(reopen_warehouse(warehouse), lines_df)
    staged_df = warehouse.read("stg_stock_history")
    assert (staged_df.schema, staged_df.count()) == (STOCK_HISTORY_SCHEMA, 3)


def test_staging_uses_actual_source_schema(spark, warehouse, tmp_path):
    source_schema = "exchange string, symbol string, name string, isin int"
    listings_df = make_df(spark, source_schema, [("X", "A", "a", 1)])
    listings_df.write.parquet(str(tmp_path / "symbols"))
    sources = vendor(spark).replacing(symbols=str(tmp_path / "symbols"))
    staging.bootstrap_staging(sources, warehouse)
    staging.bootstrap_staging(vendor(spark), reopen_warehouse(warehouse))
    assert warehouse.read("stg_symbols").dtypes == listings_df.dtypes
    assert collect_sorted_rows(staging.stage_sources(sources)["symbols"]) == [
        ("A", "a", "X")
    ]
    assert collect_sorted_rows(spark.table("stg_symbols")) == collect_sorted_rows(
        listings_df
    )


def test_read_bars_as_of_returns_point_in_time_values(spark, warehouse):
    (bar,), (higher_bar,), (lower_bar,) = (
        make_flat_bars("A", [price]) for price in (2, Decimal("2.5"), 1)
    )
    feed = [(1, T2, *higher_bar), (2, T3, *lower_bar), (3, T3, "B", *bar[1:])]
    sources = make_sources(spark, stock_history=[bar], bar_feed=feed)
    assert write_bar_versions(sources, warehouse).count() == 3
    reader = TableReader(spark, warehouse.location)
    snapshots = [
        collect_sorted_rows(read_bars_as_of(reader, as_of), "symbol", "close")
        for as_of in (T1, T2, T3)
    ]
    assert snapshots == [[("A", 2)], [("A", 2.5)], [("A", 2.5), ("B", 2)]]


def test_warehouse_rejects_local_default_location_on_cluster(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "is_local", lambda session: False)
    with pytest.raises(ValueError, match="location that all executors share"):
        Warehouse(spark, "unplaced")
    assert Warehouse(spark, "placed", warehouse.location).location == warehouse.location
