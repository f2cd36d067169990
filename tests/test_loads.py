"""Tests for full refreshes, incremental loads and retries against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barmart.operators.dedup import daily_bars
from barmart.operators.lookback import Lookback, LookbackMode
from barmart.operators.metrics import CLOSE_METRIC_COLUMNS
from barmart.plans import deliveries, facts, staging, tables
from barmart.plans.full import refresh_full, read_marts
from barmart.plans.queries import dim_date_calendar
from barmart.quality.checks import ChecksFailedError
from barmart.sources.catalog import Sources
from barmart.sources.table import Table
from barmart.sources.warehouse import Warehouse
from tests.support import (
    list_data_files,
    make_flat_bars,
    make_df,
    collect_sorted_rows,
    make_sources,
)

T1 = datetime(2024, 1, 1)
T2 = datetime(2024, 2, 1)

# Covers a duplicate key, zero divisors with a rounding tie, a Saturday, a holiday and a regular
# trading day, followed by a symbol without a profile, an unknown symbol and a null symbol.
BARS = [
    ("AAA", date(2024, 1, 11), 10, 12, 9, 11, 100, 10),
    ("AAA", date(2024, 1, 11), 9, 13, 8, 10, 150, 9),
    ("AAA", date(2024, 1, 12), 0, 1, 0, 0, 0, 0.01),
    ("AAA", date(2024, 1, 13), 5, 6, 4, 5, 10, 5),
    ("AAA", date(2024, 1, 15), 5, 7, 5, 6, 10, 6),
    ("AAA", date(2024, 1, 16), 8, 10, 8, 9, 200, 9),
    ("BBB", date(2024, 1, 16), 20, 21, 19, 20, 50, 20),
    ("ZZZ", date(2024, 1, 16), 1, 1, 1, 1, 1, 1),
    (None, date(2024, 1, 16), 1, 1, 1, 1, -1, 1),
]
LISTINGS = [("AAA", "Alpha", "X"), ("BBB", "Beta", "X")]
ALPHA_PROFILE = {"symbol": "AAA", "companyname": "Alpha", "beta": 1}

# Daily close prices rising from 1 on 2023-10-01 to 107 on 2024-01-15.
RISING_BARS = make_flat_bars("AAA", range(1, 108), date(2023, 10, 1))


def vendor(spark, bars=BARS, listings=LISTINGS, profiles=(ALPHA_PROFILE,)):
    return make_sources(
        spark, stock_history=bars, symbols=listings, company_profile=profiles
    )


def read_fact(warehouse):
    return warehouse.table(tables.FACT).read()


def run_initial_load(sources):
    fact_table = facts.ensure_fact_table(Warehouse.scratch(sources.spark))
    facts.load_fact(
        fact_table, sources["stock_history"], sources["company_profile"], T1
    )
    return collect_fact_values(fact_table.read())


def collect_fact_values(fact_df):
    return collect_sorted_rows(fact_df.drop("fact_id", "load_time"))


def test_full_refresh_keeps_trading_days_of_known_companies_and_reports_checks(
    spark, warehouse
):
    result = refresh_full(vendor(spark), warehouse, T1)
    fact_df = result.marts["fact_stock_history"]
    assert collect_sorted_rows(
        fact_df, "date_key", "daily_change", "daily_change_pct", "moving_avg_7_days"
    ) == [
        (20240111, 1, 0.1, Decimal("10.00")),
        (20240112, 0, 0.0, Decimal("5.01")),
        (20240116, 1, 0.125, Decimal("6.34")),
    ]
    assert fact_df.first().company_id == "ea3e2f62f63c96ca0112fdddc8ae6ade"
    assert (len(result.source_checks), len(result.mart_checks)) == (25, 14)
    failed_checks_df = warehouse.read("check_results").filter("NOT passed")
    assert collect_sorted_rows(
        failed_checks_df, "column_name", "check_name", "failures"
    ) == [
        ("symbol", "not_null", 1),
        ("symbol", "relationships", 1),
        ("volume", "accepted_range", 1),
    ]


def test_strict_full_refresh_leaves_files_unchanged_when_checks_fail(spark, warehouse):
    refresh_full(vendor(spark, BARS[:7]), warehouse, T1, strict=True)
    files_before = list_data_files(warehouse)
    with pytest.raises(ChecksFailedError, match="stock_history.volume accepted_range"):
        refresh_full(vendor(spark), warehouse, T2, strict=True)
    sources_with_orphan = vendor(
        spark,
        BARS[:7],
        profiles=[ALPHA_PROFILE, {"symbol": "CCC", "companyname": "Gamma"}],
    )
    with pytest.raises(
        ChecksFailedError, match="dim_company_profile.symbol relationships"
    ):
        refresh_full(sources_with_orphan, warehouse, T2, strict=True)
    assert list_data_files(warehouse) == files_before
    assert read_marts(warehouse)["fact_stock_history"].count() == 3


def test_full_refresh_leaves_tables_unchanged_when_fact_write_fails(spark, warehouse):
    rows_before = collect_sorted_rows(
        refresh_full(vendor(spark), warehouse, T1).marts["fact_stock_history"]
    )
    files_before = list_data_files(warehouse)
    overflow_bars = [
        ("AAA", date(2024, 1, day), *[1] * 5, 9 * 10**29) for day in (11, 12)
    ]
    updated_sources = vendor(
        spark, overflow_bars, LISTINGS[:1], [ALPHA_PROFILE | {"ceo": "New"}]
    )
    with pytest.raises(Exception, match="OUT_OF_RANGE|OVERFLOW"):
        refresh_full(updated_sources, warehouse, T2)
    assert list_data_files(warehouse) == files_before
    assert (
        collect_sorted_rows(read_marts(warehouse)["fact_stock_history"]) == rows_before
    )


@pytest.mark.parametrize("load", [refresh_full])
def test_conflicting_rows_are_quarantined_once_per_run(spark, warehouse, load):
    conflicting_listing = ("BBB", "Beta", "Y")
    sources = vendor(
        spark,
        listings=[*LISTINGS, conflicting_listing],
        profiles=[ALPHA_PROFILE, ALPHA_PROFILE | {"beta": 2}],
    )
    for _ in range(2):
        load(sources, warehouse, T1)
    listings = warehouse.read("conflicting_symbols").select(
        "symbol", "exchange", "run_time"
    )
    profiles = warehouse.read("conflicting_company_profile")
    assert collect_sorted_rows(listings) == [("BBB", "X", T1), ("BBB", "Y", T1)]
    assert collect_sorted_rows(profiles, "beta") == [(1,), (2,)]
    assert collect_sorted_rows(
        warehouse.read("dim_company_profile"), "symbol", "is_current"
    ) == [("AAA", True)]


def test_date_dimension_is_read_in_date_order(spark, sample_dir):
    days = (
        dim_date_calendar(spark, sample_dir)
        .select("date_key", "is_trading_day")
        .collect()
    )
    assert days == sorted(days)
    assert (len(days), sum(day.is_trading_day for day in days)) == (36_525, 26_060)


def test_retry_restates_original_window_after_watermark_advances(
    spark, warehouse, monkeypatch
):
    fact_table = facts.ensure_fact_table(warehouse)
    sources = vendor(spark, RISING_BARS)
    lookback = Lookback(days=5)
    raw_df = sources["stock_history"]
    profiles = sources["company_profile"]
    facts.load_fact(fact_table, raw_df.filter("close <= 20"), profiles, T1, lookback)

    original_overwrite = Table.overwrite_partitions
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "overwrite_partitions",
            lambda table, df, months: original_overwrite(
                table, df.filter("date_key > 20240000"), months
            ),
        )
        facts.load_fact(fact_table, raw_df, profiles, T2, lookback)
    facts.load_fact(fact_table, raw_df, profiles, T2, lookback)
    assert collect_fact_values(fact_table.read()) == run_initial_load(sources)


def test_next_load_backfills_metrics_for_appended_bars(spark, warehouse):
    fact_table = facts.ensure_fact_table(warehouse)
    sources = vendor(spark, RISING_BARS)
    raw_df = sources["stock_history"]
    profiles = sources["company_profile"]
    facts.load_fact(fact_table, raw_df.filter("close <= 100"), profiles, T1)
    facts.append_bars(fact_table, raw_df, T2)
    assert fact_table.read().filter("moving_avg_7_day IS NULL").count() == 7
    facts.load_fact(fact_table, raw_df, profiles, T2)
    assert collect_fact_values(fact_table.read()) == run_initial_load(sources)


def test_upsert_rewrites_only_changed_month_partitions(spark, warehouse):
    warehouse.table(tables.BARS).append(make_df(spark, "stock_history", RISING_BARS))
    october_files = list_data_files(warehouse, "bars/month=202310")
    lower_bars = make_flat_bars("AAA", [0], date(2023, 10, 9))
    higher_bars = make_flat_bars("AAA", [999], date(2024, 1, 9))
    batch_df = make_df(spark, "stock_history", lower_bars + higher_bars)
    assert deliveries.upsert_bars_by_max(warehouse, batch_df) == [202401]
    assert list_data_files(warehouse, "bars/month=202310") == october_files
    assert warehouse.table(tables.BARS).read().count() == len(RISING_BARS)


def test_timestamped_upsert_rejects_duplicate_keys_and_is_idempotent(spark, warehouse):
    bars_df = make_df(spark, "stock_history", RISING_BARS)
    deliveries.init_timestamped_bars(warehouse, bars_df, T1)
    files_before = list_data_files(warehouse)
    with pytest.raises(Exception, match="repeats the key"):
        deliveries.upsert_timestamped_bars(
            warehouse, make_df(spark, "stock_history", BARS[:2]), T2
        )
    assert set(
        collect_sorted_rows(
            deliveries.upsert_timestamped_bars(warehouse, bars_df, T2), "action"
        )
    ) == {("same",)}
    assert list_data_files(warehouse) == files_before


def test_corrections_are_independent_of_batching_and_order(spark, awkward_dir):
    sources = Sources.in_folder(spark, awkward_dir)
    feed_df = sources["bar_feed"]
    is_early = F.hour("arrived_at") < 12

    def apply_batches(*batches):
        warehouse = Warehouse.scratch(spark)
        deliveries.init_corrected_bars(warehouse, daily_bars(sources["stock_history"]))
        for batch_df in batches:
            deliveries.apply_corrections(warehouse, batch_df)
        return collect_sorted_rows(warehouse.table(tables.CORRECTED_BARS).read())

    assert apply_batches(
        feed_df.filter(~is_early), feed_df.filter(is_early)
    ) == apply_batches(feed_df)


def test_lines_are_loaded_once_and_malformed_lines_quarantined_with_source_file(
    spark, warehouse
):
    # The malformed line is synthetic test data.
    lines = [(1, "a.csv", "A,2026-02-03,1,1,1,1,1,1"), (2, "a.csv", "oops")]
    staging.load_bar_lines(warehouse, make_df(spark, "bar_lines", lines))
    lines.append((3, "b.csv", lines[0][2]))
    staging.load_bar_lines(warehouse, make_df(spark, "bar_lines", lines))
    assert collect_sorted_rows(
        warehouse.table(tables.LOADED_LINES).read(), "line_id"
    ) == [(1,), (3,)]
    quarantined_df = warehouse.table(tables.QUARANTINED_LINES).read()
    assert collect_sorted_rows(quarantined_df) == [(2, "a.csv", "oops", "field_count")]
