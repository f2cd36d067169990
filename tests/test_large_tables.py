"""Tests for large-table query plans, run on a small synthetic market dataset."""

import io
import re
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from barmart import sizing
from barmart.operators import dedup, joins, lookback
from barmart.quality.checks import Unique
from barmart.registry import discover_queries
from barmart.schemas import BAR_KEY, COMPANY_PROFILE_SCHEMA, MEASURES
from barmart.sources.specs import BY_MONTH, TableSpec
from tests.awkward import write_tables
from tests.support import make_flat_bars, make_df, collect_sorted_rows, settings

QUERIES = discover_queries()
SYMBOLS, DAYS, WEEKDAYS = "ABCDEFGHIJKL", 400, 286


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write daily bars and a feed with three new days and monthly corrections for one symbol."""
    start_date = date(2025, 1, 1)
    arrived_at = datetime(2026, 2, 15)
    prices = [1 + day * 7 % 23 for day in range(DAYS + 3)]
    bars = [make_flat_bars(symbol, prices, start_date) for symbol in SYMBOLS]
    history = [bar for series in bars for bar in series[:DAYS]]
    history += make_flat_bars("B", [None, 900], start_date) + make_flat_bars(
        None, [1], start_date
    )
    feed = make_flat_bars("A", [50] * DAYS, start_date)[::28]
    feed += [bar for series in bars for bar in series[DAYS:]]
    listings = [(symbol, symbol, "X") for symbol in SYMBOLS]
    partial_profiles = [{"symbol": symbol, "beta": 1} for symbol in SYMBOLS]
    profiles = [
        tuple(map(profile.get, COMPANY_PROFILE_SCHEMA.names))
        for profile in partial_profiles
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        stock_history=history,
        bar_feed=[
            (n, arrived_at + timedelta(minutes=n), *bar) for n, bar in enumerate(feed)
        ],
        symbols=listings,
        company_profile=profiles,
        symbol_extracts=[(arrived_at, *listing) for listing in listings],
        profile_extracts=[(arrived_at, *profile) for profile in profiles],
    )


@pytest.fixture
def large(monkeypatch):
    """Treat every table as too large for a single task."""
    monkeypatch.setattr(sizing, "tasks_for", lambda df: 3)


def get_plan_with_statistics(df):
    """Execute a DataFrame and return its formatted plan with runtime stage statistics."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def count_shuffled_rows(df):
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_plan_with_statistics(df)
    )
    return sum(map(float, counts))


@pytest.mark.usefixtures("large")
def test_skewed_symbols_are_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(dedup, "HOT_SYMBOL_ROWS", 100)
    duplicates = [
        make_flat_bars(symbol, [n])[0] for symbol in ("hot", None) for n in range(3000)
    ]
    raw_df = make_df(
        spark,
        "stock_history",
        duplicates + make_flat_bars("A", [1, None]) + make_flat_bars("A", [2]),
    )
    deduped_df = dedup.dedup_bars(raw_df, MEASURES)
    assert 0 < count_shuffled_rows(deduped_df) < 1000
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        dedup.dedup_max(raw_df, BAR_KEY, MEASURES)
    )


@pytest.mark.parametrize(
    "words", [1, joins.FILTER_WORDS], ids=["full filter", "sparse filter"]
)
def test_bloom_split_has_no_false_negatives_across_key_types(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = make_df(spark, "key bigint", [(key,) for key in (None, *range(1000))])
    right_df = make_df(spark, "key int", [(key,) for key in range(0, 2000, 10)])
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        left_df, right_df, ["key"]
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(left_df)
    assert not set(collect_sorted_rows(unmatched_df)) & set(
        collect_sorted_rows(right_df)
    )


def test_nested_write_settings_restore_config_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ConnectionError), sizing.write_settings(spark):
        with sizing.write_settings(spark):
            write_conf = spark.conf.getAll
        assert spark.conf.getAll == write_conf != original_conf
        raise ConnectionError("died while writing")
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("large")
def test_bloom_left_join_avoids_shuffling_unmatched_rows(spark):
    left_df = spark.range(5000)
    right_df = spark.range(0, 6000, 100).selectExpr("id", "-id AS value")
    joined_df = joins.bloom_left_join(left_df, right_df.hint("merge"), ["id"])
    assert count_shuffled_rows(joined_df) < 500
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "id", "left")
    )


@pytest.mark.usefixtures("large")
def test_unique_check_shuffles_only_values_with_duplicate_hashes(spark):
    ids_df = make_df(
        spark, "id string", [(str(n),) for n in (*range(5000), 7, 7)] + [(None,)] * 2
    )
    duplicates_df = Unique("ids", "id").failing({"ids": ids_df})
    assert count_shuffled_rows(duplicates_df) < 10
    assert collect_sorted_rows(duplicates_df) == [("7", 3)]


def test_saturated_bloom_filter_still_prunes_rows_outside_key_range(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    left_df = make_df(
        spark, "symbol string, day int", [("A", day) for day in range(1000)]
    )
    right_df = left_df.filter("day BETWEEN 300 AND 599")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        left_df, right_df, ["symbol", "day"]
    )
    assert collect_sorted_rows(candidates_df) == collect_sorted_rows(right_df)
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(left_df)


@pytest.mark.parametrize(
    "words", [1, joins.FILTER_WORDS], ids=["full filter", "sparse filter"]
)
def test_bloom_anti_join_preserves_duplicate_and_null_keys(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [(symbol, day) for symbol in ("A", "B", None) for day in (None, *range(98))]
    left_df = make_df(spark, "symbol string, day bigint", keys * 2)
    right_df = make_df(spark, "symbol string, day int", keys[::3] * 2 + [("C", 1)])
    unmatched_df = joins.bloom_anti_join(left_df, right_df, left_df.columns)
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        left_df.join(right_df, left_df.columns, "left_anti")
    )


@pytest.mark.usefixtures("large")
def test_large_upsert_shuffles_only_keys(spark, warehouse, monkeypatch):
    def make_notes_df(days, letter):
        rows = [
            ("A", date(2024, 1, 1) + timedelta(day), letter * 10_000) for day in days
        ]
        return make_df(spark, "symbol string, date date, note string", rows)

    target_df = make_notes_df(range(300), "a")
    source_df = make_notes_df(range(100, 320), "b")
    table = warehouse.table(TableSpec("notes", target_df.schema, BAR_KEY, BY_MONTH))
    table.append(target_df)
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, name, overwrite):
        plans.append(get_plan_with_statistics(writer._df))
        original_insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    assert table.upsert(source_df) == list(range(202404, 202412))
    size_units = re.findall(r"ShuffleQueryStage .*sizeInBytes=[\d.]+ (\w+)", plans[0])
    assert size_units and set(size_units) <= {"B", "KiB"}
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_notes_df(range(100), "a").union(source_df)
    )


@pytest.fixture
def wide_session(spark):
    """Disable auto-broadcast joins and use more shuffle partitions than the bars have."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 5),
    }
    with settings(spark, overrides):
        yield


def test_restated_bars_and_lookback_context_share_one_shuffle(spark, monkeypatch):
    min_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        sizing, "tasks_for", lambda df: min_tasks + len(df.inputFiles())
    )
    bars = make_flat_bars("A", [1] * 268, date(2024, 1, 1))
    raw_df = make_df(
        spark, "stock_history", make_flat_bars("A", [1], date(2020, 1, 1)) + bars
    )
    lookback_df = lookback.Lookback().bars_in_reach(raw_df, 20240924)
    assert len(bars) <= count_shuffled_rows(lookback_df) < 1.5 * len(bars)
    assert collect_sorted_rows(lookback_df, *BAR_KEY) == [
        bar[:2] for bar in bars[-(89 + 90) :]
    ]


def test_distinct_context_days_are_counted_without_shuffling_every_row(spark):
    start_date = date(2024, 7, 1)
    days = [
        start_date - timedelta(offset) for offset in range(lookback.CONTEXT_DAYS + 1)
    ]
    dates_by_symbol = {
        "enough": days[::2],
        "short": days[:89] * 2,
        "new": days[:1],
        "gone": days[1:9],
    }
    rows = [
        (symbol, day) for symbol, dates in dates_by_symbol.items() for day in dates
    ] + [(None, start_date)]
    recent_df = make_df(spark, "symbol string, date date", rows).coalesce(2)
    missing_context_df = lookback._find_symbols_missing_context(recent_df, start_date)
    assert count_shuffled_rows(missing_context_df) < 10
    assert collect_sorted_rows(missing_context_df) == [("new",), ("short",)]
