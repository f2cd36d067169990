"""Tests for shuffles, pruning and data skew, which only matter at cluster scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from barmart.analytics import queries as analytics
from barmart.analytics.sectors import capped_index_weights
from barmart.operators import joins, lookback
from barmart.operators import queries as operators
from barmart.operators.dedup import get_conflicting_rows, daily_bars
from barmart.plans import deliveries
from barmart.plans import queries as plans
from barmart.plans.facts import load_fact, ensure_fact_table
from barmart.plans.tables import BARS
from barmart.quality import queries as quality
from barmart.quality.checks import Relationships
from barmart.quality.quarantine import split_by_checks
from barmart.sample_runs import FIRST_RUN_TIME, SECOND_RUN_TIME
from barmart.schemas import STOCK_HISTORY_SCHEMA
from barmart.sources.table import Table
from barmart.statements import get_query_sql
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_flat_bars,
    make_df,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def cluster_like(spark, monkeypatch):
    """Simulate cluster scale by disabling broadcast joins and AQE partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share the same ``key``."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    df = spark.range(60_000, numPartitions=8)
    return df.select(key.alias("key"), F.md5(F.hex("id")).alias("text"))


def get_shuffle_keys(plan):
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_full_fact_shuffles_bars_twice_with_partial_aggregation(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(plans.fact_full(spark, sample_dir))
    # Expect two shuffles for bars, plus one each for listings, profiles and versions.
    assert sorted(get_shuffle_keys(plan)) == ["symbol"] * 4 + ["symbol, date"]
    assert "partial_max(open" in plan
    assert plan.count("BroadcastExchange") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_incremental_load_prunes_columns_for_historical_bars(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(operators.restated_bars(spark, sample_dir))
    scans = re.findall(r"PushedFilters: .*?(\w+)\(date,.*ReadSchema: (.*)", plan)
    assert set(scans) == {
        ("GreaterThanOrEqual", STOCK_HISTORY_SCHEMA.simpleString()),
        ("LessThan", "struct<symbol:string,date:date,close:decimal(18,8)>"),
    }
    assert get_shuffle_keys(plan).count("symbol") == 1


def test_older_bars_are_shuffled_only_for_symbols_with_insufficient_lookback(
    spark, monkeypatch
):
    dense_bars, sparse_bars = (
        make_flat_bars(symbol, [1] * 1500, date(2020, 1, 1))
        for symbol in ("daily", "thin")
    )
    inactive_bars = make_flat_bars("gone", [1] * 900, date(2020, 1, 1))
    dedup_inputs = []

    def spy_daily_bars(raw_df, *measures):
        dedup_inputs.append(raw_df.select("symbol", "date"))
        return daily_bars(raw_df, *measures)

    monkeypatch.setattr(lookback, "daily_bars", spy_daily_bars)
    raw_df = make_df(
        spark, "stock_history", dense_bars + sparse_bars[::9] + inactive_bars
    )
    lookback.Lookback().bars_in_reach(raw_df, 20240201)
    min_year_df = (
        dedup_inputs[0]
        .union(dedup_inputs[1])
        .groupBy("symbol")
        .agg(F.min(F.year("date")))
    )
    assert collect_sorted_rows(min_year_df) == [("daily", 2023), ("thin", 2020)]


@pytest.fixture
def months_read(monkeypatch):
    """Record the partitions passed to ``Table.read``; None indicates a full table scan."""
    requested_partitions = set()
    original_read = Table.read

    def spy_read(table, partitions=None):
        requested_partitions.update([None] if partitions is None else partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    return requested_partitions


def test_single_month_delivery_reads_only_its_partition(spark, warehouse, months_read):
    bars_df = make_df(spark, "stock_history", make_flat_bars("A", [1] * 90))
    warehouse.table(BARS).append(bars_df)
    deliveries.init_timestamped_bars(warehouse, bars_df, FIRST_RUN_TIME)
    months_read.clear()
    delivery_df = make_df(
        spark, "stock_history", make_flat_bars("B", [2], date(2024, 2, 9))
    )
    deliveries.append_new_bars(warehouse, delivery_df)
    deliveries.upsert_timestamped_bars(warehouse, delivery_df, SECOND_RUN_TIME)
    assert months_read == {202402}


def test_table_read_prunes_partitions(spark, warehouse):
    table = warehouse.table(BARS)
    table.append(
        make_df(spark, "stock_history", make_flat_bars("A", [1] * 90, date(2024, 1, 1)))
    )
    plan = get_executed_plan(table.read([202402]))
    assert re.search(r"PartitionFilters: \[.*month#\d+L = 202402", plan)


def test_row_level_bar_checks_share_one_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(quality.check_sources(spark, sample_dir))
    assert len(re.findall(r"ReadSchema: .*adjclose", plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.period_bars,
        analytics.range_52_week,
        analytics.max_drawdown,
        analytics.moving_average_crossovers,
        analytics.rolling_volatility,
        analytics.volume_surges,
        analytics.trend_backtest,
        analytics.exponential_indicators,
        quality.implausible_bars,
        quality.missing_trading_days,
    ],
)
def test_per_symbol_queries_shuffle_once_after_deduplication(spark, sample_dir, query):
    assert get_shuffle_keys(get_executed_plan(query(spark, sample_dir))) == [
        "symbol",
        "symbol, date",
    ]


def test_top_movers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(analytics.top_movers(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def assert_no_skew(df, expected_count):
    """Assert the row count matches and every partition has under half the hot key's row count."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < 10_000


@pytest.mark.usefixtures("cluster_like")
def test_quarantine_avoids_skew_on_exact_duplicates(spark, lopsided):
    tables = {
        "rows": lopsided.select("key"),
        "known": make_df(spark, "key string", [("hot",)]),
    }
    valid_df, quarantined_df = split_by_checks(
        "rows", [Relationships("rows", "key", "known")], tables
    )
    assert_no_skew(valid_df, 20_000)
    assert_no_skew(quarantined_df, 40_000)


@pytest.mark.usefixtures("cluster_like")
def test_conflict_detection_avoids_skew_on_hot_key(lopsided):
    assert_no_skew(get_conflicting_rows(lopsided, ["key"]), 60_000)


@pytest.mark.usefixtures("cluster_like")
def test_index_weight_join_avoids_skew_on_hot_sector(lopsided):
    profiles_df = lopsided.selectExpr(
        "text AS symbol", "key AS sector", "7BD AS mktcap"
    )
    assert_no_skew(capped_index_weights(profiles_df), 60_000)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "query",
    [
        analytics.calendar_seasonality,
        analytics.comovement_clusters,
        analytics.company_screen,
        analytics.issuer_groups,
        analytics.momentum_deciles,
        plans.listing_changes,
        quality.duplicate_bar_conflicts,
        quality.quarantine_bars,
    ],
)
def test_query_matches_sql_without_broadcast_joins(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_query_sql(query))
