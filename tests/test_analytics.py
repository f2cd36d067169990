"""Test analytics with no SQL equivalent and code paths normally reached only by large inputs."""

import numpy as np
import pandas as pd
import pytest

from barmart.analytics import comovement, queries
from barmart.analytics.risk import rolling_volatility
from barmart.analytics.sectors import capped_index_weights
from barmart.analytics.signals import exponential_indicators, volume_surges
from barmart.analytics.studies import trend_backtest
from barmart.operators.dedup import daily_bars
from barmart.sources.catalog import Sources
from barmart.statements import get_query_sql
from tests.support import (
    assert_matches_sql,
    make_flat_bars,
    make_df,
    collect_sorted_rows,
    run_select_to_pandas,
)


def exponential_moving_average(series, alpha):
    return series.ewm(alpha=alpha, adjust=False).mean()


def reference_indicators(prices):
    fast = exponential_moving_average(prices, 2 / 13)
    slow = exponential_moving_average(prices, 2 / 27)
    gains, losses = (
        exponential_moving_average((sign * prices.diff()).clip(lower=0), 1 / 14)
        for sign in (1, -1)
    )
    signal = exponential_moving_average(fast - slow, 2 / 10)
    return pd.concat(
        [fast, slow, fast - slow, signal, 100 * gains / (gains + losses)], axis=1
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_exponential_indicators_match_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_columns = ["symbol", "date"]
    select_sql = "SELECT symbol, date, adjclose::DOUBLE AS p FROM bars WHERE p > 0"
    prices = run_select_to_pandas(data_dir, select_sql)
    prices = prices.set_index(key_columns).sort_index().p
    result = queries.exponential_indicators(spark, data_dir).toArrow().to_pandas()
    result = result.set_index(key_columns).sort_index()
    assert result.index.equals(prices.index)
    for symbol, series in prices.groupby("symbol"):
        tolerance = 1e-13 * series.max()
        np.testing.assert_allclose(
            result.loc[symbol], reference_indicators(series), 1e-9, tolerance
        )


def test_single_bar_has_moving_averages_and_null_rsi(spark):
    result = exponential_indicators(
        make_df(spark, "stock_history", make_flat_bars("A", [4]))
    )
    assert collect_sorted_rows(result.drop("symbol", "date")) == [(4, 4, 0, 0, None)]


def test_rolling_volatility_is_unaffected_by_outlier_outside_window(spark):
    bars = make_df(
        spark, "stock_history", make_flat_bars("A", [0.00000001, 9_000_000, *[3] * 91])
    )
    assert collect_sorted_rows(rolling_volatility(bars))[-1][2:] == (0, 0, 0, 0)


@pytest.mark.parametrize("name", ["industry_pair_correlation", "comovement_clusters"])
def test_comovement_matches_sql_when_industry_spans_multiple_blocks(
    spark, sample_dir, name
):
    sources = Sources.in_folder(spark, sample_dir)
    bars = daily_bars(sources["stock_history"])
    profiles = sources["company_profile"]
    result = getattr(comovement, name)(bars, profiles, block_size=3)
    assert_matches_sql(result, sample_dir, get_query_sql(getattr(queries, name)))


def test_correlation_is_null_when_overlapping_returns_are_constant(spark):
    prices = {
        "clipped": [1, 2, 4, 8, 16, 3],
        "flat": [5, 5, 5, 5, 5, 6],
        "lively": [10, 11, 10, 11, 12],
    }
    bars = [
        bar
        for symbol, series in prices.items()
        for bar in make_flat_bars(symbol, series)
    ]
    profiles = [{"symbol": symbol, "industry": "Nails"} for symbol in prices]
    pairs = comovement.industry_pair_correlation(
        make_df(spark, "stock_history", bars),
        make_df(spark, "company_profile", profiles),
        min_days=4,
    )
    assert collect_sorted_rows(pairs.drop("industry")) == [
        ("clipped", "flat", 5, pytest.approx(-1)),
        ("clipped", "lively", 4, None),
        ("flat", "lively", 4, None),
    ]


def test_capped_weights_match_iterative_redistribution(spark):
    market_caps = np.array([int(1.5**n) for n in range(60)])
    weights = market_caps / market_caps.sum()
    while weights.max() > 0.05 + 1e-15:
        uncapped = weights < 0.05
        weights = np.where(
            uncapped,
            weights * (1 - 0.05 * (~uncapped).sum()) / weights[uncapped].sum(),
            0.05,
        )
    profiles = [
        {"symbol": f"S{n:02}", "sector": "Ore", "mktcap": v}
        for n, v in enumerate(market_caps)
    ]
    result = collect_sorted_rows(
        capped_index_weights(make_df(spark, "company_profile", profiles))
    )
    np.testing.assert_allclose([row[-1] for row in result], weights, rtol=1e-9)


def test_surge_detection_is_exact_at_extreme_volumes(spark):
    baseline_volumes = {"small": "7", "huge": f"{10**29}.00000001"}
    final_volumes = [
        ("small", 10**25),
        *(("huge", f"{5 * 10**29}.0000000{digit}") for digit in (5, 6)),
    ]
    rows = [
        {"symbol": f"{size} {i}", "date": bar[1], "volume": bar[2]}
        for i, (size, volume) in enumerate(final_volumes)
        for bar in make_flat_bars(size, [baseline_volumes[size]] * 30 + [volume])
    ]
    surges = volume_surges(make_df(spark, "stock_history", rows))
    assert collect_sorted_rows(surges, "symbol") == [("huge 2",), ("small 0",)]


def test_trades_exit_on_stop_or_trend_reversal_or_remain_open(spark):
    prices = {
        "stop": [10, 10, 10, 20, 100, 90, 89, 88],
        "trend": [100, 100, 101, 102, 99, 98],
        "lapsed sale": [100, 100, 101, 102, 99],
        "lapsed purchase": [100, 100, 101],
    }
    bars = [
        bar
        for symbol, series in prices.items()
        for bar in make_flat_bars(symbol, series)
    ]
    trades = trend_backtest(make_df(spark, "stock_history", bars), fast=1, slow=3)
    assert collect_sorted_rows(
        trades, "symbol", "entry_price", "exit_price", "exit_reason"
    ) == [
        ("lapsed sale", 102, 99, "open"),
        ("stop", 100, 88, "stop"),
        ("trend", 102, 98, "trend"),
    ]
