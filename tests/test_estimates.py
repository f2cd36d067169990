"""Test sketches and approximate similarity search against exact results."""

import math
from datetime import timedelta

import numpy as np
import pytest

from barmart.analytics import queries as analytics
from barmart.analytics.sectors import QUANTILES
from barmart.analytics.similarity import choose_bands, similar_symbols
from barmart.quality import queries as quality
from barmart.quality.profiling import find_heavy_hitter_symbols
from tests.support import (
    bars_from_returns,
    make_df,
    build_returns_matrix,
    collect_sorted_rows,
    run_select_to_pandas,
)


@pytest.fixture(params=["large", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_source_profile_has_exact_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    rows = quality.approx_source_profile(spark, data_dir).collect()
    profile = {row.column_name: row for row in rows}
    raw = run_select_to_pandas(data_dir, "SELECT * FROM stock_history")
    assert set(profile) == {*raw.columns, "symbol+date"}
    for name, row in profile.items():
        values = raw[name.split("+")].dropna()
        assert (row.row_count, row.null_count) == (len(raw), len(raw) - len(values))
        assert is_within_tolerance(row.distinct_estimate, len(values.drop_duplicates()))


def test_active_symbol_estimates_are_within_tolerance(spark, data_dir):
    trades = run_select_to_pandas(
        data_dir, "SELECT symbol, date FROM bars WHERE volume > 0"
    )
    symbols_by_date = trades.groupby("date").symbol.agg(set).to_dict()
    result = quality.approx_active_symbols(spark, data_dir).collect()
    assert sorted(row.date for row in result) == sorted(symbols_by_date)
    for row in result:
        for window_days in (7, 30, 90):
            daily_symbols = (
                symbols_by_date.get(row.date - timedelta(lag), ())
                for lag in range(window_days)
            )
            assert row[f"active_{window_days}"] >= 1
            assert is_within_tolerance(
                row[f"active_{window_days}"], len(set().union(*daily_symbols))
            )


def test_heavy_hitters_include_all_symbols_above_one_percent(spark, data_dir):
    counts = run_select_to_pandas(
        data_dir, "SELECT symbol FROM all_rows"
    ).symbol.value_counts()
    total = counts.sum()
    result = quality.approx_heavy_symbols(spark, data_dir).collect()
    assert set(counts.index[counts >= 0.01 * total]) <= {row.symbol for row in result}
    for row in result:
        assert row.total_rows == total
        assert counts[row.symbol] >= 0.008 * total
        assert abs(row.row_estimate - counts[row.symbol]) <= 0.002 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    raw = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 1000 BETWEEN 1 AND 7 THEN 'light' "
        "ELSE string(id) END AS symbol"
    )
    [(symbol, estimate, total)] = collect_sorted_rows(find_heavy_hitter_symbols(raw))
    assert (symbol, total) == ("", 300_000)
    assert abs(estimate - 3000) <= 600


def test_return_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = run_select_to_pandas(
        data_dir,
        """SELECT sector, year(date) AS year, list_sort(list((close - open) / open)) AS returns
           FROM bars LEFT JOIN profiles USING (symbol) WHERE open > 0 AND close > 0 GROUP BY ALL""",
    )
    rows = analytics.approx_return_quantiles(spark, data_dir).collect()
    result = {(row.sector, row.year): row for row in rows}
    assert len(result) == len(exact)
    for sector, year, returns in exact.itertuples(index=False):
        row, n = result[sector, year], len(returns)
        assert row.bar_count == n
        for name, quantile in QUANTILES.items():
            low = returns[max(math.floor((quantile - 0.002) * n), 1) - 1]
            high = returns[min(math.ceil((quantile + 0.002) * n) + 1, n) - 1]
            assert low - 1e-9 <= row[name] <= high + 1e-9


def assert_finds_similar_pairs(result, symbols, returns):
    norms = np.linalg.norm(returns, axis=1, keepdims=True)
    unit_vectors = np.divide(
        returns, norms, out=np.zeros_like(returns), where=norms > 0
    )
    cosine_similarities = unit_vectors @ unit_vectors.T
    pair_indices = np.argwhere(np.triu(cosine_similarities, 1) >= 0.8)
    expected = {
        (symbols[a], symbols[b]): cosine_similarities[a, b] for a, b in pair_indices
    }
    actual = collect_sorted_rows(result)
    assert len({row[:2] for row in actual}) == len(actual)
    for symbol_a, symbol_b, similarity in actual:
        assert similarity == pytest.approx(expected[symbol_a, symbol_b], abs=1e-6)
    assert len(expected) - len(actual) <= max(1, 0.02 * len(expected))
    return len(expected)


def test_similar_symbols_match_brute_force(spark, data_dir):
    matrix = build_returns_matrix(data_dir).fillna(0)
    result = analytics.approx_similar_symbols(spark, data_dir)
    assert_finds_similar_pairs(result, matrix.index, matrix.to_numpy())


def test_finds_similar_symbols_near_threshold_and_with_many_duplicates(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(0, 0.02, (300, 80))
    noisy_copies = originals + rng.normal(0, 0.014, originals.shape)
    duplicates = np.tile(originals[0], (600, 1))
    returns = np.vstack([originals, noisy_copies, duplicates, np.zeros((2, 80))])
    symbols = [f"S{i:04}" for i in range(len(returns))]
    bars = make_df(
        spark, "stock_history", bars_from_returns(dict(zip(symbols, returns)))
    )
    pair_count = assert_finds_similar_pairs(
        similar_symbols(bars, bucket_size=8), symbols, returns
    )
    assert pair_count > 600 * 599 / 2 + 150


@pytest.mark.parametrize("buckets", [0, 5, 10_000])
def test_lsh_bands_meet_target_miss_rate(buckets):
    bands = choose_bands(buckets, flip_chance=0.2, miss_rate=0.01)
    assert 2 ** len(bands[0]) >= buckets
    assert (1 - 0.8 ** len(bands[0])) ** len(bands) <= 0.01
