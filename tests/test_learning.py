"""Tests for the ML models against brute-force reference fits and held-out data."""

from datetime import date
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmart.learning import ConvergenceError, queries
from barmart.learning.anomalies import bar_anomaly_scores
from barmart.learning.factors import return_factors
from barmart.learning.forecasts import next_bar_direction, volume_forecast
from barmart.learning.segments import (
    RISK_FEATURES,
    sector_classifier,
    symbol_risk_clusters,
)
from barmart.operators.dedup import daily_bars
from barmart.sources.catalog import Sources
from tests.support import (
    assert_matches_select,
    bars_from_returns,
    make_flat_bars,
    make_df,
    build_returns_matrix,
    collect_sorted_rows,
    run_select_to_pandas,
)

FACTORS = ["factor_1", "factor_2", "factor_3"]


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_sector_classifier_beats_majority_class_baseline_on_test_split(
    spark, large_dir
):
    result_df = queries.sector_classifier(spark, large_dir)
    assert_matches_select(
        result_df.drop("predicted_sector"),
        large_dir,
        """SELECT symbol, sector, CASE WHEN coalesce(sector, '') = '' THEN 'unlabelled'
                  WHEN md5(symbol)[1] IN ('0', '1', '2') THEN 'test' ELSE 'train' END AS split
           FROM profiles WHERE description <> ''""",
    )
    result_pdf = to_pandas(result_df)
    train_pdf = result_pdf[result_pdf.split == "train"]
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert set(result_pdf.predicted_sector) <= set(train_pdf.sector)
    assert len(test_pdf) >= 100
    baseline_accuracy = (test_pdf.sector == train_pdf.sector.mode()[0]).mean()
    assert (
        test_pdf.sector == test_pdf.predicted_sector
    ).mean() >= baseline_accuracy + 0.25


def test_sector_classifier_does_not_truncate_long_descriptions(spark):
    keywords = {"Metal": "NAILS", "Food": "crêpes"}
    filler = "The firm has many offices. " * 800
    profiles = [
        {"symbol": f"{sector}{i}", "sector": sector, "description": f"Sells {keyword}."}
        for sector, keyword in keywords.items()
        for i in range(20)
    ]
    unlabelled = [
        {"symbol": f"{s}?", "description": filler + keyword}
        for s, keyword in keywords.items()
    ]
    invalid = [{"symbol": "Blank", "description": ""}, {"description": "Sells nails."}]
    conflicting = [
        {"symbol": "Twin", "description": text} for text in keywords.values()
    ]
    profiles_df = make_df(
        spark, "company_profile", profiles + unlabelled + invalid + conflicting
    )
    rows = sector_classifier(profiles_df).collect()
    assert len(rows) == 42 and {row.split for row in rows} == {
        "train",
        "test",
        "unlabelled",
    }
    assert all(row.symbol.startswith(row.predicted_sector) for row in rows)


def test_sector_classifier_learns_rare_terms_in_large_vocabulary(spark):
    boilerplate = " ".join(
        map("".join, islice(product(ascii_lowercase, repeat=4), 20_500))
    )
    profiles = [
        {
            "symbol": f"{sector}{i}",
            "sector": sector,
            "description": f"{boilerplate} {sector}s",
        }
        for sector, size in {"Metal": 14, "Food": 9, "Energy": 8, "Bank": 11}.items()
        for i in range(size)
    ]
    rows = sector_classifier(make_df(spark, "company_profile", profiles)).collect()
    assert {row.split for row in rows} == {"train", "test"}
    assert all(row.predicted_sector == row.sector for row in rows)


@pytest.mark.parametrize(("sector", "predicted"), [("Metal", "Metal"), ("", None)])
def test_sector_classifier_handles_empty_vocabulary_and_missing_labels(
    spark, sector, predicted
):
    profiles = [
        {"symbol": "A", "description": "42 ?", "sector": sector},
        {"symbol": "B", "description": "unseen words"},
    ]
    result_df = sector_classifier(make_df(spark, "company_profile", profiles))
    assert collect_sorted_rows(result_df, "symbol", "predicted_sector") == [
        ("A", predicted),
        ("B", predicted),
    ]


def converged_kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < 5:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(200):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_risk_cluster_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = queries.symbol_risk_clusters(spark, data_dir)
    assert_matches_select(
        result_df.drop("cluster"),
        data_dir,
        """SELECT symbol,
                  stddev_samp(greatest(-0.2, least(0.2, (close - open) / open))) AS volatility,
                  avg(ln(volume)) AS log_volume, avg(ln(close)) AS log_price
           FROM bars WHERE open > 0 AND close > 0 AND volume > 0
           GROUP BY symbol HAVING count(*) >= 30""",
    )
    result_pdf = to_pandas(result_df)
    points, labels = (
        result_pdf[list(RISK_FEATURES)].to_numpy(),
        result_pdf.cluster.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(5)])
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    best_cost = min(converged_kmeans_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(points)), labels].sum() <= 1.3 * best_cost


def test_risk_clusters_recover_well_separated_price_levels(spark):
    prices = {
        f"{level}{n}": 10**level + n / 100 for level in range(5) for n in range(6)
    }
    bars = [
        bar
        for symbol, price in prices.items()
        for bar in make_flat_bars(symbol, [price] * 30 + [None, 0, -1])
    ]
    bars += make_flat_bars("too short", [1] * 29)
    rows = symbol_risk_clusters(make_df(spark, "stock_history", bars)).collect()
    assert len(rows) == len(prices)
    assert len({(row.symbol[0], row.cluster) for row in rows}) == 5
    assert len({row.cluster for row in rows}) == 5


def test_identical_symbols_share_one_risk_cluster(spark):
    bars_df = make_df(
        spark,
        "stock_history",
        make_flat_bars("A", [2] * 30) + make_flat_bars("B", [2] * 30),
    )
    assert collect_sorted_rows(symbol_risk_clusters(bars_df), "symbol", "cluster") == [
        ("A", 0),
        ("B", 0),
    ]


def test_volume_forecast_beats_previous_volume_baseline(spark, large_dir):
    result_df = queries.volume_forecast(spark, large_dir)
    assert_matches_select(
        result_df.drop("predicted"),
        large_dir,
        """SELECT symbol, date, ln(volume) AS actual, lag(ln(volume)) OVER w AS baseline
           FROM bars WHERE volume > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
           QUALIFY row_number() OVER w > 30 AND date >= '2025-10-01'""",
    )
    result_pdf = to_pandas(result_df)
    assert np.isfinite(result_pdf.predicted).all()
    model_error, baseline_error = (
        np.linalg.norm(result_pdf[c] - result_pdf.actual)
        for c in ("predicted", "baseline")
    )
    assert model_error <= 0.92 * baseline_error


def test_forecasts_learn_alternating_pattern_and_skip_invalid_bars(spark):
    alternating_prices = [100, 102, None, 100, 0, 102, -5] * 40
    bars_df = make_df(
        spark,
        "stock_history",
        make_flat_bars("A", alternating_prices) + make_flat_bars("new", [1, 2]),
    )
    test_start_date = date(2024, 8, 1)
    volumes_pdf = to_pandas(volume_forecast(bars_df, test_start_date))
    directions_pdf = to_pandas(next_bar_direction(bars_df, test_start_date))
    assert len(volumes_pdf) == len(directions_pdf) == 38
    np.testing.assert_allclose(volumes_pdf.predicted, volumes_pdf.actual, atol=1e-6)
    np.testing.assert_allclose(
        directions_pdf.up_probability, directions_pdf.went_up, atol=0.02
    )


def roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_next_bar_direction_matches_reversal_auc_and_is_calibrated(spark, large_dir):
    reference_sql = """SELECT symbol, date, r > 0 AS went_up,
                         lag(r) OVER (PARTITION BY symbol ORDER BY date) AS last
                  FROM clipped_returns QUALIFY last IS NOT NULL AND date >= '2025-10-01'"""
    result_pdf = to_pandas(queries.next_bar_direction(spark, large_dir))
    expected_pdf = run_select_to_pandas(large_dir, reference_sql)
    joined_pdf = result_pdf.merge(expected_pdf, on=["symbol", "date", "went_up"])
    assert len(joined_pdf) == len(result_pdf) == len(expected_pdf)
    assert joined_pdf.up_probability.between(0, 1).all()
    reversal_auc = roc_auc(-joined_pdf["last"], joined_pdf.went_up)
    assert roc_auc(joined_pdf.up_probability, joined_pdf.went_up) >= reversal_auc - 0.02
    assert ((joined_pdf.up_probability - joined_pdf.went_up) ** 2).mean() <= 0.255


@pytest.mark.parametrize(
    ("forecast", "column"),
    [(volume_forecast, "predicted"), (next_bar_direction, "up_probability")],
)
def test_forecasts_have_no_lookahead_bias(spark, sample_dir, forecast, column):
    bars_df = daily_bars(Sources.in_folder(spark, sample_dir)["stock_history"])
    date_col = F.col("date")
    test_start_date = date(2025, 10, 1)
    multiplier = F.when(date_col >= test_start_date, 3).otherwise(1)
    perturbed_df = bars_df.withColumns(
        {
            name: F.col(name).cast("decimal(26,8)") * multiplier
            for name in ("volume", "adjclose")
        }
    )
    before, after = (
        dict(
            collect_sorted_rows(
                forecast(df).where(date_col == test_start_date), "symbol", column
            )
        )
        for df in (bars_df, perturbed_df)
    )
    assert before and after == pytest.approx(before)


def assert_top_principal_components(result_df, returns_matrix):
    result_pdf = to_pandas(result_df).sort_values("date")
    assert list(result_pdf.date) == list(returns_matrix.columns)
    assert list(result_pdf.symbol_count) == list(returns_matrix.count())
    returns = returns_matrix.fillna(0).to_numpy()
    factors = result_pdf[FACTORS].to_numpy()
    np.testing.assert_allclose(factors.T @ factors, np.eye(3), atol=1e-9)
    singular_values = np.linalg.svd(returns, compute_uv=False)[:3]
    np.testing.assert_allclose(
        np.linalg.norm(returns @ factors, axis=0), singular_values, rtol=0.005
    )
    assert (factors.max(axis=0) == np.abs(factors).max(axis=0)).all()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_return_factors_are_the_leading_singular_vectors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_top_principal_components(
        queries.return_factors(spark, data_dir), build_returns_matrix(data_dir)
    )


def test_return_factors_converge_when_the_basis_cannot_span_all_days(spark, sample_dir):
    bars_df = daily_bars(Sources.in_folder(spark, sample_dir)["stock_history"])
    assert_top_principal_components(
        return_factors(bars_df, block_width=15), build_returns_matrix(sample_dir)
    )


def test_unconverged_fit_raises_convergence_error(spark, sample_dir):
    bars_df = daily_bars(Sources.in_folder(spark, sample_dir)["stock_history"])
    with pytest.raises(ConvergenceError, match="1 passes"):
        return_factors(bars_df, max_passes=1)
    with pytest.raises(ConvergenceError, match="0 steps"):
        symbol_risk_clusters(bars_df, max_steps=0)


@pytest.mark.parametrize(("move", "rank"), [(0.01, 1), (0.0, 0)])
def test_factors_beyond_matrix_rank_are_null(spark, move, rank):
    returns = dict.fromkeys("ABC", [move, -move] * 30)
    result_pdf = to_pandas(
        return_factors(make_df(spark, "stock_history", bars_from_returns(returns)))
    )
    assert list(result_pdf[FACTORS].count()) == [60] * rank + [0] * (3 - rank)


def reference_garch(returns, alpha, beta):
    base_variance = np.mean(returns**2)
    variance, loss = base_variance + 0 * alpha, 0
    for daily_return in returns:
        loss += np.log(variance) + daily_return**2 / variance
        variance = (
            base_variance * (1 - alpha - beta)
            + alpha * daily_return**2
            + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_volatility_model_matches_grid_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    returns_by_symbol = {
        symbol: row.dropna().to_numpy()
        for symbol, row in build_returns_matrix(data_dir).iterrows()
    }
    eligible_symbols = {
        symbol
        for symbol, values in returns_by_symbol.items()
        if len(values) >= 250 and values.any()
    }
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    fits = queries.volatility_model(spark, data_dir).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(eligible_symbols)
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        loss, volatility = reference_garch(returns, fit.alpha, fit.beta)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        assert loss <= reference_garch(returns, *grid)[0].min() + 1e-5
        assert fit.return_count == len(returns)
        assert fit.base_variance == pytest.approx(np.mean(returns**2), rel=1e-9)
        assert fit.next_volatility == pytest.approx(volatility, rel=1e-9)


def test_same_price_move_is_anomalous_only_for_low_volatility_symbols(spark):
    rng = np.random.default_rng(5)
    volatility_by_sector = {"Calm": 0.005, "Wild": 0.06}
    returns = {
        f"{sector}{i}": rng.normal(0, volatility, 60)
        for sector, volatility in volatility_by_sector.items()
        for i in range(8)
    }
    returns["Calm0"][9] = returns["Wild0"][9] = 0.12
    returns["Calm0"][10] = 1 / 1.12 - 1
    bars = [list(bar) for bar in bars_from_returns(returns, start_price=20)]
    volume_spike_bar = bars[100]
    volume_spike_bar[6] *= 100_000
    profiles = [{"symbol": symbol, "sector": symbol[:4]} for symbol in returns]
    edge_case_bars = [
        ("Lone", date(2024, 1, 1), None, 0, -1, 5),
        *make_flat_bars("Void", [None, 0]),
    ]

    result_df = bar_anomaly_scores(
        make_df(spark, "stock_history", bars + edge_case_bars),
        make_df(spark, "company_profile", profiles),
    )
    assert collect_sorted_rows(
        result_df, "review_rank", "symbol", "date", "reason"
    ) == [
        (1, *volume_spike_bar[:2], "volume"),
        (2, "Calm0", date(2024, 1, 11), "price_move"),
    ]
