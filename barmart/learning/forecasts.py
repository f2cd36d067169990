"""Next-bar forecasts per symbol, trained on one period and applied to the next.

Every feature of a bar is computed only from the symbol's earlier bars.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.analytics.series import clipped_returns
from barmart.functions.prices import clipped
from barmart.operators.metrics import symbol_date_window, previous
from barmart.runtime import materialize

TEST_START_DATE = date(2025, 10, 1)

# Lookback windows, in bars, for the moving averages of log volume used as features.
_VOLUME_WINDOW_SIZES = (2, 5, 10, 30)

# Returns are scaled by a typical daily move and passed through tanh to limit outlier influence.
_RETURN_SCALE = 0.03
_MAX_PROBABILITY_OFFSET = 0.49


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: Column
) -> Column:
    """Fit a linear model with an intercept and return its prediction as a column expression.

    The normal equations are computed in one aggregation, so the training data is scanned once.
    With no training rows the prediction is 0, and collinear features share their weight.
    """
    inputs = [F.lit(1.0), *(F.col(name) for name in features)]
    terms = [*inputs, target]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = train_df.agg(*(F.sum(terms[i] * terms[j]) for i, j in index_pairs)).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = total or 0.0
    weights = np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-10)[
        0
    ]
    return sum(value * weight for value, weight in zip(inputs, weights.tolist()))


def volume_forecast(bars: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Forecast log volume for bars from ``test_from`` on, with the previous bar's as a baseline.

    The model estimates mean reversion from the last log volume towards its moving averages.
    """
    bar_date = F.col("date")
    baseline = F.col("baseline")
    features = [f"pull_{size}" for size in _VOLUME_WINDOW_SIZES]
    examples = materialize(_build_volume_examples(bars))
    delta = fit_least_squares(
        examples.filter(bar_date < test_from), features, F.col("actual") - baseline
    )
    predicted = (baseline + delta).alias("predicted")
    return examples.filter(bar_date >= test_from).select(
        "symbol", bar_date, "actual", baseline, predicted
    )


def _build_volume_examples(bars: DataFrame) -> DataFrame:
    total = F.col("earlier_total")
    baseline = F.col("baseline")
    history_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    history_cols = {
        "baseline": previous("actual"),
        "earlier_total": F.coalesce(F.sum("actual").over(history_window), F.lit(0.0)),
    }
    features = {
        f"pull_{n}": (total - previous(total, n)) / n - baseline
        for n in _VOLUME_WINDOW_SIZES
    }
    return (
        bars.filter("volume > 0")
        .select("symbol", "date", F.log(F.col("volume").cast("double")).alias("actual"))
        .withColumns(history_cols)
        .withColumns(features)
        .dropna(subset=list(features))
        .drop(total)
    )


def next_bar_direction(bars: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Predict the probability that each bar from ``test_from`` on closes higher.

    The previous return is used to model reversals and the tendency of a flat price to stay flat.
    A linear probability model minimises the Brier score directly, and daily probabilities are so
    close to 0.5 that a logistic curve would be nearly linear in that range.
    """
    bar_date = F.col("date")
    centred_label = F.col("went_up").cast("double") - 0.5
    examples = materialize(_build_direction_examples(bars))
    offset = fit_least_squares(
        examples.filter(bar_date < test_from), ["last", "was_flat"], centred_label
    )
    probability = (clipped(offset, _MAX_PROBABILITY_OFFSET) + 0.5).alias(
        "up_probability"
    )
    return examples.filter(bar_date >= test_from).select(
        "symbol", bar_date, "went_up", probability
    )


def _build_direction_examples(bars: DataFrame) -> DataFrame:
    daily_return = F.col("daily_return")
    return (
        clipped_returns(bars)
        .withColumn("move", F.tanh(daily_return / _RETURN_SCALE))
        .select(
            "symbol",
            "date",
            (daily_return > 0).alias("went_up"),
            previous("move").alias("last"),
            (previous("move") == 0).cast("double").alias("was_flat"),
        )
        .dropna(subset=["last"])
    )
