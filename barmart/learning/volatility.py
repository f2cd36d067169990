"""A GARCH(1,1) model with variance targeting for every symbol (Bollerslev, 1986)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.analytics.series import Points, pieces, build_return_series

MIN_RETURNS = 250

# Alpha and beta are grid-searched in steps of 1 / _GRID_SIZE, subject to alpha + beta < 1.
_GRID_SIZE = 20


def volatility_model(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per symbol by maximum likelihood and forecast the next volatility.

    Symbols whose returns are all zero are excluded.

    The variance is initialised to the mean squared return v. After a return r it is updated to
    ``v * (1 - alpha - beta) + alpha * r**2 + beta * variance``.
    """
    has_nonzero_return = F.exists("series", lambda point: point["value"] != 0)
    return (
        build_return_series(bars, min_returns)
        .filter(has_nonzero_return)
        .mapInArrow(
            _fit_garch,
            "symbol string, return_count bigint, base_variance double, "
            "alpha double, beta double, next_volatility double",
        )
    )


def _fit_garch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grid-search the GARCH parameters of each symbol.

    Divided by the base variance, the variance is ``1 + alpha * excess``, where the excess depends
    on beta but not on alpha.
    """
    alpha_steps, beta_steps = np.nonzero(
        np.add.outer(range(_GRID_SIZE), range(_GRID_SIZE)) < _GRID_SIZE
    )
    alphas = (alpha_steps / _GRID_SIZE).astype("f4")[:, None]
    for chunk in pieces(batches):
        points = Points.of(chunk["series"])
        squared_returns = points.by_step() ** 2
        base_variance = squared_returns.sum(axis=0) / points.lengths
        shocks = squared_returns / base_variance
        excess = _compute_excess_by_beta(shocks)

        best_idx = np.empty(chunk.num_rows, int)
        for symbol_idx, length in enumerate(points.lengths):
            variance = (
                1 + alphas * excess[:length, symbol_idx].T.astype("f4")[beta_steps]
            )
            loss = (
                np.log(variance) + shocks[:length, symbol_idx].astype("f4") / variance
            )
            best_idx[symbol_idx] = loss.mean(axis=1).argmin()

        alpha = alpha_steps[best_idx] / _GRID_SIZE
        last_excess = excess[
            points.lengths, np.arange(chunk.num_rows), beta_steps[best_idx]
        ]
        yield pa.record_batch(
            {
                "symbol": chunk["symbol"],
                "return_count": points.lengths.astype(np.int64),
                "base_variance": base_variance,
                "alpha": alpha,
                "beta": beta_steps[best_idx] / _GRID_SIZE,
                "next_volatility": np.sqrt(base_variance * (1 + alpha * last_excess)),
            }
        )


def _compute_excess_by_beta(shocks: np.ndarray) -> np.ndarray:
    """Return the exponentially decayed sum of past ``shock - 1``, by step, symbol and beta."""
    betas = np.arange(_GRID_SIZE) / _GRID_SIZE
    excess = np.zeros((len(shocks) + 1, shocks.shape[1], _GRID_SIZE))
    for step, shock in enumerate(shocks):
        excess[step + 1] = (shock - 1)[:, None] + betas * excess[step]
    return excess
