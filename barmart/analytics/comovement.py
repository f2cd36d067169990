"""Return correlations between companies in the same industry.

Correlations are computed with tiled matrix operations. This avoids generating a row per symbol
pair and day, and distributes large industries across multiple tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmart.analytics.series import MIN_RETURNS, Points, build_return_series
from barmart.functions.keys import is_filled
from barmart.operators.components import connected_components, find_local_roots
from barmart.operators.dedup import get_consistent_columns
from barmart.operators.tiles import BLOCK_SIZE, Tile, map_tiles
from barmart.runtime import materialize

LINK_CORRELATION = 0.6

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_TOLERANCE = 1e-4


def industry_pair_correlation(
    bars: DataFrame,
    profiles: DataFrame,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute Pearson correlations for same-industry pairs sharing at least ``min_days`` days."""
    return map_tiles(
        _build_industry_series(bars, profiles, min_days),
        ["industry"],
        "symbol",
        partial(_build_correlation_pairs, min_days=min_days),
        "symbol_a string, symbol_b string, industry string, shared_days bigint, correlation double",
        block_size,
    )


def comovement_clusters(
    bars: DataFrame,
    profiles: DataFrame,
    threshold: float = LINK_CORRELATION,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster each industry into connected components of strongly correlated symbols.

    Each tile emits only a spanning forest of its graph, so it outputs fewer edges than symbols.
    """
    series = _build_industry_series(bars, profiles, min_days)
    build_edges = partial(_build_spanning_edges, min_days=min_days, threshold=threshold)
    edge_schema = "source string, target string"
    edges = map_tiles(
        series, ["industry"], "symbol", build_edges, edge_schema, block_size
    )
    clusters = connected_components(
        series.select("symbol", "industry"), edges, "symbol"
    )
    return clusters.toDF("symbol", "industry", "cluster_id", "cluster_size")


def _build_industry_series(
    bars: DataFrame, profiles: DataFrame, min_days: int
) -> DataFrame:
    industries = get_consistent_columns(profiles, ["industry"]).where(
        is_filled("industry")
    )
    return materialize(build_return_series(bars, min_days).join(industries, "symbol"))


def _build_correlation_pairs(tile: Tile, min_days: int) -> pa.Table:
    rows, columns, shared_days, correlation = _compute_pairwise_correlations(
        tile, min_days
    )
    indices_a, indices_b = tile.positions(rows, columns)
    return pa.table(
        {
            "symbol_a": tile.members["symbol"].take(indices_a),
            "symbol_b": tile.members["symbol"].take(indices_b),
            "industry": tile.members["industry"].take(indices_a),
            "shared_days": shared_days.astype(np.int64),
            "correlation": pa.array(correlation, from_pandas=True),
        }
    )


def _build_spanning_edges(tile: Tile, min_days: int, threshold: float) -> pa.Table:
    rows, columns, _, correlation = _compute_pairwise_correlations(tile, min_days)
    is_edge = correlation >= threshold
    symbols = tile.members["symbol"]
    roots = find_local_roots(
        len(symbols), *tile.positions(rows[is_edge], columns[is_edge])
    )
    non_roots = np.flatnonzero(roots != np.arange(len(symbols)))
    return pa.table(
        {"source": symbols.take(non_roots), "target": symbols.take(roots[non_roots])}
    )


def _compute_pairwise_correlations(tile: Tile, min_days: int) -> tuple[np.ndarray, ...]:
    """Return each pair's row index, column index, shared day count and correlation.

    The correlation is NaN if either series is constant over the shared days.
    """
    points = Points.of(tile.members["series"])
    returns = points.by_day(np.unique(points.days), missing=np.nan)
    values = np.nan_to_num(returns)
    valid_mask = np.isfinite(returns).astype(float)
    x, y = values[tile.left], values[tile.right]
    mask_x = valid_mask[tile.left]
    mask_y = valid_mask[tile.right]

    shared_days = mask_x @ mask_y.T
    pairs = tile.pairs(shared_days >= min_days)
    count = shared_days[pairs]

    def pairwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left @ right.T)[pairs]

    sum_x = pairwise_dot(x, mask_y)
    sum_y = pairwise_dot(mask_x, y)
    sum_sq_x = pairwise_dot(x * x, mask_y)
    sum_sq_y = pairwise_dot(mask_x, y * y)
    sq_dev_x = sum_sq_x - sum_x**2 / count
    sq_dev_y = sum_sq_y - sum_y**2 / count
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (pairwise_dot(x, y) - sum_x * sum_y / count) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    is_unstable = (sq_dev_x < sum_sq_x * _CANCELLATION_TOLERANCE) | (
        sq_dev_y < sum_sq_y * _CANCELLATION_TOLERANCE
    )
    rows, columns = pairs
    for pair_index in np.flatnonzero(is_unstable):
        correlation[pair_index] = _compute_centred_correlation(
            returns[tile.left[rows[pair_index]]],
            returns[tile.right[columns[pair_index]]],
        )
    return rows, columns, count, np.clip(correlation, -1, 1)


def _compute_centred_correlation(x: np.ndarray, y: np.ndarray) -> float:
    valid_mask = np.isfinite(x) & np.isfinite(y)
    x, y = x[valid_mask], y[valid_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
