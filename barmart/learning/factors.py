"""Compute the leading common factors of daily returns using restarted block Lanczos iteration.

The return matrix X has one row per symbol and one column per day, with zeros for missing returns.
X stays distributed; only matrices with one row per calendar day are collected or broadcast.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.analytics.series import Points, pieces, build_return_series
from barmart.learning import ConvergenceError
from barmart.runtime import materialized

FACTOR_COUNT = 3

# Number of new basis vectors multiplied in each pass over X.
BLOCK_WIDTH = 96

# A factor has converged once its relative residual under ``X.T @ X`` is within this tolerance.
_RESIDUAL_TOLERANCE = 1e-3

_MAX_BASIS_BLOCKS = 3

# Eigenvalues below this fraction of the largest are numerical noise, beyond the rank of X.
_RANK_TOLERANCE = 1e-13

_MATRIX_ROW_SCHEMA = "position bigint, cells binary"


def return_factors(
    bars: DataFrame,
    num_factors: int = FACTOR_COUNT,
    block_width: int = BLOCK_WIDTH,
    max_passes: int = 50,
) -> DataFrame:
    """Return the top right singular vectors of X as ``factor_1`` and so on, one row per day.

    Each has unit norm, and its largest-magnitude entry is positive. Factors beyond the rank of X
    are null.

    Raises:
        ConvergenceError: If the factors do not converge within ``max_passes`` passes over X.
    """
    with materialized(build_return_series(bars)) as series:
        daily_table = (
            series.select(F.explode("series.date").alias("date"))
            .groupBy("date")
            .agg(F.count("*").alias("symbol_count"))
            .toArrow()
            .sort_by("date")
        )
        days = daily_table["date"].cast(pa.int32()).to_numpy()
        width = max(block_width, num_factors)
        factors = (
            _compute_top_singular_vectors(series, days, num_factors, width, max_passes)
            if len(days)
            else []
        )

    for index in range(num_factors):
        values = factors[index] if index < len(factors) else [None] * len(days)
        daily_table = daily_table.append_column(
            f"factor_{index + 1}", pa.array(values, pa.float64())
        )
    return bars.sparkSession.createDataFrame(daily_table)


def _compute_top_singular_vectors(
    series: DataFrame, days: np.ndarray, num_factors: int, width: int, max_passes: int
) -> list[np.ndarray]:
    """Extend the basis with Ritz vector residuals until the top ``num_factors`` converge."""
    basis = gram_product = np.empty((len(days), 0))
    directions = np.random.default_rng(0).standard_normal((len(days), width))
    for _ in range(max_passes):
        new_block = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_block])
        gram_product = np.hstack(
            [gram_product, _multiply_gram_matrix(series, days, new_block)]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        top_idx = np.argsort(-eigenvalues)[: _MAX_BASIS_BLOCKS * width]
        eigenvalues = eigenvalues[top_idx]
        eigenvectors = eigenvectors[:, top_idx]
        basis = basis @ eigenvectors
        gram_product = gram_product @ eigenvectors

        directions = (gram_product - basis * eigenvalues)[:, :width]
        noise_floor = eigenvalues[0] * _RANK_TOLERANCE
        residual_norms = np.linalg.norm(directions[:, :num_factors], axis=0)
        if (
            residual_norms
            <= _RESIDUAL_TOLERANCE * eigenvalues[:num_factors] + noise_floor
        ).all():
            factors = basis.T[:num_factors][eigenvalues[:num_factors] > noise_floor]
            return [
                factor * np.sign(factor[np.abs(factor).argmax()]) for factor in factors
            ]
    raise ConvergenceError(f"the return factors did not settle in {max_passes} passes")


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` as per-partition partial products, summed after a shuffle."""
    shape = basis.shape
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in pieces(batches):
            returns = Points.of(chunk["series"]).by_day(days)
            total += returns.T @ (returns @ broadcast_basis.value)
        yield _matrix_to_batch(total)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _matrix_to_batch(_sum_matrix_batches(batches, shape))

    partial_products = series.select("series").mapInArrow(
        multiply_partition, _MATRIX_ROW_SCHEMA
    )
    sums = (
        partial_products.repartition("position")
        .mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
        .toArrow()
    )
    broadcast_basis.destroy()
    return _sum_matrix_batches(sums.to_batches(), shape)


def _matrix_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    positions = np.flatnonzero(matrix.any(axis=1))
    cells = pa.array(
        [matrix[position].tobytes() for position in positions], pa.binary()
    )
    return pa.record_batch({"position": positions, "cells": cells})


def _sum_matrix_batches(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, ...]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        for position, cells in zip(
            batch["position"].to_pylist(), batch["cells"].to_pylist()
        ):
            total[position] += np.frombuffer(cells)
    return total
