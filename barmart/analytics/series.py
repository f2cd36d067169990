"""Daily returns and per-symbol time series arrays for matrix and recursive computations.

A series has at most one point per day, so its length is bounded by the date range.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.prices import clipped, growth
from barmart.operators.metrics import previous

# Minimum number of returns required to report a statistic for a symbol or a pair of symbols.
MIN_RETURNS = 60

# Approximate limit on the number of points a task converts to a matrix at once.
_MAX_POINTS_PER_CHUNK = 300_000


def select_adjusted_prices(bars: DataFrame) -> DataFrame:
    """Select positive adjusted closes, cast to double, as ``price``."""
    adjclose = F.col("adjclose")
    return bars.filter(adjclose > 0).select(
        "symbol", "date", adjclose.cast("double").alias("price")
    )


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the symbol's previous price, regardless of date gaps.

    The return is null on each symbol's first row.
    """
    return prices.withColumn("daily_return", growth(F.col("price"), previous("price")))


def clipped_returns(bars: DataFrame) -> DataFrame:
    """Compute non-null ``daily_return`` values, clipped to the return limit."""
    return (
        with_daily_return(select_adjusted_prices(bars))
        .dropna(subset=["daily_return"])
        .select("symbol", "date", clipped(F.col("daily_return")).alias("daily_return"))
    )


def collect_series(df: DataFrame, column: str) -> DataFrame:
    """Collect each symbol's rows into a date-sorted ``series`` array of (date, value) structs."""
    point = F.struct("date", F.col(column).alias("value"))
    return df.groupBy("symbol").agg(F.sort_array(F.collect_list(point)).alias("series"))


def build_return_series(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build a series of clipped returns for each symbol with at least ``min_returns`` returns."""
    return collect_series(clipped_returns(bars), "daily_return").filter(
        F.size("series") >= min_returns
    )


@dataclass(frozen=True)
class Points:
    """Multiple time series flattened into NumPy arrays.

    ``owners`` holds each point's series index, and ``days`` its date as days since 1970-01-01.
    """

    lengths: np.ndarray
    owners: np.ndarray
    days: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, series: pa.Array | pa.ChunkedArray) -> "Points":
        """Flatten an Arrow column of series."""
        lengths = pc.list_value_length(series).to_numpy()
        points = pc.list_flatten(series)
        return cls(
            lengths,
            np.repeat(np.arange(len(lengths)), lengths),
            pc.struct_field(points, "date").cast(pa.int32()).to_numpy(),
            pc.struct_field(points, "value").to_numpy(),
        )

    def steps(self) -> np.ndarray:
        """Return each point's index within its series."""
        start_offsets = np.cumsum(self.lengths) - self.lengths
        return np.arange(len(self.owners)) - start_offsets[self.owners]

    def by_step(self) -> np.ndarray:
        """Return a matrix with a row per time step and a column per series, zero-padded at the end."""
        matrix = np.zeros((self.lengths.max(), len(self.lengths)))
        matrix[self.steps(), self.owners] = self.values
        return matrix

    def by_day(self, days: np.ndarray, missing: float = 0.0) -> np.ndarray:
        """Return a matrix with a row per series and a column for each of the sorted ``days``."""
        matrix = np.full((len(self.lengths), len(days)), missing)
        matrix[self.owners, np.searchsorted(days, self.days)] = self.values
        return matrix


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches with a ``series`` column into chunks to limit matrix size."""
    for batch in batches:
        max_length = pc.max(pc.list_value_length(batch["series"])).as_py() or 1
        rows_per_chunk = max(_MAX_POINTS_PER_CHUNK // max_length, 1)
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield batch.slice(start, rows_per_chunk)
