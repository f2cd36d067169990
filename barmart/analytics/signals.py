"""Per-symbol technical indicators and signals."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.analytics.series import (
    Points,
    select_adjusted_prices,
    collect_series,
    pieces,
)
from barmart.functions.decimals import weighted_sum_is_positive
from barmart.operators.metrics import symbol_date_window, with_moving_averages
from barmart.schemas import PRICE

CROSSOVER_PAIRS = ((7, 30), (30, 90))
SURGE_WINDOW_SIZE = 30
SURGE_FACTOR = 5

_INDICATOR_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal", "rsi_14")


def moving_average_crossovers(
    bars: DataFrame, window_pairs: Sequence[tuple[int, int]] = CROSSOVER_PAIRS
) -> DataFrame:
    """Find the days on which a fast moving average of the close crosses a slow one.

    Bars are ignored until the slow window is full, and wherever the averages are equal or null.
    """
    avg_columns = {size: f"avg_{size}" for pair in window_pairs for size in pair}
    numbered_bars = bars.select(
        "symbol",
        "date",
        "close",
        F.row_number().over(symbol_date_window()).alias("nth"),
    )
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)

    trend_flags = {}
    crossover_flags = {}
    crossovers = []
    for fast, slow in window_pairs:
        fast_avg = F.col(avg_columns[fast])
        slow_avg = F.col(avg_columns[slow])
        trend_col = f"side_{fast}_{slow}"
        crossover_col = f"flip_{fast}_{slow}"
        trend_flags[trend_col] = F.when(
            (F.col("nth") >= slow) & (fast_avg != slow_avg), fast_avg > slow_avg
        )
        crossover_flags[crossover_col] = F.col(trend_col) != F.last(
            trend_col, ignorenulls=True
        ).over(preceding_window)
        crossover = F.struct(
            F.lit(fast).alias("fast_rows"),
            F.lit(slow).alias("slow_rows"),
            F.when(F.col(trend_col), "up").otherwise("down").alias("direction"),
            fast_avg.alias("fast_avg"),
            slow_avg.alias("slow_avg"),
        )
        crossovers.append(F.when(F.col(crossover_col), crossover))
    return (
        with_moving_averages(numbered_bars, "close", avg_columns, PRICE)
        .withColumns(trend_flags)
        .withColumns(crossover_flags)
        .where(" OR ".join(crossover_flags))
        .select("symbol", "date", F.inline(F.array_compact(F.array(*crossovers))))
    )


def volume_surges(
    bars: DataFrame, window_size: int = SURGE_WINDOW_SIZE, factor: int = SURGE_FACTOR
) -> DataFrame:
    """Find bars whose volume exceeds ``factor`` times the median of the prior ``window_size`` bars.

    Spark has no sliding median, so windows are sliced from each symbol's series. A floating-point
    prefilter drops clear non-matches, and the few remaining candidates are checked with exact
    decimal arithmetic.
    """
    position = F.col("position")

    def get_middle_values(volumes: Column) -> tuple[Column, Column]:
        sorted_volumes = F.sort_array(
            F.slice(volumes, position - window_size + 1, window_size)
        )
        return sorted_volumes[(window_size - 1) // 2], sorted_volumes[window_size // 2]

    positive_volumes = (
        bars.where("volume > 0")
        .select("symbol", "date", "volume")
        .repartition("symbol")
    )
    exact_volumes = F.col("exact")
    approx_volumes = F.col("rough")
    median = sum(get_middle_values(approx_volumes)) / 2
    is_surge = weighted_sum_is_positive(
        (2, exact_volumes[position]),
        *((-factor, F.col("middle")[index]) for index in (0, 1)),
    )
    return (
        collect_series(positive_volumes, "volume")
        .where(F.size("series") > window_size)
        .withColumn("exact", F.col("series.value"))
        .withColumn("rough", F.array_compact(exact_volumes.cast("array<double>")))
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(window_size), F.size(approx_volumes) - 1)),
        )
        .where(approx_volumes[position] * 1.000001 > median * factor)
        # The explode prevents Spark from inlining the sort into every term of the comparison.
        .withColumn(
            "middle", F.explode(F.array(F.array(*get_middle_values(exact_volumes))))
        )
        .where(is_surge)
        .select(
            "symbol",
            F.col("series")[position]["date"].alias("date"),
            F.col("series")[position]["value"].alias("volume"),
            median.alias("median_volume"),
            (approx_volumes[position] / median).alias("ratio"),
        )
    )


def exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI over each symbol's full history.

    These indicators are recursive and cannot be expressed as window functions. Each task iterates
    over time steps, vectorised across symbols.
    """
    indicator_schema = ", ".join(f"{name} double" for name in _INDICATOR_COLUMNS)
    series = collect_series(select_adjusted_prices(bars).repartition("symbol"), "price")
    return series.mapInArrow(
        _compute_indicators, f"symbol string, date date, {indicator_schema}"
    )


def _compute_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        points = Points.of(chunk["series"])
        prices = points.by_step()
        fast_ema = _compute_ema(prices, 2 / 13)
        slow_ema = _compute_ema(prices, 2 / 27)
        macd = fast_ema - slow_ema
        indicators = (
            fast_ema,
            slow_ema,
            macd,
            _compute_ema(macd, 2 / 10),
            _compute_rsi(prices),
        )
        point_indices = points.steps(), points.owners
        yield pa.record_batch(
            [
                chunk["symbol"].take(points.owners),
                pa.array(points.days).cast(pa.date32()),
                *(
                    pa.array(matrix[point_indices], from_pandas=True)
                    for matrix in indicators
                ),
            ],
            names=["symbol", "date", *_INDICATOR_COLUMNS],
        )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    ema = values.copy()
    for step in range(1, len(values)):
        ema[step] = alpha * values[step] + (1 - alpha) * ema[step - 1]
    return ema


def _compute_rsi(prices: np.ndarray) -> np.ndarray:
    """Compute the 14-period RSI, which is NaN on the first step and until the price changes."""
    deltas = np.diff(prices, axis=0)
    avg_gain = _compute_ema(np.maximum(deltas, 0), 1 / 14)
    avg_abs_change = avg_gain + _compute_ema(np.maximum(-deltas, 0), 1 / 14)
    rsi = np.full_like(prices, np.nan)
    np.divide(100 * avg_gain, avg_abs_change, out=rsi[1:], where=avg_abs_change > 0)
    return rsi
