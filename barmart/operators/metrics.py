"""Window metrics over each symbol's bars, ordered by date.

Window frames are row-based rather than date-based, and are partial at the start of a symbol's
history. Nulls count toward the frame size but are excluded from the average. Inputs have one bar
per symbol and date, so window partition size is bounded by the calendar. All windows in this
module share a single shuffle and sort.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barmart.functions.dates import date_literal
from barmart.functions.decimals import exact_difference, rounded_quotient
from barmart.functions.prices import close_change, close_change_pct
from barmart.schemas import CENTS, PRICE

WINDOW_SIZES = (7, 30, 90)

# Number of preceding rows needed to compute a bar's metrics.
CONTEXT_ROWS = max(WINDOW_SIZES) - 1

CLOSE_AVERAGE_COLUMNS = {size: f"moving_avg_{size}_day" for size in WINDOW_SIZES}
ADJCLOSE_AVERAGE_COLUMNS = {size: f"moving_avg_{size}_days" for size in WINDOW_SIZES}
CLOSE_METRIC_COLUMNS = (
    "daily_change",
    "daily_change_pct",
    *CLOSE_AVERAGE_COLUMNS.values(),
)


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a per-symbol window from the first row through the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def previous(column: Column | str, offset: int = 1) -> Column:
    """Return ``column`` lagged by ``offset`` rows within each symbol."""
    return F.lag(column, offset).over(symbol_date_window())


def filter_with_lookback(bars: DataFrame, start: date) -> DataFrame:
    """Keep bars on or after ``start``, plus the lookback rows needed to compute their metrics."""
    is_before_lookback = F.lead("date", CONTEXT_ROWS).over(
        symbol_date_window()
    ) < date_literal(start)
    return (
        bars.withColumn("_early", is_before_lookback)
        .filter("_early IS NOT TRUE")
        .drop("_early")
    )


def with_rolling_totals(
    bars: DataFrame, column: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``sum_N`` and ``count_N`` of the non-null decimal values in the last N bars.

    Spark recomputes a sliding-frame aggregate for every row. Subtracting two cumulative sums is
    equally exact for decimals, and its cost is independent of N.
    """
    cumulative = {
        "_total": F.sum(column).over(cumulative_window()),
        "_count": F.count(column).over(cumulative_window()),
    }
    zero = F.lit(0)
    total = F.coalesce("_total", zero)
    count = F.col("_count")
    rolling = {}
    for size in window_sizes:
        lagged_total, lagged_count = (
            F.coalesce(previous(name, size), zero) for name in cumulative
        )
        rolling[f"sum_{size}"] = exact_difference(total, lagged_total)
        rolling[f"count_{size}"] = count - lagged_count
    return bars.withColumns(cumulative).withColumns(rolling).drop(*cumulative)


def with_moving_averages(
    bars: DataFrame,
    column: str,
    output_columns: Mapping[int, str],
    result_type: DecimalType,
) -> DataFrame:
    """Add the N-bar average of ``column`` as ``output_columns[N]``, rounded to ``result_type``."""
    averages = [
        rounded_quotient(
            F.col(f"sum_{size}"), F.col(f"count_{size}"), result_type
        ).alias(name)
        for size, name in output_columns.items()
    ]
    return with_rolling_totals(bars, column, list(output_columns)).select(
        *bars.columns, *averages
    )


def with_adjclose_averages(bars: DataFrame) -> DataFrame:
    """Add the full-refresh fact's adjusted-close moving averages, rounded to two decimal places."""
    return with_moving_averages(bars, "adjclose", ADJCLOSE_AVERAGE_COLUMNS, CENTS)


def with_close_metrics(bars: DataFrame) -> DataFrame:
    """Add the incremental fact's metrics: close-to-close change and close moving averages."""
    close = F.col("close")
    prev_close = F.col("_last_close")
    bars = bars.withColumn("_last_close", previous(close))
    return (
        with_moving_averages(bars, "close", CLOSE_AVERAGE_COLUMNS, PRICE)
        .withColumn("daily_change", close_change(close, prev_close))
        .withColumn("daily_change_pct", close_change_pct(close, prev_close))
        .drop("_last_close")
    )
