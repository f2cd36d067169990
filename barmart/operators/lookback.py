"""Select the bars an incremental load restates and the earlier bars it reads as context."""

from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import date_key, date_literal, first_date_on_or_after_key
from barmart.operators.dedup import daily_bars, drop_null_keys
from barmart.operators.joins import join_lookup
from barmart.operators.metrics import (
    CONTEXT_ROWS,
    with_close_metrics,
    filter_with_lookback,
)
from barmart.schemas import BAR_KEY, MEASURES

RESTATEMENT_DAYS = 89

# Enough calendar days of context for symbols that trade most days. Others are read further back.
CONTEXT_DAYS = 2 * CONTEXT_ROWS


class LookbackMode(StrEnum):
    """How the lookback window is derived from the high-water mark.

    ``ROWS`` restates a number of calendar days and reads enough earlier bars to fill the longest
    window frame, so restated metrics match those of a full load.

    ``DATE_KEY`` subtracts from the yyyyMMdd watermark as a plain integer, for parity with warehouses
    loaded that way. It reads at most two months, so it overwrites long moving averages with values
    computed over truncated windows.
    """

    ROWS = "rows"
    DATE_KEY = "date_key"


@dataclass(frozen=True)
class Lookback:
    """Restatement window of an incremental load. Watermarks are date keys, 0 before any load."""

    mode: LookbackMode = LookbackMode.ROWS
    days: int = RESTATEMENT_DAYS

    def __post_init__(self) -> None:
        if self.mode not in tuple(LookbackMode) or self.days < 0:
            raise ValueError(
                f"not a valid lookback: mode {self.mode!r}, {self.days} days"
            )

    def restated_from(self, watermark: int) -> date:
        """Return the first date to restate in a fact table loaded through ``watermark``."""
        if self.mode == LookbackMode.DATE_KEY:
            return first_date_on_or_after_key(watermark - self.days)
        watermark_date = first_date_on_or_after_key(watermark)
        return watermark_date - min(
            timedelta(days=self.days), watermark_date - date.min
        )

    def seen_from(self, watermark: int) -> date:
        """Return the earliest date the load reads, including context."""
        if self.mode == LookbackMode.DATE_KEY:
            return first_date_on_or_after_key(watermark - self.days - CONTEXT_ROWS)
        return date.min

    def bars_in_reach(self, raw: DataFrame, watermark: int) -> DataFrame:
        """Return the bars to restate plus the earlier bars needed to compute their metrics.

        Date filters are pushed down to the scan, and ``close`` is the only measure read for earlier
        bars. Bars more than ``CONTEXT_DAYS`` before the restatement window are shuffled only for
        symbols with too little recent history.
        """
        if not watermark:
            return daily_bars(raw)
        bar_date = F.col("date")
        start = self.restated_from(watermark)
        context_rows = raw.filter(bar_date < date_literal(start)).select(
            *BAR_KEY, "close"
        )
        if self.mode == LookbackMode.DATE_KEY:
            context_rows = context_rows.filter(
                bar_date >= date_literal(self.seen_from(watermark))
            )
        else:
            is_recent = bar_date >= F.date_sub(date_literal(start), CONTEXT_DAYS)
            sparse_symbols = _find_symbols_missing_context(raw.filter(is_recent), start)
            older_rows = join_lookup(
                context_rows.filter(~is_recent), sparse_symbols, ["symbol"], "left_semi"
            )
            context_rows = context_rows.filter(is_recent).union(older_rows)
        # Co-partition both sides of the union so that per-symbol windows need no extra shuffle.
        restated_rows = raw.filter(bar_date >= date_literal(start))
        bars = daily_bars(restated_rows, MEASURES, raw).unionByName(
            daily_bars(context_rows, ["close"], raw), allowMissingColumns=True
        )
        return filter_with_lookback(bars, start)

    def restated_bars(self, raw: DataFrame, watermark: int) -> DataFrame:
        """Return the bars in the restatement window with their metrics."""
        bars = with_close_metrics(self.bars_in_reach(raw, watermark))
        return bars.filter(F.col("date") >= date_literal(self.restated_from(watermark)))


def _find_symbols_missing_context(recent: DataFrame, start: date) -> DataFrame:
    """Return symbols with bars on or after ``start`` but too few ``recent`` bars before it.

    Distinct days are counted with a bitmap, so each symbol's rows are combined before the shuffle.
    """
    day_offset = F.date_diff(date_literal(start), "date") - 1
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), day_offset % 64)
    bitmap_words = (
        F.bit_or(
            F.when(day_offset.between(word_start, word_start + 63), day_bit).otherwise(
                0
            )
        )
        for word_start in range(0, CONTEXT_DAYS, 64)
    )
    is_missing_context = (
        sum(map(F.bit_count, bitmap_words)) < CONTEXT_ROWS
    ) & F.bool_or(day_offset < 0)
    symbols = (
        drop_null_keys(recent)
        .groupBy("symbol")
        .agg(is_missing_context.alias("is_short"))
    )
    return symbols.filter("is_short").select("symbol")


def filter_above_watermark(raw: DataFrame, watermark: int) -> DataFrame:
    """Return rows whose date key is above ``watermark``, using a filter that can be pushed down."""
    bar_date = F.col("date")
    return raw.filter(
        bar_date > date_literal(first_date_on_or_after_key(watermark))
        if watermark
        else bar_date.isNotNull()
    )


def high_water_mark(rows: DataFrame, column: str = "date") -> DataFrame:
    """Return one row with the latest date key as ``high_water_mark``, or 0 if there is none."""
    return rows.agg(
        F.coalesce(date_key(F.max(column)), F.lit(0)).alias("high_water_mark")
    )
