"""Reconcile full-rebuild and incremental fact loads, and compare the two lookback modes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import date_key, date_literal
from barmart.functions.keys import any_of
from barmart.functions.trading_days import TradingCalendar
from barmart.operators.dedup import (
    daily_bars,
    drop_null_keys,
    get_consistent_columns,
    get_consistent_rows,
)
from barmart.operators.lookback import Lookback, LookbackMode, high_water_mark
from barmart.operators.metrics import (
    previous,
    filter_with_lookback,
    with_moving_averages,
)
from barmart.schemas import PRICE

_DRIFT_WINDOW_SIZES = (30, 90)


def reconcile_facts(
    bars_df: DataFrame,
    listings_df: DataFrame,
    profiles_df: DataFrame,
    calendar: TradingCalendar,
) -> DataFrame:
    """Compare incremental and full-rebuild fact row counts per symbol and explain any mismatch.

    ``opposite_signs`` counts rows in both tables whose ``daily_change`` has opposite signs: the
    full rebuild computes it from the open, the incremental load from the previous close.
    """
    close = F.col("close")
    is_trading_day = calendar.is_trading_day(F.col("date"))
    has_opposite_signs = (
        F.signum(close - F.col("open")) * F.signum(close - previous(close)) < 0
    )
    counts_df = (
        bars_df.withColumn("opposite", has_opposite_signs)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("incremental_rows"),
            F.count_if(is_trading_day).alias("trading_rows"),
            F.count_if(is_trading_day & F.col("opposite")).alias("opposite_rows"),
        )
    )
    listed_df = get_consistent_rows(listings_df).select(
        "symbol", F.lit(True).alias("listed")
    )
    profiled_df = get_consistent_columns(profiles_df, []).withColumn(
        "profiled", F.lit(True)
    )
    is_in_rebuild = F.col("listed") & F.col("profiled")
    reason = (
        F.when(F.isnull("listed"), "no_listing")
        .when(F.isnull("profiled"), "no_profile")
        .when(F.col("trading_rows") != F.col("incremental_rows"), "shut_days")
        .otherwise("none")
    )
    return (
        counts_df.join(listed_df, "symbol", "left")
        .join(profiled_df, "symbol", "left")
        .select(
            "symbol",
            "incremental_rows",
            F.when(is_in_rebuild, F.col("trading_rows"))
            .otherwise(0)
            .alias("full_rows"),
            reason.alias("reason"),
            F.when(is_in_rebuild, F.col("opposite_rows"))
            .otherwise(0)
            .alias("opposite_signs"),
        )
    )


def measure_lookback_drift(raw_df: DataFrame) -> DataFrame:
    """Return exact and truncated-lookback metrics for rows that a date-key reload would change."""
    max_date = high_water_mark(drop_null_keys(raw_df)).first()[0]
    lookback = Lookback(LookbackMode.DATE_KEY)
    bar_date = F.col("date")
    restatement_start = lookback.restated_from(max_date)
    variants = {
        "exact": F.col("close"),
        "cut": F.when(
            bar_date >= date_literal(lookback.seen_from(max_date)), F.col("close")
        ),
    }
    bars_df = filter_with_lookback(
        daily_bars(raw_df, ["close"]), restatement_start
    ).withColumns(variants)
    for variant in variants:
        avg_columns = {size: f"{variant}_avg_{size}" for size in _DRIFT_WINDOW_SIZES}
        bars_df = with_moving_averages(bars_df, variant, avg_columns, PRICE)
    bars_df = bars_df.withColumns(
        {
            f"{variant}_change": F.col(variant) - previous(variant)
            for variant in variants
        }
    )

    metrics = ["change", *(f"avg_{size}" for size in _DRIFT_WINDOW_SIZES)]
    has_drift = any_of(
        ~F.col(f"exact_{name}").eqNullSafe(F.col(f"cut_{name}")) for name in metrics
    )
    return bars_df.filter(
        (bar_date >= date_literal(restatement_start)) & has_drift
    ).select(
        "symbol",
        date_key(bar_date).alias("date_key"),
        *(f"{variant}_{name}" for name in metrics for variant in variants),
    )
