"""Diagnostics for failed key checks: duplicate keys, orphan keys and conflicting values."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions.decimals import exact_difference
from barmart.functions.keys import normalised_key
from barmart.operators.dedup import drop_null_keys
from barmart.operators.joins import join_lookup
from barmart.quality.checks import Tables
from barmart.schemas import BAR_KEY, DATE, MEASURES


def find_duplicate_symbols(tables: Tables) -> DataFrame:
    """Return the duplicate symbols in each table and the columns in which their rows differ."""

    def has_multiple_values(column: str) -> Column:
        is_partially_null = F.count(column).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(column) != F.max(column))

    def summarize_duplicates(table_name: str, df: DataFrame) -> DataFrame:
        value_cols = sorted(set(df.columns) - {"symbol"})
        differing_cols = F.concat_ws(
            ",", *(F.when(has_multiple_values(column), column) for column in value_cols)
        )
        return (
            _count_duplicates(df.dropna(subset=["symbol"]))
            .groupBy(F.lit(table_name).alias("table_name"), "symbol")
            .agg(*_row_count_aggregates(), differing_cols.alias("differing_columns"))
            .filter("row_count > 1")
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_duplicates(*table) for table in tables.items()),
    )


def find_orphan_symbols(child_tables: Tables, listings_df: DataFrame) -> DataFrame:
    """Return each table's symbols that have no listing, with a likely match by normalized key."""

    def summarize_symbols(table_name: str, df: DataFrame) -> DataFrame:
        date_col = F.col("date") if "date" in df.columns else F.lit(None).cast(DATE)
        return (
            df.dropna(subset=["symbol"])
            .groupBy(F.lit(table_name).alias("table_name"), "symbol")
            .agg(
                F.count("*").alias("row_count"),
                F.min(date_col).alias("first_date"),
                F.max(date_col).alias("last_date"),
            )
        )

    symbol_stats_df = reduce(
        DataFrame.unionByName,
        (summarize_symbols(*table) for table in child_tables.items()),
    )
    normalized_symbol = normalised_key(F.col("symbol")).alias("spelling")
    candidates_df = listings_df.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("likely_symbol")
    )
    return (
        symbol_stats_df.join(
            listings_df.select("symbol").distinct(), "symbol", "left_anti"
        )
        .select("*", normalized_symbol)
        .join(candidates_df, "spelling", "left")
        .select(*symbol_stats_df.columns, "likely_symbol")
    )


def find_conflicting_bars(raw_df: DataFrame) -> DataFrame:
    """Return bars with conflicting duplicates, flagging those whose staged row matches no source row.

    Duplicate keys are rare, so they are found from the key columns before any measures are compared.
    A row holding every column's maximum is also the maximum under struct ordering, so ``is_blend``
    is set when the maximum row differs from the per-column maxima.
    """
    duplicate_keys_df = (
        drop_null_keys(raw_df)
        .groupBy(*BAR_KEY)
        .count()
        .filter("count > 1")
        .select(*BAR_KEY)
    )
    max_row = F.max(F.struct(*MEASURES))
    column_maxima = F.struct(*(F.max(name).alias(name) for name in MEASURES))
    return (
        _count_duplicates(join_lookup(raw_df, duplicate_keys_df, BAR_KEY, "left_semi"))
        .groupBy(*BAR_KEY)
        .agg(
            *_row_count_aggregates(),
            (F.max("close") - F.min("close")).alias("close_spread"),
            exact_difference(F.max("volume"), F.min("volume")).alias("volume_spread"),
            (max_row != column_maxima).alias("is_blend"),
        )
        .filter("distinct_rows > 1")
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _row_count_aggregates() -> list[Column]:
    return [F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")]
