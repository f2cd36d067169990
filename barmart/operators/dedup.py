"""Deduplication of vendor records.

Heavily duplicated keys are partially aggregated on the map side, which reduces shuffle volume.
After deduplication each symbol has at most one bar per day, which bounds the size of the per-symbol
windows and arrays in the rest of the library.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import content_hash
from barmart.operators.joins import join_lookup
from barmart.schemas import BAR_KEY, MEASURES
from barmart.sizing import repartition_by_keys, is_small

# Symbols with more raw rows than this are pre-aggregated before repartitioning to avoid skew.
HOT_SYMBOL_ROWS = 20_000


def dedup_max(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Deduplicate by key, taking each column's non-null max. The result may mix input rows."""
    return rows.groupBy(*keys).agg(*(F.max(name).alias(name) for name in values))


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or date."""
    return raw.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def daily_bars(
    raw: DataFrame, measures: Sequence[str] = MEASURES, like: DataFrame | None = None
) -> DataFrame:
    """Return one bar per non-null symbol and date, with the maximum value of each measure."""
    return dedup_bars(drop_null_keys(raw), measures, like)


def dedup_bars(
    raw: DataFrame, measures: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by symbol and date with :func:`dedup_max`, treating null as a regular key value.

    Large inputs are repartitioned by symbol so that downstream windows and joins need no extra
    shuffle. Only the bars of hot symbols are shuffled twice. For ``like``, see
    :func:`barmart.sizing.repartition_by_keys`.
    """
    rows = raw.select(*BAR_KEY, *measures)
    if not is_small(rows):
        symbol_counts = rows.groupBy(F.col("symbol").alias("_hot")).count()
        hot_symbols = F.broadcast(
            symbol_counts.filter(F.col("count") > HOT_SYMBOL_ROWS).select("_hot")
        )
        is_hot = F.col("symbol").eqNullSafe(F.col("_hot"))
        deduped_hot_rows = dedup_max(
            rows.join(hot_symbols, is_hot, "left_semi"), BAR_KEY, measures
        )
        rows = repartition_by_keys(
            rows.join(hot_symbols, is_hot, "left_anti").union(deduped_hot_rows),
            "symbol",
            like=like,
        )
    return dedup_max(rows, BAR_KEY, measures)


def get_distinct_bar_keys(raw: DataFrame) -> DataFrame:
    """Return the distinct non-null (symbol, date) pairs."""
    return drop_null_keys(raw).select(*BAR_KEY).distinct()


def get_consistent_rows(
    rows: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return one row per non-null key whose rows are all identical, using null-safe comparison."""
    consistent = _get_min_max_rows(rows, keys).filter(
        F.col("least") == F.col("greatest")
    )
    return consistent.select(*keys, "least.*")


def get_consistent_columns(
    rows: DataFrame, columns: Collection[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Project :func:`get_consistent_rows`. Other columns must match but are shuffled as a hash."""
    other_columns_hash = content_hash(
        *(name for name in rows.columns if name not in (*keys, *columns))
    )
    return get_consistent_rows(
        rows.select(*keys, *columns, other_columns_hash.alias("_others")), keys
    ).drop("_others")


def get_conflicting_rows(
    rows: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return all rows of the conflicting non-null keys that :func:`get_consistent_rows` excludes."""
    conflicts = _get_min_max_rows(rows, keys).filter(
        F.col("least") != F.col("greatest")
    )
    return join_lookup(rows, conflicts.select(*keys), keys, "left_semi")


def _get_min_max_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's min and max row, which are equal if and only if all its rows match."""
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(value_struct).alias("least"), F.max(value_struct).alias("greatest"))
    )
