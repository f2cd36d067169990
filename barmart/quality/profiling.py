"""Single-scan source profiling. For the sketches, shuffle size does not grow with the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import any_of
from barmart.operators.dedup import drop_null_keys
from barmart.operators.metrics import WINDOW_SIZES
from barmart.schemas import BAR_KEY
from barmart.sources.ddl import quote_identifier

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_HLL_PRECISION_BITS = 14

# Tracking this many items keeps the top-k count error below 0.05% of the total row count.
_MAX_TRACKED_SYMBOLS = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and exact row, null and distinct counts."""
    values = F.array(
        *(F.col(quote_identifier(name)).cast("string") for name in df.columns)
    )
    counts_df = (
        df.select(F.posexplode(values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    index, (names, types) = F.col("index"), map(list, zip(*df.dtypes))
    index_df = df.sparkSession.range(len(names)).select(
        F.col("id").cast("int").alias("index")
    )
    return index_df.join(counts_df, "index", "left").select(
        F.lit(names)[index].alias("column_name"),
        (index + 1).alias("position"),
        F.lit(types)[index].alias("data_type"),
        *(F.zeroifnull(name).alias(name) for name in counts_df.columns[1:]),
    )


def profile_source(raw_df: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts for each column and the bar key."""
    column_groups = {name: [name] for name in raw_df.columns} | {
        "+".join(BAR_KEY): BAR_KEY
    }

    def build_profile(name: str, columns: Sequence[str]) -> Column:
        is_null = any_of(F.isnull(column) for column in columns)
        sketch = F.hll_sketch_agg(
            F.when(~is_null, F.xxhash64(*columns)), _HLL_PRECISION_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_null).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    profiles = F.array(*(build_profile(*group) for group in column_groups.items()))
    return raw_df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def find_heavy_hitter_symbols(raw_df: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Return symbols estimated to account for at least ``min_share`` of the rows with a symbol.

    The default is just under 1% so that estimation error cannot exclude a symbol with a 1% share.
    """
    top_k = F.call_function(
        "approx_top_k",
        "symbol",
        F.lit(math.ceil(1 / min_share)),
        F.lit(_MAX_TRACKED_SYMBOLS),
    )
    return (
        raw_df.dropna(subset=["symbol"])
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("symbol", "row_estimate"), "total_rows")
        .filter(F.col("row_estimate") >= F.col("total_rows") * min_share)
    )


def estimate_active_symbols(
    raw_df: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """For each day with trades, estimate the distinct symbols traded in the last N calendar days.

    Builds one HyperLogLog sketch per day and unions the daily sketches over each trailing window.
    """
    daily_sketches_df = (
        drop_null_keys(raw_df)
        .filter(F.col("volume") > 0)
        .groupBy("date")
        .agg(
            F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_PRECISION_BITS).alias("sketch")
        )
    )
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < size, F.col("sketch")))
        ).alias(f"active_{size}")
        for size in window_sizes
    ]
    return (
        daily_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )
