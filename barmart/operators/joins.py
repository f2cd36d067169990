"""Skew-resistant, Bloom-filtered and point-in-time joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.runtime import materialize
from barmart.sizing import repartition_by_keys, is_small

# Maximum estimated size of a lookup table that will be broadcast.
BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join potentially skewed rows to a lookup with one row per key, using null-safe equality.

    The lookup is materialized first to estimate its size. Small lookups are broadcast to avoid
    shuffling ``rows``; large ones use :func:`salted_join`. ``how`` must be inner or a left join type.
    """
    lookup = materialize(lookup)
    row_bytes = (
        F.octet_length(F.struct(*lookup.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return _null_safe_join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its row count.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions. Only the lookup rows of hot keys are replicated.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.ceil(F.count("*") * num_partitions / max(rows.count(), 1))
    hot_keys = materialize(
        rows.groupBy(*keys).agg(salts_per_key.alias("_salts")).filter("_salts > 1")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = _null_safe_join(df, F.broadcast(hot_keys), keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    # Include the input partition ID in the hash to spread exact duplicates. Unlike a random salt,
    # the hash is deterministic across task retries.
    salted_rows = add_salt(
        rows, F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts)
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _null_safe_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``right`` and those whose key definitely is not.

    A bounded-size Bloom filter is broadcast, so ``rows`` is not shuffled. The false positive rate
    rises as the filter fills. Long key sequences, such as a symbol's dates, saturate it fastest, so
    composite keys must also pass a min/max range check on their last column.
    """
    typed_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    key_hash = F.xxhash64(*typed_keys)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    if len(keys) > 1:
        probed = _with_key_range_flag(probed, right, typed_keys)
        may_match &= F.col("_in_span")
    temp_columns = [*bloom_filter.columns, "_in_span"]
    candidates, unmatched = (
        probed.filter(condition).drop(*temp_columns)
        for condition in (may_match, ~may_match)
    )
    return candidates, unmatched


def _with_key_range_flag(
    rows: DataFrame, right: DataFrame, key: Sequence[Column]
) -> DataFrame:
    """Add ``_in_span``, false if the last key column is outside its prefix's range in ``right``.

    The prefix is all other key columns. Prefixes that hash to the same bucket share a wider range.
    """
    *prefix_columns, range_column = key
    bucket = F.pmod(F.xxhash64(*prefix_columns), F.lit(FILTER_WORDS))
    bounds = F.min(range_column).alias("_first"), F.max(range_column).alias("_last")
    ranges = right.groupBy(bucket.alias("_slot")).agg(*bounds)
    in_range = F.coalesce(
        range_column.between(F.col("_first"), F.col("_last")), range_column.isNull()
    )
    probed = rows.join(F.broadcast(ranges), bucket == F.col("_slot"), "left")
    return probed.withColumn("_in_span", in_range).drop(*ranges.columns)


def bloom_semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a semi join, using a Bloom filter to avoid shuffling most unmatched rows."""
    candidates = rows if is_small(rows) else split_by_bloom_filter(rows, right, keys)[0]
    return candidates.join(right, list(keys), "left_semi")


def bloom_anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an anti join that shuffles few full rows, regardless of the match rate.

    A key-only join identifies the Bloom filter's false positives. Only rows that may have one of
    those keys are joined with all their columns.
    """
    candidates, unmatched = split_by_bloom_filter(rows, right, keys)
    false_positive_keys = candidates.select(*keys).join(right, list(keys), "left_anti")
    rows_to_recheck, _ = split_by_bloom_filter(candidates, false_positive_keys, keys)
    return unmatched.unionByName(rows_to_recheck.join(right, list(keys), "left_anti"))


def bloom_left_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left join, using a Bloom filter to avoid shuffling most unmatched rows."""
    if is_small(rows):
        return rows.join(right, list(keys), "left")
    candidates, unmatched = split_by_bloom_filter(rows, right, keys)
    return candidates.join(right, list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def join_copartitioned(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup to rows already partitioned by ``key`` without reshuffling the rows.

    If both sides are already partitioned by the key, Spark reshuffles the one with fewer partitions,
    regardless of size. It avoids reshuffling ``rows`` only if the lookup's plan ends in a shuffle.
    """
    return rows.join(
        lookup if is_small(rows) else repartition_by_keys(lookup, key, like=rows),
        key,
        how,
    )


def join_current_version(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Join rows of any date to their key's current dimension version, dropping unmatched rows."""
    return rows.join(dimension.filter("is_current").drop("is_current"), key)


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_time: Column,
    version_time_column: str,
) -> DataFrame:
    """Left join each row to its key's latest version at or before ``as_of_time``.

    Both sides are unioned and forward-filled per key, so the cost is one shuffle and one sort
    regardless of how many versions a key has. ``versions`` must have one row per key and timestamp.
    """
    value_columns = [name for name in versions.columns if name != key]
    timeline = versions.select(
        key,
        F.col(version_time_column).alias("_moment"),
        F.struct(*value_columns).alias("_state"),
    ).unionByName(
        rows.select(
            key, as_of_time.alias("_moment"), F.struct(*rows.columns).alias("_row")
        ),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_row").isNotNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy("_moment", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_state", F.last("_state", ignorenulls=True).over(fill_window)
        )
        .filter(is_left_row)
        .select("_row.*", "_state.*")
    )
