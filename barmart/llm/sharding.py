"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

Every row has an *address*, a string of hash bits. A bucket holds the rows whose address starts with
its prefix, and is split on the next bit only if it exceeds the size limit. Shards are named by
prefix, so as the corpus grows, shards that stay within the limit keep their names and their rows.

Only size totals, aggregated map-side by prefix, are collected to the driver: a few rows per shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barmart.llm.frames import shuffles_freed, stage_to_disk, to_utf8_bytes
from barmart.operators.ranking import with_running_count
from barmart.runtime import release_materialized

# The high bits of an address come from the key hash. The low bits come from the text hash and only
# matter when the rows for a single key exceed one shard.
ADDRESS_BITS = 62
_TEXT_BITS = 22


class Bucket(NamedTuple):
    """A hash bucket of the rows whose address starts with the ``depth``-bit ``prefix``.

    A bucket is ``divisible`` unless all of its rows have the same address.
    """

    depth: int
    prefix: int
    rows: int = 0
    n_bytes: int = 0
    largest_row: int = 0
    divisible: bool = False

    @property
    def name(self) -> str:
        """The shard name: ``h`` followed by the prefix in binary."""
        return "h" + bin(1 << self.depth | self.prefix)[3:]

    @property
    def first_address(self) -> int:
        """The lowest address that starts with the prefix."""
        return self.prefix << (ADDRESS_BITS - self.depth)


@dataclass(frozen=True)
class Directory:
    """Maps address prefixes to buckets, sorted by address.

    A shallow bucket's slots are contiguous and stored as a single entry, so one deep bucket does
    not repeatedly double the size of the directory.
    """

    buckets: Sequence[Bucket]

    def lookup(self, addresses: Column, values: pa.Array) -> Column:
        """Map each address to the element of ``values`` at its bucket's index."""
        starts = np.array([bucket.first_address for bucket in self.buckets])

        @F.arrow_udf(from_arrow_type(values.type))
        def lookup_batch(batch: pa.Array) -> pa.Array:
            return values.take(
                np.searchsorted(starts, batch.to_numpy(), side="right") - 1
            )

        return lookup_batch(addresses)


def address(key_column: str = "doc_id", text_column: str = "text") -> Column:
    """Return the row's hash address as a non-negative long."""
    key_hash = F.shiftrightunsigned(
        F.xxhash64(key_column), 64 - ADDRESS_BITS + _TEXT_BITS
    )
    text_hash = F.shiftrightunsigned(F.xxhash64(text_column), 64 - _TEXT_BITS)
    return F.shiftleft(key_hash, _TEXT_BITS).bitwiseOR(text_hash)


def assign_shards(
    documents: DataFrame,
    max_bytes: int,
    max_shards: int = 2**20,
    *,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``shard`` column so that each shard holds at most ``max_bytes`` bytes of UTF-8 text.

    Null text counts as zero bytes, and null keys are hashed like any other value. A single text
    over the limit is not split and gets its own shard. Duplicate rows share an address, so if they
    exceed the limit they continue in overflow shards, named ``<shard>-1`` and so on.

    ``documents`` is scanned twice and not shuffled. Raises if the corpus is larger than
    ``max_shards * max_bytes``, which bounds the size of the directory sent to each task.
    """
    row_address = address(key_column, text_column)
    sizes = documents.select(row_address, F.length(to_utf8_bytes(text_column))).toDF(
        "address", "size"
    )
    directory = build_directory(sizes, max_bytes, max_shards)

    def get_overflow_page_size(bucket: Bucket) -> int:
        overflows = bucket.n_bytes > max_bytes and bucket.rows > 1
        return max(1, max_bytes // bucket.largest_row) if overflows else 0

    entries = [
        {"name": b.name, "page_rows": get_overflow_page_size(b)}
        for b in directory.buckets
    ]
    entry = directory.lookup(row_address, pa.array(entries))
    if not any(map(get_overflow_page_size, directory.buckets)):
        return documents.withColumn("shard", entry["name"])

    bucketed_df = documents.select(
        F.struct("*").alias("row"), entry.alias("at")
    ).select("row", "at.*")
    overflow_df = bucketed_df.where("page_rows > 0").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    page = F.nullifzero(
        F.call_function("div", F.col("rows_before"), F.col("page_rows"))
    )
    paged_df = with_running_count(
        stage_to_disk(overflow_df), ["name"], ["copy"]
    ).select("row", F.concat_ws("-", "name", page))
    return (
        bucketed_df.where("page_rows = 0")
        .select("row", "name")
        .union(paged_df)
        .select(F.col("row").withField("shard", F.col("name")).alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file under ``<path>/shard=<name>``; ``path`` must not exist."""
    with shuffles_freed(sharded_df.sparkSession):
        sharded_df.repartition("shard").write.partitionBy("shard").parquet(
            path, compression="zstd"
        )


def build_directory(sizes: DataFrame, max_bytes: int, max_shards: int) -> Directory:
    """Split buckets until each is within ``max_bytes`` or indivisible.

    ``sizes`` has ``address`` and ``size`` columns. Each pass aggregates oversized buckets by as many
    extra prefix bits as they are likely to need, so a few passes cover any number of splits.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    sizes = stage_to_disk(sizes)
    buckets = list(
        _split_oversized_bucket(
            Bucket(0, 0),
            _aggregate_by_prefix(sizes, Directory([Bucket(0, 0)]), [0]),
            max_bytes,
        )
    )
    if sum(bucket.n_bytes for bucket in buckets) > max_bytes * max_shards:
        raise ValueError(
            f"{max_shards} shards of {max_bytes} bytes cannot hold the corpus"
        )

    def get_target_depth(bucket: Bucket) -> int | None:
        if bucket.n_bytes <= max_bytes or not bucket.divisible:
            return None
        return min(
            ADDRESS_BITS, bucket.depth + (bucket.n_bytes // max_bytes).bit_length() + 1
        )

    while any(depths := [get_target_depth(bucket) for bucket in buckets]):
        stats_by_bucket = groupby(
            _aggregate_by_prefix(sizes, Directory(buckets), depths),
            lambda row: row.bucket,
        )
        splits = {
            i: list(_split_oversized_bucket(buckets[i], list(stats), max_bytes))
            for i, stats in stats_by_bucket
        }
        buckets = [
            child
            for i, bucket in enumerate(buckets)
            for child in splits.get(i, [bucket])
        ]
    release_materialized(sizes)
    return Directory(buckets)


def _aggregate_by_prefix(
    sizes: DataFrame, directory: Directory, depths: list[int | None]
) -> list[Row]:
    """Collect size statistics per bucket and ``depth``-bit address prefix, sorted by address."""
    entries = pa.array(
        [{"bucket": i, "depth": depth} for i, depth in enumerate(depths)]
    )
    prefix = F.expr(f"shiftright(address, {ADDRESS_BITS} - int(at.depth))")
    prefix_stats = (
        sizes.withColumn("at", directory.lookup(F.col("address"), entries))
        .groupBy("at.bucket", prefix.alias("cell"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("n_bytes"),
            F.max("size").alias("largest_row"),
            F.min("address").alias("first"),
            F.max("address").alias("last"),
        )
        .collect()
    )
    return sorted(
        (row for row in prefix_stats if row.cell is not None), key=lambda row: row.first
    )


def _split_oversized_bucket(
    bucket: Bucket, prefix_stats: list[Row], max_bytes: int
) -> Iterator[Bucket]:
    """Recursively split an oversized bucket on the next bit, as far as ``prefix_stats`` allows."""
    if not prefix_stats:
        yield bucket
        return
    bucket = bucket._replace(
        rows=sum(row.rows for row in prefix_stats),
        n_bytes=sum(row.n_bytes for row in prefix_stats),
        largest_row=max(row.largest_row for row in prefix_stats),
        divisible=prefix_stats[0].first != prefix_stats[-1].last,
    )
    if bucket.n_bytes > max_bytes and bucket.divisible:
        left, right = (
            Bucket(bucket.depth + 1, 2 * bucket.prefix + bit) for bit in (0, 1)
        )
        left_stats = [row for row in prefix_stats if row.last < right.first_address]
        right_stats = [row for row in prefix_stats if row.first >= right.first_address]
        if len(left_stats) + len(right_stats) == len(prefix_stats):
            yield from _split_oversized_bucket(left, left_stats, max_bytes)
            yield from _split_oversized_bucket(right, right_stats, max_bytes)
            return
    yield bucket
