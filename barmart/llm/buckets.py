"""Pairwise comparison within a large number of hash buckets whose sizes may be heavily skewed.

Singleton buckets are dropped before any other data is joined to them. A large bucket is split into
blocks, and each pair of blocks forms a tile that one task processes, so a hot bucket produces more
tiles rather than larger ones. Most tiles are tiny, so they stream through Python in sorted batches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.batches import find_key_runs, rebatch_by_group
from barmart.llm.frames import stage_to_disk
from barmart.operators.components import find_component_roots, replace_with_roots
from barmart.runtime import release_materialized

BLOCK_SIZE = 1024


class Tile(NamedTuple):
    """The row ranges of two blocks in a batch. They are equal for a block paired with itself."""

    left: slice
    right: slice

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch row indices of the unique pairs selected by a left-by-right mask."""
        left, right = np.nonzero(mask)
        left = left + self.left.start
        right = right + self.right.start
        is_ordered = left < right
        return left[is_ordered], right[is_ordered]


class BucketCore(NamedTuple):
    """Bucket members that need no comparison with each other: a membership predicate and count."""

    contains: Column
    size: Column


def find_shared_buckets(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each ``bucket`` with multiple entries, with its ``size`` and any extra aggregates.

    The result is staged so that a later join gets its own shuffle, where Spark splits skewed keys.
    """
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("size"), *aggregates)
    return stage_to_disk(buckets.filter("size > 1"))


def replicate_to_tiles(
    entries: DataFrame, member_col: str, block_size: int, core: BucketCore | None = None
) -> DataFrame:
    """Replicate each entry to its block's tiles, so each pair in a bucket is compared exactly once.

    Entries must include their bucket's ``size``. Members of ``core`` are assigned to separate
    blocks with negative IDs, which are paired only with non-core blocks.
    """
    in_core, core_size = core or BucketCore(F.lit(False), F.lit(0))
    num_blocks = F.ceil((F.col("size") - core_size) / block_size).cast("int")
    num_core_blocks = F.ceil(core_size / block_size).cast("int")
    member_hash = F.hash(member_col)
    block = F.when(in_core, -1 - F.pmod(member_hash, num_core_blocks)).otherwise(
        F.pmod(member_hash, num_blocks)
    )
    partner_blocks = F.sequence(
        F.when(in_core, 0).otherwise(-num_core_blocks), num_blocks - 1
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        entries.filter(num_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
        .withColumn("tile", tile)
        .drop("size")
        .repartition("tile")
        .sortWithinPartitions("tile", "bucket", "block")
    )


def read_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Yield batches of :func:`replicate_to_tiles` output, each with one or more complete tiles."""
    for batch in rebatch_by_group(batches, "tile"):
        tile, bucket, block, partner = (
            batch[name].to_numpy() for name in ("tile", "bucket", "block", "partner")
        )
        tiles = []
        # Include the bucket in the key to separate tiles whose hashes collide.
        for rows in find_key_runs(tile ^ bucket):
            if block[rows.start] == partner[rows.start]:
                tiles.append(Tile(rows, rows))
            else:
                right_start = rows.start + np.count_nonzero(block[rows] < partner[rows])
                tiles.append(
                    Tile(slice(rows.start, right_start), slice(right_start, rows.stop))
                )
        yield batch, tiles


def with_component_ids(
    duplicate_groups: DataFrame, edges: DataFrame, key: str
) -> DataFrame:
    """Replace each group's ``least_id`` with ``component_id``, its connected component's minimum.

    ``edges`` connects values of ``key`` through its ``source`` and ``target`` columns.
    """
    roots = find_component_roots(edges)
    with_roots = stage_to_disk(
        replace_with_roots(
            duplicate_groups.withColumn("root", F.col(key)), "root", roots
        )
    )
    release_materialized(roots)
    components = stage_to_disk(
        with_roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    return with_roots.join(components, "root").drop("root", "least_id")
