"""Blocked pairwise comparison within groups, avoiding a row-level self-join.

Each group is split into blocks. Each pair of blocks forms a tile, which one task compares using
matrix operations, emitting only the results. Larger groups produce more tiles, not larger ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators.joins import join_lookup

BLOCK_SIZE = 512

# Bigint columns that identify a tile within a group.
TILE_KEY = ("left_block", "right_block")


@dataclass(frozen=True)
class Tile:
    """The members of two blocks, sorted by name, with each block's row indices into ``members``."""

    members: pa.Table
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices where a left-by-right mask is true, once per pair."""
        same_block = np.array_equal(self.left, self.right)
        return np.nonzero(np.triu(mask, 1) if same_block else mask)

    def positions(
        self, row_indices: np.ndarray, column_indices: np.ndarray
    ) -> np.ndarray:
        """Map matrix indices to each pair's lower and higher index in ``members``."""
        return np.sort([self.left[row_indices], self.right[column_indices]], axis=0)


def map_tiles(
    df: DataFrame,
    group_columns: Sequence[str],
    member_column: str,
    compare: Callable[[Tile], pa.Table],
    result_schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``compare`` to each tile, covering every pair of members in a group exactly once.

    Scans ``df`` twice. Each tile contains at most roughly ``2 * block_size`` members.
    """
    large_groups = (
        df.groupBy(*group_columns)
        .agg(F.ceil(F.count("*") / block_size).alias("_blocks"))
        .filter("_blocks > 1")
    )
    num_blocks = F.coalesce("_blocks", F.lit(1))
    tiled = (
        join_lookup(df, large_groups, group_columns, "left")
        .withColumn("_block", F.pmod(F.xxhash64(member_column), num_blocks))
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("left_block", F.least("_block", "_partner"))
        .withColumn("right_block", F.greatest("_block", "_partner"))
        .drop("_blocks", "_partner")
    )

    def compare_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by(member_column)
        block, left, right = (
            members[name].to_numpy() for name in ("_block", *TILE_KEY)
        )
        return compare(
            Tile(members, np.flatnonzero(block == left), np.flatnonzero(block == right))
        )

    return tiled.groupBy(*group_columns, *TILE_KEY).applyInArrow(
        compare_tile, result_schema
    )
