"""Tests for candidate pair generation across the tiles of a bucket."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from barmart.llm.buckets import BucketCore, replicate_to_tiles, read_tiles


@pytest.mark.parametrize("core_size", [0, 30, 40])
def test_tiles_generate_each_pair_once_excluding_core_pairs(spark, core_size):
    entries = spark.range(40).selectExpr("id", "7L AS bucket", "40 AS size")
    core = BucketCore(F.col("id") < core_size, F.lit(core_size))
    replicated = (
        replicate_to_tiles(entries, "id", 4, core).orderBy("tile", "block").toArrow()
    )
    pairs = []
    for batch, tiles in read_tiles(replicated.to_batches()):
        ids = batch["id"].to_numpy()
        for tile in tiles:
            left, right = tile.pairs(ids[tile.left, None] != ids[tile.right])
            pairs += [tuple(sorted(pair)) for pair in zip(ids[left], ids[right])]
    assert sorted(pairs) == [
        (a, b) for a, b in combinations(range(40), 2) if b >= core_size
    ]
