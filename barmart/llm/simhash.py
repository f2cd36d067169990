"""Detect near-duplicate documents using SimHash fingerprints and pivot distance tables.

By the triangle inequality, two fingerprints' distances to any pivot differ by at most their Hamming
distance. A candidate pair is therefore pruned as soon as that difference exceeds the threshold for
some pivot, and the exact distance is computed only for the remaining pairs.

A single table for the whole corpus would still require checking every pair. Fingerprints are
therefore first bucketed by subsets of their bits, with enough masks that every near-duplicate pair
shares a bucket (Manku, Jain and Das Sarma, 2007), and each tile of a bucket has its own table.
Oversized buckets are split on additional bits until none holds more than a few blocks. No matching
pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barmart.functions.keys import content_hash
from barmart.llm.batches import map_texts
from barmart.llm.buckets import (
    BLOCK_SIZE,
    Tile,
    replicate_to_tiles,
    read_tiles,
    find_shared_buckets,
    with_component_ids,
)
from barmart.llm.frames import stage_to_disk, unique_column_name
from barmart.operators.components import build_spanning_edges
from barmart.runtime import release_materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
NUM_PIVOTS = 32

_FINGERPRINT_BITS = 64
_SINGLE_BIT_MASKS = np.int64(1) << np.arange(_FINGERPRINT_BITS)
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15

# Number of pivots applied to a whole tile at once; the rest only filter the remaining candidates.
_DENSE_PIVOTS = 4


def fingerprint(
    text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words if there are fewer, and is hashed with XXH64 and seed 42. Repeated
    shingles count once per occurrence. Null text, or text without words, has fingerprint 0.
    """
    return map_texts(
        lambda texts: [_compute_simhash(text or b"", shingle_words) for text in texts],
        text_column,
        "long",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row.

    See :func:`fingerprint` and :func:`group_fingerprints`. Other columns are ignored.
    """
    fingerprints = documents.withColumn(
        "fingerprint", fingerprint(text_column, shingle_words)
    )
    return group_fingerprints(fingerprints, max_distance, id_column=id_column)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the lowest id (nulls last)."""
    key_column = unique_column_name(documents, "_key")
    row_key = content_hash(id_column, text_column)
    sort_key = F.struct(
        F.isnull(id_column).alias("nameless"),
        F.col(id_column).alias("id"),
        row_key.alias("key"),
    )
    fingerprints = documents.select(
        sort_key.alias("row"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    groups = group_fingerprints(fingerprints, max_distance, id_column="row")
    canonical_keys = stage_to_disk(
        groups.select(F.col("component_id.key").alias(key_column)).distinct()
    )
    return (
        documents.withColumn(key_column, row_key)
        .dropDuplicates([key_column])
        .join(canonical_keys.hint("shuffle_hash"), key_column, "left_semi")
        .drop(key_column)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_pivots: int = NUM_PIVOTS,
    block_size: int = BLOCK_SIZE,
    *,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each id and ``fingerprint`` with ``component_id``, its connected component's lowest id.

    Fingerprints within Hamming distance ``max_distance`` are connected; fingerprint 0 is not treated
    specially. Fingerprints are deduplicated before the search, but duplicate rows are preserved in
    the output. Rows with null ids are connected as usual, but ``component_id`` is null only if every
    id in the component is null.
    """
    fingerprints = stage_to_disk(fingerprints.select(id_column, "fingerprint"))
    distinct_df = stage_to_disk(
        fingerprints.groupBy("fingerprint").agg(F.min(id_column).alias("least_id"))
    )
    bucket_members = assign_buckets(
        distinct_df, max_distance, (max_distance + 1) * block_size
    )
    tiles = replicate_to_tiles(bucket_members, "fingerprint", block_size)
    pivots = np.random.default_rng(_SEED).integers(
        2**_FINGERPRINT_BITS, size=num_pivots, dtype=np.uint64
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_tiles in read_tiles(batches):
            yield _find_near_duplicate_edges(
                batch["fingerprint"], batch_tiles, pivots, max_distance
            )

    edges = tiles.mapInArrow(find_edges, "source long, target long")
    components = with_component_ids(distinct_df, edges, "fingerprint")
    return fingerprints.join(components, "fingerprint", "left").select(
        *fingerprints.columns, "component_id"
    )


def assign_buckets(
    fingerprints: DataFrame, max_distance: int, crowd_limit: int
) -> DataFrame:
    """Return a row per distinct ``fingerprint`` and shared ``bucket``, with the bucket's ``size``.

    A bucket holds the fingerprints that match under a bit mask, and every near-duplicate pair shares
    at least one. Buckets with more than ``crowd_limit`` members are split using wider masks. Masks
    only grow, so this terminates after a few iterations regardless of skew.
    """
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    needs_split = (F.col("size") > crowd_limit) & (
        F.bit_count("mask") < _FINGERPRINT_BITS - max_distance
    )
    masks = F.lit(_build_bucket_masks(max_distance)).cast("array<long>")
    results = []
    pending = fingerprints.select("fingerprint", masks.alias("masks"))
    while True:
        exploded = pending.select("fingerprint", F.explode("masks").alias("mask"))
        entries = exploded.withColumn("bucket", bucket)
        buckets = find_shared_buckets(entries, F.min("mask").alias("mask"))
        final_buckets = buckets.filter(~needs_split).drop("mask").hint("shuffle_hash")
        results.append(entries.drop("mask").join(final_buckets, "bucket"))
        oversized_buckets = buckets.filter(needs_split)
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, results)
        extended_masks = stage_to_disk(
            oversized_buckets.select(
                "bucket", _extend_mask(max_distance).alias("masks")
            )
        )
        pending = stage_to_disk(
            entries.join(extended_masks, "bucket").select("fingerprint", "masks")
        )
        release_materialized(extended_masks)


def _extend_mask(max_distance: int) -> Column:
    """Return ``max_distance + 1`` extensions of ``mask``, each with a disjoint group of unset bits.

    By the pigeonhole principle, a near-duplicate pair matches on at least one of the groups.
    """
    mask, num_groups = F.col("mask"), max_distance + 1
    unset_bits = F.filter(
        F.lit(_SINGLE_BIT_MASKS.tolist()), lambda bit: bit.bitwiseAND(mask) == 0
    )

    def add_bit_group(group: Column) -> Column:
        bits = F.filter(unset_bits, lambda _, index: index % num_groups == group)
        return F.aggregate(bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.lit(list(range(num_groups))), add_bit_group)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _build_bucket_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any near-duplicate pair matches under at least one.

    The bits are split into ``max_distance + 3`` blocks, so at least three blocks are identical.
    """
    blocks = np.array_split(_SINGLE_BIT_MASKS, max_distance + 3)
    return [
        int(np.bitwise_or.reduce(np.concatenate(triple)))
        for triple in combinations(blocks, 3)
    ]


def _find_near_duplicate_edges(
    fingerprints: pa.Array, tiles: list[Tile], pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning edges for the near-duplicates in a batch's tiles (fewer edges than rows)."""
    bits = fingerprints.to_numpy().view(np.uint64)
    pivot_distances = np.bitwise_count(pivots[:, None] ^ bits).astype(np.int8)
    dense_distances = pivot_distances[:_DENSE_PIVOTS]

    def find_candidate_pairs(tile: Tile) -> np.ndarray:
        lower_bound = np.abs(
            dense_distances[:, tile.left, None] - dense_distances[:, None, tile.right]
        ).max(axis=0)
        return np.array(tile.pairs(lower_bound <= max_distance), np.int32)

    pairs = np.concatenate([find_candidate_pairs(tile) for tile in tiles], axis=1)
    for distances in pivot_distances[_DENSE_PIVOTS:]:
        pairs = pairs.compress(
            np.abs(distances[pairs[0]] - distances[pairs[1]]) <= max_distance, 1
        )
    is_match = np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= max_distance
    left, right = pairs.compress(is_match, 1)
    return build_spanning_edges(fingerprints.take(left), fingerprints.take(right))
