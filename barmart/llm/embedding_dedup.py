"""Near-duplicate detection for embeddings using multi-probe cross-polytope LSH.

In each hash table, a vector has one home bucket and probes a few more. Two vectors are a candidate
pair if one's home bucket is among the other's home or probe buckets, and are linked if their exact
cosine similarity meets the threshold. A pair may collide in many buckets. Each vector carries all
of its hash codes, so a bucket can tell whether it is the pair's first collision. Links are
therefore counted exactly once without shuffling pairs.

In oversized buckets, very similar vectors are first grouped into cliques
(:mod:`barmart.llm.cliques`). Links within a clique are counted from its size, and its members are
compared only with vectors outside it.

Every table replicates a vector to several buckets, so tables are processed a few at a time and
each pass cleans up its shuffle files before the next begins.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import content_hash
from barmart.llm.batches import to_padded_matrix
from barmart.llm.buckets import (
    BLOCK_SIZE,
    BucketCore,
    Tile,
    replicate_to_tiles,
    read_tiles,
    find_shared_buckets,
    with_component_ids,
)
from barmart.llm.cliques import find_cliques, normalise_vectors
from barmart.llm.cross_polytope import CrossPolytopeHash
from barmart.llm.frames import is_finite_vector, stage_to_disk
from barmart.operators.components import find_local_roots
from barmart.runtime import release_materialized

MIN_COSINE = 0.93
TABLES_PER_PASS = 4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    block_size: int = BLOCK_SIZE,
    *,
    tables_per_pass: int = TABLES_PER_PASS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each row.

    Rows are linked if they share a bucket or clique and their cosine similarity, in double
    precision, is at least ``min_cosine``. ``n_links`` counts the other directly linked rows.
    ``component_id`` is the smallest id in the connected component, and the row with that id is
    kept.

    Vectors are compared only if they have the same length and, if ``group_column`` is given, the
    same non-null group. Null, empty and zero vectors, and those with a null or non-finite element,
    are never linked. Identical vectors are searched once and always linked, so duplicate rows link
    to each other. A null id is kept only if its component has no non-null id. Other columns are
    ignored.

    Lowering ``tables_per_pass`` uses less disk and runs more jobs, without changing the result.
    """
    if tables_per_pass < 1:
        raise ValueError("tables_per_pass must be at least 1")
    vector = F.col(vector_column)
    group = F.col(group_column) if group_column else F.lit(0)
    is_valid = (
        group.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    keyed_df = embeddings.select(
        F.col(id_column).alias("id"),
        F.when(is_valid, content_hash(group, vector)).alias("key"),
        F.xxhash64(group, F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    distinct_vectors = stage_to_disk(
        keyed_df.filter("key IS NOT NULL")
        .groupBy("key", "space", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
        .withColumn("codes", _codes(F.col("vector"), hashing))
    )
    link_dfs = _find_links(
        distinct_vectors, min_cosine, hashing.tables, tables_per_pass, block_size
    )
    links_df = reduce(DataFrame.unionByName, link_dfs)
    edges = links_df.select(F.col("key").alias("source"), F.col("root").alias("target"))
    components_df = stage_to_disk(
        with_component_ids(
            distinct_vectors.select("key", "copies", "least_id"), edges, "key"
        ).join(
            links_df.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
    )
    release_materialized(distinct_vectors, *link_dfs)

    component_id = F.coalesce("component_id", "id")
    return keyed_df.join(components_df, "key", "left").select(
        F.col("id").alias(id_column),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _codes(vector: Column, hashing: CrossPolytopeHash) -> Column:
    """Return a vector's LSH bucket codes as a flat array, ordered by table."""

    @F.arrow_udf("array<long>")
    def compute_codes(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        codes_by_row = {}
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            codes = hashing.codes(normalise_vectors(vectors.take(rows)))
            codes_by_row.update(zip(rows.tolist(), codes.reshape(len(rows), -1)))
        return pa.array(
            [codes_by_row[row] for row in range(len(vectors))], pa.list_(pa.int64())
        )

    return compute_codes(vector)


def _find_links(
    vectors: DataFrame,
    min_cosine: float,
    num_tables: int,
    tables_per_pass: int,
    block_size: int,
) -> list[DataFrame]:
    """Return staged DataFrames of ``key``, ``links`` count and ``root`` per tile or clique.

    Only keys are bucketed at first. Vectors are joined in for buckets that have candidate pairs.
    """
    entries = _build_bucket_entries(vectors, num_tables)
    pass_dfs = [
        entries.filter(F.col("table").between(start, start + tables_per_pass - 1))
        for start in range(0, num_tables, tables_per_pass)
    ]
    bucket_dfs = [
        find_shared_buckets(pass_df, F.bool_or("lives").alias("inhabited"))
        for pass_df in pass_dfs
    ]
    large_buckets = reduce(DataFrame.union, bucket_dfs).filter(
        F.col("inhabited") & (F.col("size") > block_size)
    )
    large_buckets = stage_to_disk(large_buckets.select("bucket"))
    large_bucket_entries = stage_to_disk(
        entries.join(large_buckets, "bucket", "left_semi")
    )
    cliques = find_cliques(large_bucket_entries, vectors, min_cosine)
    cores = stage_to_disk(_find_bucket_cores(large_bucket_entries.join(cliques, "key")))
    release_materialized(large_buckets, large_bucket_entries)

    link_dfs = [_find_clique_links(cliques, vectors)]
    enriched_df = vectors.select("key", "vector", "copies", "codes").join(
        cliques, "key", "left"
    )
    for pass_df, buckets in zip(pass_dfs, bucket_dfs, strict=True):
        members = pass_df.join(
            _filter_candidate_buckets(buckets, cores).hint("shuffle_hash"), "bucket"
        )
        link_dfs.append(
            _find_bucket_links(members.join(enriched_df, "key"), min_cosine, block_size)
        )
        release_materialized(buckets)
    release_materialized(cliques, cores)
    return link_dfs


def _find_clique_links(cliques: DataFrame, vectors: DataFrame) -> DataFrame:
    members = cliques.join(vectors.select("key", "copies"), "key")
    clique_sizes = stage_to_disk(
        members.groupBy("clique").agg(F.sum("copies").alias("rows"))
    )
    with_sizes = members.join(clique_sizes, "clique")
    links_df = stage_to_disk(
        with_sizes.selectExpr("key", "rows - copies AS links", "clique AS root")
    )
    release_materialized(clique_sizes)
    return links_df


def _find_bucket_links(
    members: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    code_prefix = F.slice("codes", 1, (F.col("table") + 1) * F.col("probes"))
    members = members.withColumn("codes", code_prefix)
    core = BucketCore(F.col("clique") == F.col("core"), F.col("core_size"))
    tiles = replicate_to_tiles(members, "key", block_size, core).drop(
        "core", "core_size"
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_tiles in read_tiles(batches):
            yield _verify_candidate_pairs(batch, batch_tiles, min_cosine)

    return stage_to_disk(
        tiles.mapInArrow(verify_batches, "key binary, links long, root binary")
    )


def _build_bucket_entries(vectors: DataFrame, num_tables: int) -> DataFrame:
    """Return a row per ``key``, ``table`` and probed ``bucket``; ``lives`` marks home buckets."""
    exploded_df = vectors.select(
        "key",
        "space",
        (F.size("codes") / num_tables).cast("int").alias("probes"),
        F.posexplode("codes").alias("slot", "code"),
    )
    table = (F.col("slot") / F.col("probes")).cast("int")
    return exploded_df.select(
        "key",
        "probes",
        table.alias("table"),
        (F.col("slot") % F.col("probes") == 0).alias("lives"),
        F.xxhash64("space", table, "code").alias("bucket"),
    )


def _find_bucket_cores(clique_members: DataFrame) -> DataFrame:
    """Return each ``bucket``'s ``core`` (the clique with most members in it) and ``core_size``."""
    counts = (
        clique_members.groupBy("bucket", "clique")
        .count()
        .toDF("bucket", "core", "core_size")
    )
    cores = counts.groupBy("bucket").agg(
        F.max(F.struct("core_size", "core")).alias("largest")
    )
    return cores.select("bucket", "largest.*")


def _filter_candidate_buckets(buckets: DataFrame, cores: DataFrame) -> DataFrame:
    """Keep buckets that are some vector's home bucket and have a member outside their core."""
    home_buckets = buckets.filter("inhabited").drop("inhabited")
    return (
        home_buckets.join(cores, "bucket", "left").fillna(0).filter("size > core_size")
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, tiles: list[Tile], min_cosine: float
) -> pa.RecordBatch:
    unit_vectors = normalise_vectors(batch["vector"])
    codes = to_padded_matrix(batch["codes"])
    table, probes, copies = (
        batch[name].to_numpy() for name in ("table", "probes", "copies")
    )
    is_home = batch["lives"].to_numpy(zero_copy_only=False)
    clique_ids = (
        pc.coalesce(batch["clique"], batch["key"])
        .dictionary_encode()
        .indices.to_numpy()
    )
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))

    for tile in tiles:
        is_match = unit_vectors[tile.left] @ unit_vectors[tile.right].T >= min_cosine
        is_match &= clique_ids[tile.left, None] != clique_ids[tile.right]
        if not is_match.any():
            continue
        left, right = tile.pairs(
            is_match & (is_home[tile.left, None] | is_home[tile.right])
        )
        start = tile.left.start
        rows = slice(tile.left.start, tile.right.stop)
        tile_codes = codes[rows, : (table[start] + 1) * probes[start]]
        tile_codes = tile_codes.reshape(len(tile_codes), -1, probes[start])
        left, right = _filter_first_collisions(
            tile_codes, is_home[rows], left - start, right - start
        )
        if len(left):
            np.add.at(link_counts[rows], left, copies[rows][right])
            np.add.at(link_counts[rows], right, copies[rows][left])
            roots[rows] = start + find_local_roots(len(tile_codes), left, right)

    linked = np.flatnonzero(link_counts)
    keys = batch["key"]
    return pa.record_batch(
        {
            "key": keys.take(linked),
            "links": link_counts[linked],
            "root": keys.take(roots[linked]),
        }
    )


def _filter_first_collisions(
    codes: np.ndarray, is_home: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that first collide in this bucket. ``codes`` must end at this bucket's table."""

    def probes_home_bucket(
        sources: np.ndarray, targets: np.ndarray, table: int
    ) -> np.ndarray:
        return (codes[sources, table] == codes[targets, table, :1]).any(axis=1)

    for table in range(codes.shape[1] - 1):
        if not len(left):
            return left, right
        is_new = ~(
            probes_home_bucket(left, right, table)
            | probes_home_bucket(right, left, table)
        )
        left, right = left[is_new], right[is_new]

    # Vectors that probe each other's home bucket collide twice in one table. Count the pair only
    # in the bucket with the smaller code.
    home = np.where(is_home[left], left, right)
    probing = np.where(is_home[left], right, left)
    is_duplicate = probes_home_bucket(home, probing, -1) & (
        codes[probing, -1, 0] < codes[home, -1, 0]
    )
    return left[~is_duplicate], right[~is_duplicate]
