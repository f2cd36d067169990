"""Exact top-k maximum inner product search, using one KD-tree per candidate shard.

Queries are partitioned into blocks and each task processes one block against one shard, so neither
side is broadcast or has to be small. Each block first searches a single shard. Each query's kth
best score there is then used as a lower bound in all other shards, which prune bounding boxes that
cannot beat it and return only the matches that do. Every shard is shuffled once per block, so
blocks should be as large as comfortably fits in a task's memory.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from barmart.llm.batches import to_padded_matrix
from barmart.llm.frames import is_finite_vector, stage_to_disk
from barmart.llm.kdtree import KDTree, choose_exact_dtype

_CELL_COLUMNS = ("shard", "block")
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite_vector(vector), quantised)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    shard_rows: int = 2**15,
    block_rows: int = 2**14,
    leaf_size: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    The result has ``query_id``, ``rank``, the candidate id and ``score``. Ids are integers, and
    ties are broken by the smaller id. With ``exclude_self``, a query never matches the candidate
    with the same id. If both sides have integer vectors, scores are exact longs clamped to the
    int64 range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def partition_vectors(
        df: DataFrame, partition_column: str, rows_per_partition: int
    ) -> tuple[DataFrame, int]:
        vector = F.col(vector_column)
        valid_vectors = stage_to_disk(
            df.filter(F.col(id_column).isNotNull() & is_finite_vector(vector))
            .groupBy(F.col(id_column).cast("long").alias("id"))
            .agg(F.min(vector).cast(f"array<{numeric_type}>").alias("vector"))
        )
        num_partitions = max(1, math.ceil(valid_vectors.count() / rows_per_partition))
        return (
            valid_vectors.withColumn(
                partition_column, F.pmod(F.hash("id"), F.lit(num_partitions))
            ),
            num_partitions,
        )

    candidate_shards, num_shards = partition_vectors(candidates, "shard", shard_rows)
    query_blocks, num_blocks = partition_vectors(queries, "block", block_rows)
    is_first_shard = F.col("shard") == F.col("block") % num_shards
    candidate_shards = candidate_shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    def search_shards(bounded_queries: DataFrame, first_shard: bool) -> DataFrame:
        bounded_queries = bounded_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        inputs = (
            df.filter(is_first_shard == first_shard)
            for df in (bounded_queries, candidate_shards)
        )
        left, right = (df.groupBy(*_CELL_COLUMNS) for df in inputs)
        schema = f"query_id long, id long, score {numeric_type}"
        return left.cogroup(right).applyInArrow(
            _make_cell_search_fn(k, exclude_self, leaf_size), schema
        )

    null_bound = F.lit(None).cast(f"struct<score:{numeric_type},id:long>")
    first_pass = stage_to_disk(
        search_shards(query_blocks.withColumn("floor", null_bound), first_shard=True)
    )
    lower_bounds = _select_top_k(first_pass, k).filter(F.col("rank") == k)
    lower_bounds = lower_bounds.select(
        F.struct("score", "id").alias("floor"), F.col("query_id").alias("id")
    )
    second_pass = search_shards(
        query_blocks.join(lower_bounds, "id", "left"), first_shard=False
    )
    top_k = _select_top_k(first_pass.union(second_pass), k)
    return top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(by_score)).filter(
        F.col("rank") <= k
    )


def _make_cell_search_fn(
    k: int, exclude_self: bool, leaf_size: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        score_type = block.schema.field("vector").type.value_type
        schema = pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": score_type}
        )
        if not len(block) or not len(shard):
            return schema.empty_table()

        vectors = [table["vector"].combine_chunks() for table in (block, shard)]
        num_dims = max(
            1, *(pc.max(pc.list_value_length(array)).as_py() for array in vectors)
        )
        queries, points = (to_padded_matrix(array, num_dims) for array in vectors)
        dtype = choose_exact_dtype(points, queries)
        tree = KDTree(shard["id"].to_numpy(), points.astype(dtype), leaf_size)

        query_ids = block["id"].to_pylist()
        lower_bounds = [
            bound and (bound["score"], bound["id"])
            for bound in block["floor"].to_pylist()
        ]
        excluded_ids = query_ids if exclude_self else [None] * len(query_ids)
        cast_score = _clamp_to_int64 if pa.types.is_integer(score_type) else float
        results = tree.search(queries.astype(dtype), k, lower_bounds, excluded_ids)
        rows = [
            {"query_id": query_id, "id": match_id, "score": cast_score(score)}
            for query_id, matches in zip(query_ids, results)
            for score, match_id in matches
        ]
        return pa.Table.from_pylist(rows, schema)

    return search_cell


def _clamp_to_int64(score: float) -> int:
    return min(max(int(score), _INT64_INFO.min), _INT64_INFO.max)
