"""Detection of cliques of mutually similar vectors without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of a third are within the
threshold of each other. One exact cosine similarity per member is therefore enough to prove that
a cluster of near-duplicates is fully connected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.batches import to_padded_matrix
from barmart.llm.frames import stage_to_disk
from barmart.runtime import release_materialized

# Far larger than a cosine's rounding error, so no pair in a clique can fall below the threshold.
_SAFETY_MARGIN = 1e-9


def find_cliques(
    hot_bucket_entries: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign a ``clique`` to a subset of keys, such that all pairs in a clique meet ``min_cosine``.

    ``hot_bucket_entries`` maps each ``key`` to its large ``bucket``s, with ``lives`` marking a home
    bucket rather than a probed one. A bucket's leader is the smallest key whose home it is, and
    each vector is assigned to the smallest of its buckets' leaders that is close enough. A cluster
    that each hash table splits differently thus still gets one leader. The result is staged.
    """
    leaders = stage_to_disk(
        hot_bucket_entries.filter("lives")
        .groupBy("bucket")
        .agg(F.min("key").alias("clique"))
    )
    vectors = vectors.select("key", "vector")
    centres = stage_to_disk(
        vectors.toDF("clique", "centre").join(leaders, "clique", "left_semi")
    )
    candidates = (
        hot_bucket_entries.join(leaders, "bucket").select("key", "clique").distinct()
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _SAFETY_MARGIN
    cliques = stage_to_disk(
        candidates.join(vectors, "key")
        .join(centres, "clique")
        .filter(
            _cosine_similarity(F.col("vector"), F.col("centre")) >= half_angle_cosine
        )
        .groupBy("key")
        .agg(F.min("clique").alias("clique"))
    )
    release_materialized(leaders, centres)
    return cliques


def normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors, dividing by the largest absolute component first to avoid overflow."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarity(left: Column, right: Column) -> Column:
    @F.arrow_udf("double")
    def cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(normalise_vectors(left_vectors), normalise_vectors(right_vectors))
        )

    return cosine(left, right)
