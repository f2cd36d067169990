"""Tests for cross-polytope LSH and near-duplicate detection against brute-force results."""

from collections import Counter

import numpy as np
import pytest

from barmart.llm import queries
from barmart.llm.cliques import find_cliques
from barmart.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from barmart.llm.embedding_dedup import find_near_duplicate_vectors
from barmart.statements import get_query_sql
from tests.llm.support import make_embeddings_df, min_id_per_component
from tests.support import assert_matches_sql, make_df, collect_sorted_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """Generate one random vector per unit vector, with exactly the given cosine similarity."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def is_candidate_pair(left, right):
    """Return whether, in any table, one vector's home bucket is shared or probed by the other."""
    return ((left == right[..., :1]) | (right == left[..., :1])).any(axis=(-1, -2))


def expected_rows(adjacency):
    ids = list(range(len(adjacency)))
    adjacency = adjacency & ~np.eye(len(adjacency), dtype=bool)
    components = min_id_per_component(ids, zip(*np.nonzero(adjacency)))
    return [(n, adjacency[n].sum(), components[n], n == components[n]) for n in ids]


@pytest.fixture(scope="module")
def vectors():
    """Build pairs just above and below the threshold, plus a loose cluster with exact duplicates."""
    rng = np.random.default_rng(1)
    seeds = normalize_vectors(rng.standard_normal((80, 64)))
    cluster = make_vectors_at_cosine(rng, np.repeat(seeds[:1], 90, axis=0), 0.962)
    near = make_vectors_at_cosine(rng, seeds[:40], 0.9301)
    far = make_vectors_at_cosine(rng, seeds[40:], 0.9299)
    return np.concatenate([seeds, 3 * near, far, cluster, cluster[:10]])


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == signs


@pytest.mark.parametrize(("length", "recall"), [(3, 0.995), (64, 0.995), (300, 0.97)])
def test_recall_at_similarity_threshold(length, recall):
    rng = np.random.default_rng(2)
    hasher = CrossPolytopeHash()
    unit_vectors = normalize_vectors(rng.standard_normal((1000, length)))
    codes = hasher.codes(unit_vectors)
    assert (
        is_candidate_pair(
            codes, hasher.codes(make_vectors_at_cosine(rng, unit_vectors, 0.93))
        ).mean()
        >= recall
    )
    assert length < 64 or is_candidate_pair(codes[1:], codes[:-1]).mean() < 0.01


def test_query_finds_all_near_duplicates_per_label(spark, vectors, tmp_path):
    rows = [(n, vector.tolist(), int(n % 10 == 0)) for n, vector in enumerate(vectors)]
    embeddings = make_embeddings_df(spark, rows, "float").select(
        "vec_id", "embedding", "label"
    )
    embeddings.toPandas().to_parquet(tmp_path / "embeddings.parquet")
    result = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result, tmp_path, get_query_sql(queries.embedding_duplicates))


@pytest.mark.parametrize("per_pass", [2, 3])
def test_each_candidate_pair_counts_once_across_tables_probes_and_tiles(
    spark, vectors, per_pass
):
    low_recall_hasher = CrossPolytopeHash(tables=3, hashes=2, probes=5)
    codes = low_recall_hasher.codes(normalize_vectors(vectors))
    unit_vectors = normalize_vectors(vectors)
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    is_candidate = is_candidate_pair(codes[:, None], codes[None])
    assert (is_similar & ~is_candidate).any()
    embeddings = make_embeddings_df(
        spark, [(n, v.tolist(), None) for n, v in enumerate(vectors)]
    )
    result = find_near_duplicate_vectors(
        embeddings, hashing=low_recall_hasher, block_size=8, tables_per_pass=per_pass
    )
    assert collect_sorted_rows(result) == expected_rows(is_similar & is_candidate)


def test_dense_clusters_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = normalize_vectors(rng.standard_normal((1, 64)))
    centres = np.concatenate([centre, make_vectors_at_cosine(rng, centre, 0.94)])
    cluster_points = make_vectors_at_cosine(rng, np.repeat(centres, 60, axis=0), 0.995)
    border_points = make_vectors_at_cosine(rng, np.repeat(centre, 20, axis=0), 0.935)
    points = np.concatenate([cluster_points, border_points, cluster_points[:5]])
    embeddings = make_embeddings_df(
        spark, [(n, v.tolist(), None) for n, v in enumerate(points)]
    )
    result = find_near_duplicate_vectors(
        embeddings, hashing=CrossPolytopeHash(16, 2), block_size=16
    )
    assert collect_sorted_rows(result) == expected_rows(points @ points.T >= 0.93)


def test_clique_members_are_within_half_threshold_angle_of_leader(spark):
    half_angle = np.arccos(0.93) / 2
    angles = [0, 0.999 * half_angle, -0.999 * half_angle, 1.001 * half_angle]
    rows = [
        (n, [float(np.cos(angle)), float(np.sin(angle))])
        for n, angle in enumerate(angles)
    ]
    vectors = make_df(spark, "key long, vector array<double>", rows)
    bucket_entries = vectors.selectExpr("key", "7 AS bucket", "true AS lives")
    assert collect_sorted_rows(find_cliques(bucket_entries, vectors, 0.93)) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *((100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0, 0.0], 1),
        (5, [1e300, 2e300], 1),
        (6, [1e-300, 2e-300], 1),
        *[(7, [1.0, 2.0], 1)] * 2,
        (None, [2.0, 4.0], 1),
        (None, [-5.0], 1),
    ]
    singletons = [(n, 0, n, True) for n in [None, 1, 2, 3, 4, *range(100, 112)]]
    duplicates = [(n, 4, 5, n == 5) for n in (5, 6, 7, 7, None)]
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), group_column="label"
    )
    assert Counter(collect_sorted_rows(result)) == Counter(singletons + duplicates)


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
