"""Tests for KD-tree inner product search against a brute-force scan."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmart.llm import kdtree, queries
from barmart.llm.kdtree import KDTree
from barmart.llm.search import quantise, top_inner_products
from barmart.statements import get_query_sql
from tests.llm.support import make_embeddings_df
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force_top_k(query_vectors, candidates, k):
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            n: sum(a * b for a, b in zip(query, v)) for n, v in candidates.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize("whole_numbers", [True, False])
def test_search_returns_only_matches_above_lower_bound(whole_numbers):
    rng = np.random.default_rng(1)
    points, query_vectors = (
        rng.integers(-3, 4, (n, 3)) / (1 if whole_numbers else 4) for n in (400, 30)
    )
    ids = rng.permutation(400)
    tree = KDTree(ids, points, leaf_size=4)
    for query in query_vectors:
        ranked = sorted(
            zip((points @ query).tolist(), ids.tolist()), key=lambda m: (-m[0], m[1])
        )
        results = tree.search(
            np.array([query] * 2), 7, [None, ranked[3]], [ranked[0][1], None]
        )
        assert list(results) == [ranked[1:8], ranked[:3]]


@pytest.mark.parametrize(("k", "leaf_size"), [(1, 1), (5, 16), (300, 7)])
def test_batched_queries_match_brute_force(monkeypatch, k, leaf_size):
    monkeypatch.setattr(kdtree, "_NUMBERS_AT_A_TIME", 2000)
    rng = np.random.default_rng(3)
    points = rng.integers(-2, 3, (200, 5))
    ids = rng.permutation(200) - 100
    vectors = dict(zip(ids.tolist(), points.tolist()))
    tree = KDTree(ids, points.astype(float), leaf_size)
    results = tree.search(points.astype(float), k, [None] * len(ids), list(vectors))
    rows = [
        (query_id, rank, match_id, score)
        for query_id, matches in zip(vectors, results, strict=True)
        for rank, (score, match_id) in enumerate(matches, start=1)
    ]
    assert sorted(rows) == list(brute_force_top_k(vectors, vectors, k))


def test_finds_all_matches_when_products_overflow_doubles():
    points = np.array([[1e200, -1e200], [1.0, 0.0], [-1.0, 0.0]])
    query = np.array([[1e200, 1e200]])
    dtype = kdtree.choose_exact_dtype(points, query)
    tree = KDTree(np.arange(3), points.astype(dtype), leaf_size=2)
    (matches,) = tree.search(query.astype(dtype), 3, [None], [None])
    assert matches == [(1e200, 1), (0, 0), (-1e200, 2)]


def test_handles_ties_and_duplicates_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(rng.integers(-2, 3, (300, 4)).tolist() + [[2, 2, 2, 2]] * 150)
    )
    embeddings = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in vectors.items()], "int"
    )
    options = {"shard_rows": 70, "block_rows": 20, "leaf_size": 4}
    result = top_inner_products(
        embeddings.filter("vec_id % 7 = 0"), embeddings, 5, exclude_self=True, **options
    )
    query_vectors = {n: vector for n, vector in vectors.items() if n % 7 == 0}
    assert collect_sorted_rows(result) == list(
        brute_force_top_k(query_vectors, vectors, 5)
    )


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    big = 2**30
    valid_vectors = {
        1: [big, big, 1],
        2: [big, big, 2],
        3: [big, big, 3],
        4: [1],
        5: [],
        6: [-1, 0, 0],
    }
    rows = [
        *((n, [float(x) for x in vector], None) for n, vector in valid_vectors.items()),
        (4, [1.0], None),
        (6, [9.0, 9.0, 9.0], None),
        (None, [5.0], None),
        (7, None, None),
        (8, [1.0, None], None),
        (9, [float("nan")], None),
        (10, [float("inf")], None),
    ]
    embeddings = make_embeddings_df(spark, rows).withColumn(
        "embedding", quantise(F.col("embedding"), 1)
    )
    options = {"shard_rows": 2, "leaf_size": 1}
    result = top_inner_products(embeddings, embeddings, 9, exclude_self=True, **options)
    assert collect_sorted_rows(result) == list(
        brute_force_top_k(valid_vectors, valid_vectors, 9)
    )


def test_float_vectors_return_float_scores_and_allow_self_matches(spark):
    embeddings = make_embeddings_df(
        spark, [(1, [0.5, 0.25], 0), (2, [0.0, 1.0], 0)], "float"
    )
    result = top_inner_products(embeddings, embeddings, 1)
    assert collect_sorted_rows(result) == [(1, 1, 1, 0.3125), (2, 1, 2, 1.0)]


def test_handles_empty_queries_or_candidates(spark):
    embeddings = make_embeddings_df(spark, [(1, [1.0], 0)])
    empty_df = make_embeddings_df(spark, [])
    assert top_inner_products(embeddings, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, embeddings, 3).collect() == []


def test_query_matches_sql_on_sample_embeddings(spark, sample_dir):
    result = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result, sample_dir, get_query_sql(queries.nearest_embeddings))
