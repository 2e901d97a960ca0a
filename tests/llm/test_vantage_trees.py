"""Tests that vantage-point tree search matches brute force, exactly or within its error bound."""

import math

import numpy as np
import pytest

from cratelake.llm.queries import nearest_embeddings
from cratelake.llm.vantage_trees import TreeSearch, build_tree, nearest_neighbours
from tests.llm.corpora import INVALID_VECTORS, table
from tests.support import assert_same_rows, input_rows


def reference_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = {
            key for key in vectors if len(vectors[key]) == len(vectors[query_id])
        } - {query_id}
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[key]), key) for key in candidates
        )
        yield from (
            (query_id, rank, key, dist)
            for rank, (dist, key) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("k", [1, 10])
def test_unrelaxed_search_is_exact_with_ties_duplicates_and_invalid_rows(spark, k):
    grid = np.random.default_rng(1).integers(1, 6, (600, 3)).astype(float)
    grid[::3] = grid[0]
    vectors = dict(enumerate(grid.tolist(), -50)) | {700: [1.0, 2.0], 701: [4.0, 6.0]}
    edge_cases = [
        *enumerate(INVALID_VECTORS, 800),
        (None, vectors[1]),
        (1, vectors[1]),
        (2, [9.0] * 3),
    ]
    vectors_df = table(spark, "embeddings", [*vectors.items(), *edge_cases])
    actual_df = nearest_neighbours(
        vectors_df, vectors_df, k, relaxation=1, leaf_size=4, shard_values=500
    )
    assert_same_rows(actual_df, reference_neighbours(vectors, vectors, k))


def test_higher_relaxation_prunes_more_with_bounded_error():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(5000, 6))
    queries = rng.normal(size=(200, 6))
    tree = build_tree(np.arange(len(points)), points, 16)
    exact_distances = np.sort(
        np.linalg.norm(queries[:, None] - points, axis=2), axis=1
    )[:, :10]
    search_costs = [len(points) * len(queries) / 2]
    for relaxation, min_recall in (1, 1), (2, 0.9), (8, 0.4):
        top_k = np.zeros(exact_distances.shape, int), np.full(
            exact_distances.shape, np.inf
        )
        search = TreeSearch(np.full(len(queries), -1), queries, *top_k)
        search_costs.append(search.run(tree, relaxation))
        assert (search.scores <= exact_distances * relaxation + 1e-12).all()
        assert (search.scores <= exact_distances[:, -1:] + 1e-12).mean() >= min_recall
    assert search_costs == sorted(set(search_costs), reverse=True)


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, "embeddings", [])
    one_row_df = table(spark, "embeddings", [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).collect() == []


def test_sample_embedding_neighbours_match_reference(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in input_rows(sample_dir, "embeddings")
    }
    query_ids = [key for key in vectors if key % 100 == 0]
    assert_same_rows(
        nearest_embeddings(spark, sample_dir),
        reference_neighbours(vectors, query_ids, 10),
    )
