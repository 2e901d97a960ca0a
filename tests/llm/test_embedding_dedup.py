"""Test near-duplicate edges and connected components against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from cratelake.llm.embedding_dedup import find_embedding_duplicates
from cratelake.llm.quantizer import Quantizer
from cratelake.llm.queries import near_duplicate_embeddings
from tests.llm.corpora import (
    INVALID_VECTORS,
    reference_component_ids,
    table,
    write_tables,
)
from tests.support import assert_same_rows


def make_clustered_vectors(count, dimensions):
    """Generate clusters with cosine similarities near 0.98; one holds a third of the vectors."""
    random = np.random.default_rng(3)
    centroids = random.normal(size=(count // 6, dimensions))
    cluster_ids = np.where(
        np.arange(count) % 3, random.integers(len(centroids), size=count), 0
    )
    points = (
        centroids[cluster_ids] + 0.14 * random.normal(size=(count, dimensions))
    ).astype(np.float32)
    points *= random.uniform(0.1, 10, (count, 1)).astype(np.float32)
    points[5::40] = points[0]
    labels = [0, 0, 0, 1, None] * count
    return list(zip(random.permutation(count).tolist(), points.tolist(), labels))


def reference_duplicates(rows, by_label):
    ids, vectors, labels = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(rows), dtype=bool)
    if by_label:
        adjacency &= np.equal.outer(*[np.array(labels, float)] * 2)
    components = reference_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (*row, row[0] == row[2])
        for row in zip(ids, adjacency.sum(1).tolist(), components)
    ]


def test_finds_all_near_duplicates_within_each_label(spark, tmp_path):
    rows = make_clustered_vectors(1500, 64)
    result_df = near_duplicate_embeddings(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert_same_rows(result_df, reference_duplicates(rows, by_label=True))


@pytest.mark.parametrize("dimensions", [3, 20])
def test_matches_reference_with_small_list_block_and_sample_sizes(
    spark, as_if_large, dimensions
):
    rows = make_clustered_vectors(700, dimensions)
    settings = {"list_rows": 20, "block_rows": 50, "training_rows": 200, "subspaces": 4}
    result_df = find_embedding_duplicates(table(spark, "embeddings", rows), **settings)
    assert_same_rows(result_df, reference_duplicates(rows, by_label=False))


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2, 100)
    ]
    valid = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [2.0, 0.1], 1),
        (None, [0.0, 1.0], 1),
    ]
    valid += [(7, [1.0, 0.0, 0.0], 1), (8, [0.0, 0.0, 1.0], 1), (9, [0.0, 0.1, 3.0], 1)]
    expected_valid = [
        (5, 2, 5, True),
        (5, 2, 5, True),
        (None, 2, 5, False),
        (None, 0, None, True),
    ]
    expected_valid += [(7, 0, 7, True), (8, 1, 8, True), (9, 1, 8, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in invalid]
    for rows, expected in (invalid, singletons), (
        invalid + valid,
        singletons + expected_valid,
    ):
        result_df = find_embedding_duplicates(
            table(spark, "embeddings", rows), within="label"
        )
        assert_same_rows(result_df, expected)


def test_asymmetric_distance_error_is_bounded_by_quantization_error():
    vectors = pa.array(np.random.default_rng(4).normal(size=(1500, 32)).tolist())
    quantizer = Quantizer.fit(vectors, 5, 8)
    points = quantizer.directions(vectors)
    list_ids, _ = quantizer.assign(points, 0)
    members = points[list_ids == 2]
    codes, errors = quantizer.encode(members, list_ids[list_ids == 2])
    estimates = np.sqrt(quantizer.asymmetric_distances(points[:99], 2, codes).clip(0))
    exact_distances = np.linalg.norm(members[:, None] - points[:99], axis=2)
    assert (np.abs(estimates - exact_distances) <= errors[:, None] + 1e-4).all()
    assert (estimates <= 0.2 + errors[:, None]).mean() < 0.01
