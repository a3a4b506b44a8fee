"""Tests for cross-polytope LSH and embedding deduplication, checked against brute force."""

import numpy as np
import pytest

from reelmart.llm.dedup.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    visits,
)
from reelmart.llm.dedup.embeddings import find_near_duplicate_vectors
from reelmart.llm.dedup.sketches import max_hamming_distance, compute_sketches
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import embeddings, label_connected_components


def test_hadamard_transform_matches_hadamard_matrix():
    indices = np.arange(16)
    signs = (-1.0) ** np.bitwise_count(indices[:, None] & indices)
    assert hadamard_transform(np.eye(16)) == pytest.approx(signs / 4)


@pytest.mark.parametrize(
    ("rows", "dimensions"), [(1000, 3), (10**6, 64), (10**10, 200)]
)
def test_tuned_hash_tables_reach_target_recall_at_threshold(rows, dimensions):
    lsh = CrossPolytopeHash.tuned(rows, dimensions, threshold=0.9, recall=0.99)
    pairs = np.linalg.qr(np.random.default_rng(5).normal(size=(1000, dimensions, 2))).Q
    left_keys = lsh.keys(pairs[..., 0])
    right_keys = lsh.keys(pairs @ [0.9, 0.19**0.5])
    tables = zip(left_keys.swapaxes(0, 1), right_keys.swapaxes(0, 1))
    assert (
        np.any([visits(a, b) | visits(b, a) for a, b in tables], axis=0).mean() > 0.975
    )


def test_links_and_components_match_brute_force_with_dense_clusters(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(60, 48))
    borderline = centers.repeat(8, axis=0) + rng.normal(0, 0.33, (480, 48))
    # Two overlapping clusters, each dense at the center and sparse at the boundary.
    cluster_centers = centers[0] + rng.normal(0, 0.3, (2, 48)).repeat(200, axis=0)
    clustered = cluster_centers + rng.normal(size=(400, 48)) * rng.uniform(
        0.02, 0.35, (400, 1)
    )
    vectors = np.vstack(
        [borderline, clustered, clustered[[0] * 100], 7 * borderline[:20]]
    )
    vectors = rng.permutation(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = label_connected_components(adjacency)
    expected = [
        (n, row.sum() - 1, labels[n], labels[n] == n) for n, row in enumerate(adjacency)
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), 0.9, 1 - 1e-7, 64
    )
    assert collect_sorted_rows(result_df) == expected


def test_links_large_dense_cluster_without_pairwise_comparison(spark):
    # Pairwise comparison would require over a billion pairs per hash table.
    embedding_expr = "transform(sequence(1, 8), n -> n + hash(id, n) / 1e11)"
    cluster_df = spark.range(50_000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    result_df = (
        find_near_duplicate_vectors(cluster_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert collect_sorted_rows(result_df) == [(49_999, 0, 50_000)]


def test_sketches_rarely_exceed_max_hamming_distance():
    pairs = np.linalg.qr(np.random.default_rng(6).normal(size=(5000, 40, 2))).Q
    distances = np.bitwise_count(
        compute_sketches(pairs[..., 0]) ^ compute_sketches(pairs @ [0.9, 0.19**0.5])
    )
    assert (
        0.002 < np.mean(distances.sum(axis=1) > max_hamming_distance(0.9, 0.01)) < 0.015
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    similar = [
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300, 0.0]),
        (11, [2, 2]),
        (None, [1, 1.1]),
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, [*enumerate(invalid), *similar, (12, [-1.0])])
    )
    assert collect_sorted_rows(result_df) == [
        (None, 3, 10, False),
        *((n, 0, n, True) for n in range(6)),
        (10, 3, 10, True),
        *[(11, 3, 10, False)] * 2,
        (12, 0, 12, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
