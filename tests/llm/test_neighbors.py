"""Tests for the nearest-neighbor graph index, checked against brute force."""

import numpy as np
import pytest

from reelmart.llm.search.graph import Graph, GraphConfig, robust_prune
from reelmart.llm.search.neighbors import build_index, find_nearest_neighbors
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import embeddings


def test_pruning_drops_edges_covered_by_closer_neighbor():
    points = np.float32([[0, 0], [1, 0], [2, 0], [0, 3], [0.6, 1.2]])

    def get_retained_neighbors(relaxation):
        config = GraphConfig(degree=4, relaxation=relaxation)
        (edges,) = robust_prune(
            points, np.array([0]), np.array([[3, 2, 1, 4, 5]]), config
        )
        return edges[edges < 5].tolist()

    assert get_retained_neighbors(1.0) == [1, 3]
    assert get_retained_neighbors(1.2) == [1, 3, 4]


@pytest.mark.parametrize("kind", ["even", "lengths", "crowd"])
def test_beam_search_recall_exceeds_90_percent(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 32))
    if kind == "lengths":
        vectors *= rng.lognormal(0, 0.5, (2000, 1))
    if kind == "crowd":
        vectors[::3] = vectors[0] + rng.normal(0, 0.05, vectors[::3].shape)
    graph = Graph.build(vectors, GraphConfig())
    targets = vectors.astype(np.float32)
    neighbors, visited = graph.beam_search(targets, targets[:100], 64)
    true_neighbors = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [np.isin(expected, row) for expected, row in zip(true_neighbors, neighbors)]
        )
        > 0.9
    )
    assert visited.shape[1] < 200 and not len(graph.unreachable())


def test_merges_shards_and_query_blocks_into_ranking_with_exact_scores(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 24))
    vectors_df = embeddings(spark, enumerate(vectors))
    index = build_index(vectors_df, shard_rows=500)
    results = collect_sorted_rows(
        find_nearest_neighbors(
            index, vectors_df.where("vec_id % 20 = 0"), 20, block_rows=40
        )
    )
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 1500, 20) for r in range(1, 21)
    ]
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert [row[3] for row in results] == pytest.approx(
        [dot_products[q, v] for q, _, v, _ in results]
    )
    true_neighbors = np.argsort(-dot_products)[:, :20]
    assert (
        np.mean([vec_id in true_neighbors[query] for query, _, vec_id, _ in results])
        > 0.95
    )


def test_beam_widens_to_reach_target_recall_on_low_quality_graph(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 100))
    vectors_df = embeddings(spark, enumerate(vectors))
    index = build_index(vectors_df, GraphConfig(degree=4, build_beam=8))
    results = collect_sorted_rows(
        find_nearest_neighbors(index, vectors_df.where("vec_id < 100"), 10, min_beam=1)
    )
    true_neighbors = np.argsort(-vectors[:100] @ vectors.T)[:, 1:11]
    assert (
        np.mean([vec_id in true_neighbors[query] for query, _, vec_id, _ in results])
        > 0.9
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    invalid = [None, [0.0, 0.0], [9.0, None], [float("nan"), 9.0], [float("inf"), 9.0]]
    duplicates = [(n, [1.0, 2.0]) for n in (*range(40, 9, -1), 11)]
    vectors_df = embeddings(
        spark, [*enumerate(invalid), *duplicates, (50, [-1.0]), (None, [9.0, 9.0])]
    )
    queries_df = vectors_df.where("vec_id in (0, 1, 2, 3, 4, 11, 50)")
    assert collect_sorted_rows(
        find_nearest_neighbors(build_index(vectors_df, shard_rows=20), queries_df, 2)
    ) == [
        (11, 1, 10, 5.0),
        (11, 2, 12, 5.0),
        (50, 1, 10, -1.0),
        (50, 2, 11, -1.0),
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_other_rows_when_fewer_than_k(spark, size):
    vectors_df = embeddings(spark, enumerate(np.eye(3)[:size] + 1))
    assert find_nearest_neighbors(
        build_index(vectors_df), vectors_df, 20
    ).count() == size * (size - 1)
