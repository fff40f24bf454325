"""Test graph-based approximate nearest neighbour search against brute force."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.llm import neighbours, queries
from stockroom.llm.neighbours import build_index, search_index
from stockroom.llm.proximity_graph import build_edges, robust_prune
from tests.llm.support import stored
from tests.support import data_dir, rows_of, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(
    results: list[tuple], vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Return recall@k, asserting that each query has k ranked results with exact cosine scores."""
    ids, points = np.array(list(vectors)), np.array(list(vectors.values()))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = {
        query: dict(zip(ids, points @ points[ids == query][0])) for query in query_ids
    }
    assert [row[:2] for row in results] == [
        (query, rank) for query in sorted(query_ids) for rank in range(1, k + 1)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [cosines[row[0]][row[2]] for row in results], abs=1e-12
    )
    true_neighbours = {
        q: sorted(scores.keys() - {q}, key=lambda vec_id: -scores[vec_id])[:k]
        for q, scores in cosines.items()
    }
    return np.mean(
        [
            neighbour_id in true_neighbours[query]
            for query, _, neighbour_id, _ in results
        ]
    )


def test_pruning_prefers_distant_edge_in_new_direction_over_occluded_edge():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [0.6, 1.5]], np.float32)

    def select_neighbours(candidates, alpha):
        return robust_prune(points, np.array([0]), np.array([candidates]), 3, alpha)[
            0
        ].tolist()

    assert select_neighbours([2, -1, 3, 1], 1.2) == [1, 3, -1]
    assert select_neighbours([1, 4], 1.0) == [1, -1, -1] and select_neighbours(
        [1, 4], 1.2
    ) == [1, 4, -1]


def test_all_nodes_are_reachable_and_degree_is_bounded():
    points = np.random.default_rng(0).normal(size=(700, 8)).astype(np.float32)
    edges = build_edges(
        points / np.linalg.norm(points, axis=1, keepdims=True), 8, 16, 1.2
    )
    visited = {0}
    while frontier := set(edges[list(visited)].ravel()) - visited - {-1}:
        visited |= frontier
    assert len(visited) == 700 and edges.shape[1] <= 13


def test_recall_across_shards_with_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 32))
    points[::3] = points[0] + 1e-3 * rng.normal(size=(1500, 32))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = storage.materialize(build_index(vectors_df, shard_rows=2000), "graph")
    shard_sizes = [
        size
        for _, size in rows_of(
            index.filter("shard >= 0").groupBy("shard").agg(F.sum(F.size("vec_ids")))
        )
    ]
    assert sum(shard_sizes) == 4500 and max(shard_sizes) <= 2000
    results = rows_of(search_index(index, vectors_df.filter("vec_id % 10 = 0"), 5))
    assert recall(results, vectors, list(range(0, 4500, 10)), 5) >= 0.95


def test_shard_visits_per_query_stay_bounded_as_clustered_data_grows(
    spark, monkeypatch
):
    original_visits = neighbours._Routes.visits
    visits_per_query = []

    def record_visits(routes, query_df, probes):
        visits_per_query.append(
            original_visits(routes, query_df, probes).count() / query_df.count()
        )
        return original_visits(routes, query_df, probes)

    monkeypatch.setattr(neighbours._Routes, "visits", record_visits)
    for size in (1500, 6000):
        rng = np.random.default_rng(size)
        points = np.repeat(
            rng.normal(size=(size // 50, 24)), 50, axis=0
        ) + 0.2 * rng.normal(size=(size, 24))
        vectors = dict(enumerate(points.tolist()))
        vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
        index = storage.materialize(build_index(vectors_df, shard_rows=300), "graph")
        results = rows_of(search_index(index, vectors_df.filter("vec_id % 5 = 0"), 5))
        assert recall(results, vectors, list(range(0, size, 5)), 5) >= 0.95
    small_exhaustive, small_routed, large_exhaustive, large_routed = visits_per_query
    assert (
        large_exhaustive > 3 * small_exhaustive and max(small_routed, large_routed) < 3
    )


def test_results_are_independent_of_query_batch_size(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(1200, 12)).tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = storage.materialize(build_index(vectors_df, shard_rows=200), "graph")
    all_results = rows_of(search_index(index, vectors_df, 5))
    assert rows_of(search_index(index, vectors_df.filter("vec_id < 200"), 5)) == [
        row for row in all_results if row[0] < 200
    ]
    assert recall(all_results, vectors, list(vectors), 5) >= 0.95


def test_recall_on_high_dimensional_random_vectors(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(2400, 384)).tolist())
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = storage.materialize(build_index(vectors_df, shard_rows=1200), "graph")
    results = rows_of(search_index(index, vectors_df.filter("vec_id % 8 = 0"), 5))
    assert recall(results, vectors, list(range(0, 2400, 8)), 5) >= 0.95


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0])
    ]
    rows += [(n, [3.0, 0.0]) for n in (9, 8, 7, 7, 6)] + [(1, [0.0, 1e200])]
    rows += [(20, [1.0, 0.0, 0.0]), (21, [-2.0, 0.0, 0.0]), (30, [1.0])]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).withColumn(
        "shard", F.lit("theirs")
    )
    results_df = search_index(
        storage.materialize(build_index(vectors_df), "graph"),
        vectors_df.filter("vec_id NOT IN (6, 8, 9)"),
        2,
    )
    assert rows_of(results_df) == [
        (1, 1, 6, 0.0),
        (1, 2, 7, 0.0),
        (7, 1, 6, 1.0),
        (7, 2, 8, 1.0),
        (20, 1, 21, -1.0),
        (21, 1, 20, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert search_index(
        build_index(empty_df), make_df(spark, VECTORS_SCHEMA, [(0, [1.0])]), 5
    ).isEmpty()


def test_job_meets_recall_target(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in stored(data_dir("sf0.1"), "embeddings")
    }
    results = rows_of(queries.nearest_embeddings(spark, data_dir("sf0.1")))
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5)
        >= 0.95
    )
