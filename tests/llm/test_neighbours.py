"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_rows
from tillmart.llm import queries
from tillmart.llm.hnsw import NO_NODE, HnswGraph
from tillmart.llm.neighbours import HnswSettings, build_index, find_nearest_neighbours
from tillmart.llm.tables import read_table

SMALL_SHARDS = HnswSettings(shard_rows=700, block_rows=16)


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_knn(points, query_ids, k=10):
    distances = {q: np.linalg.norm(points - points[q], axis=1) for q in query_ids}
    ranked_ids = {
        q: [n for n in np.argsort(d, kind="stable") if n != q]
        for q, d in distances.items()
    }
    return {(q, n): distances[q][n] for q in query_ids for n in ranked_ids[q][:k]}


def recall(actual, expected):
    actual = {
        (query_id, vec_id): score for query_id, _, vec_id, score in collect_rows(actual)
    }
    assert len(actual) == len(expected)
    assert all(
        math.isclose(actual[key], expected[key]) for key in actual.keys() & expected
    )
    return len(actual.keys() & expected) / len(expected)


def sample_points(kind, count):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, 64))
    if kind == "clusters":
        points = points[rng.integers(40, size=count)] + points / 100
    if kind == "copies":
        points[::3] = points[0]
    if kind == "near copies":
        points[::3] = points[0] + points[::3] / 100
    return points


@pytest.mark.parametrize("kind", ["uniform", "clusters", "near copies"])
def test_full_shard_has_high_recall(kind):
    settings = HnswSettings()
    points = sample_points(kind, settings.shard_rows + 100)
    query_points = points[:100]
    indexed_points = points[100:]
    graph = HnswGraph.build(indexed_points, settings.degree, settings.build_beam)
    nodes, _ = graph.search(query_points, settings.search_beam)
    ground_truth = [
        np.argsort(np.linalg.norm(indexed_points - query, axis=1))[:10]
        for query in query_points
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(ground_truth, nodes)
            ]
        )
        >= 0.97
    )


def test_layers_shrink_and_links_stay_within_layer():
    graph = HnswGraph.build(sample_points("uniform", 700), degree=8, beam=32)
    assert graph.layer_sizes.tolist() == [700, 87, 10, 1] and graph.neighbours.ndim == 1
    for level, size in enumerate(graph.layer_sizes):
        for node, links in enumerate(graph.layer(level)):
            neighbour_ids = links[links != NO_NODE].tolist()
            assert len(set(neighbour_ids)) == len(neighbour_ids) >= min(1, size - 1)
            assert set(neighbour_ids) <= set(range(size)) - {node}


@pytest.mark.parametrize("kind", ["uniform", "copies"])
def test_merged_shard_results_have_high_recall(spark, kind):
    points = sample_points(kind, 3000)
    df = vectors(spark, enumerate(points.tolist()))
    index = build_index(df, SMALL_SHARDS)
    shard_sizes = [
        size
        for _, size in collect_rows(index.groupBy("shard").agg(F.sum(F.size("ids"))))
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 700
    neighbours_df = find_nearest_neighbours(
        index, df.filter("vec_id % 100 = 0"), 10, SMALL_SHARDS, skip_own_id=True
    )
    assert recall(neighbours_df, brute_force_knn(points, range(0, 3000, 100))) >= 0.98


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, -2.0]),
        (4, [1.0, 2.0]),
        (4, [1.0, 2.0]),
        (9, [1.0, 0.0]),
    ]
    df = vectors(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), (20, [1.0])],
    )
    neighbours_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id = 0 OR vec_id > 9"), 10, skip_own_id=True
    )
    assert sorted(collect_rows(neighbours_df)) == [
        (0, 1, 9, 0.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert find_nearest_neighbours(build_index(empty_df), single_row_df, 3).isEmpty()
    assert find_nearest_neighbours(build_index(single_row_df), empty_df, 3).isEmpty()
    assert collect_rows(
        find_nearest_neighbours(build_index(single_row_df), single_row_df, 3)
    ) == [(1, 1, 1, 0.0)]


def test_recall_on_sample_embeddings(spark, medium_history):
    embeddings_df = read_table(spark, medium_history, "embeddings").orderBy("vec_id")
    points = np.array(
        [vector for (vector,) in collect_rows(embeddings_df, "embedding")]
    )
    expected = brute_force_knn(points, range(0, len(points), 100))
    assert recall(queries.nearest_embeddings(spark, medium_history), expected) >= 0.98
