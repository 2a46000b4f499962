from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps

from tallylake.llm.graph_search import SearchConfig, nearest_neighbours
from tallylake.llm.neighbour_graph import (
    NeighbourGraph,
    build_graph,
    filter_valid_vectors,
)
from tallylake.llm.queries import nearest_embeddings
from tallylake.llm.runtime import materialize
from tests.llm.support import documents, read_sample_rows
from tests.support import assert_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def recall(results, rows, k) -> float:
    """Return mean recall@k, asserting that all scores are exact and correctly ranked."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], "f4").astype("f8")
    recalls = []
    for query_id in sorted({row.query_id for row in results}):
        scores = dict(
            zip(
                ids[ids != query_id],
                vectors[ids != query_id] @ vectors[ids == query_id][0],
            )
        )
        hits = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in hits] == list(range(1, k + 1))
        exact_scores = sorted((scores[row.vec_id] for row in hits), reverse=True)
        assert [row.score for row in hits] == pytest.approx(exact_scores, 1e-12)
        recalls.append(
            len({row.vec_id for row in hits} & set(sorted(scores, key=scores.get)[-k:]))
            / k
        )
    return np.mean(recalls)


def test_query_meets_recall_target(spark, data_root):
    rows = read_sample_rows(
        data_root, "embeddings", "vec_id", "embedding", scale="sf0.1"
    )
    results = nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert {row.query_id for row in results} == {
        vec_id for vec_id, _ in rows if vec_id % 20 == 0
    }
    assert recall(results, rows, 20) >= 0.95


def test_nn_descent_finds_true_neighbours_and_narrow_beam_is_widened(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(1_200, 12)) + rng.normal(size=(6, 12)).repeat(200, axis=0)
    ).astype("f4")
    rows = list(enumerate(points.tolist()))
    vectors = documents(spark, rows, EMBEDDING_SCHEMA)
    graph = build_graph(vectors, degree=10)
    scores = points @ points.T - np.diag(np.full(len(points), np.inf))
    nodes = dict(graph.members.select("vec_id", "node").collect())
    adjacency = dict(graph.links.collect())
    assert (
        np.mean(
            [
                nodes[best] in adjacency[nodes[vec_id]]
                for vec_id, best in enumerate(scores.argmax(axis=1))
            ]
        )
        > 0.9
    )
    config = SearchConfig(beam=1, expansions=11, recall=0.99)
    assert (
        recall(
            nearest_neighbours(
                graph, vectors.where("vec_id % 10 = 0"), 5, config
            ).collect(),
            rows,
            5,
        )
        >= 0.99
    )


def test_falls_back_to_exact_search_when_max_beam_misses_recall_target(spark):
    rows = list(
        enumerate(
            np.random.default_rng(1).normal(size=(1_200, 12)).astype("f4").tolist()
        )
    )
    vectors = documents(spark, rows, EMBEDDING_SCHEMA)
    projections = (
        ("node", "vector"),
        ("node", "vec_id"),
        ("node", "array(node) AS neighbours"),
    )
    disconnected = NeighbourGraph(
        *(
            materialize(filter_valid_vectors(vectors).selectExpr(*exprs))
            for exprs in projections
        ),
        len(rows),
    )
    results = nearest_neighbours(
        disconnected,
        vectors.where("vec_id % 2 = 0"),
        5,
        SearchConfig(beam=11, max_beam=11),
    ).collect()
    assert len(results) == 600 * 5 and recall(results, rows, 5) == 1


def test_cogroup_input_volume_is_bounded(spark, monkeypatch):
    input_bytes = spark.sparkContext.accumulator(0)
    original_apply = PandasCogroupedOps.applyInArrow

    def instrumented_apply(groups, function, schema):
        def track_input_bytes(left, right):
            input_bytes.add(left.nbytes + right.nbytes)
            return function(left, right)

        return original_apply(groups, track_input_bytes, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", instrumented_apply)
    points = np.random.default_rng(2).normal(size=(2_000, 512)).astype("f4")
    rows = list(enumerate(points.tolist()))
    vectors = documents(spark, rows, EMBEDDING_SCHEMA)
    graph = build_graph(vectors)
    build_amplification = input_bytes.value / points.nbytes
    results = nearest_neighbours(graph, vectors.where("vec_id % 20 = 0")).collect()
    search_amplification = input_bytes.value / points.nbytes - build_amplification
    assert len(results) == 100 * 20 and recall(results, rows, 20) >= 0.99
    assert 0 < build_amplification < 5 and 0 < search_amplification < 10, (
        build_amplification,
        search_amplification,
    )


def test_many_queries_with_hub_vectors_and_float32_dot_product_overflow(spark):
    rng = np.random.default_rng(3)
    rows = list(
        enumerate(
            (
                1e30 * rng.normal(size=(1_500, 8)) * rng.lognormal(size=(1_500, 1))
            ).tolist()
        )
    )
    vectors = documents(spark, rows, EMBEDDING_SCHEMA)
    results = nearest_neighbours(
        build_graph(vectors),
        vectors.where("vec_id % 4 = 0"),
        5,
        SearchConfig(checked_queries=20),
    )
    results = results.collect()
    assert len(results) == 375 * 5 and recall(results, rows, 5) >= 0.99


@pytest.mark.parametrize("kind", ["float", "double"])
def test_unindexed_queries_rank_scores_that_tie_in_single_precision(spark, kind):
    schema = f"vec_id long, embedding array<{kind}>"
    step = 2.0**-40
    graph = build_graph(
        documents(
            spark, [(vec_id, [1.0, vec_id * step]) for vec_id in range(30)], schema
        )
    )
    results = nearest_neighbours(
        graph,
        documents(spark, [(100, [1.0, 1.0, 7.0]), (101, [1.0, -1.0])], schema),
        k=2,
    )
    expected = [
        (100, 1, 29, 1 + 29 * step),
        (100, 2, 28, 1 + 28 * step),
        (101, 1, 0, 1.0),
        (101, 2, 1, 1 - step),
    ]
    assert_rows(results, expected)


def test_invalid_vectors_duplicates_and_ties(spark):
    invalid_rows = list(
        enumerate(
            [None, [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], []], 50
        )
    )
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [0.0, 1.0]),
        (4, [-1.0, 3.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = documents(
        spark,
        rows + invalid_rows + [(vec_id, [1.0, 1.0]) for vec_id in range(100, 400)],
        EMBEDDING_SCHEMA,
    )
    graph = build_graph(vectors)
    expected = {
        1: [(2, 2.0), (100, 1.0), (101, 1.0)],
        3: [(4, 3.0), (100, 1.0), (101, 1.0)],
        100: [(2, 2.0), (4, 2.0), (101, 2.0)],
    }
    results = nearest_neighbours(
        graph, vectors.where("vec_id IN (1, 3, 50, 51, 52, 53, 54, 55, 100)"), k=3
    )
    assert_rows(
        results,
        [
            (query_id, rank, *hit)
            for query_id, hits in expected.items()
            for rank, hit in enumerate(hits, 1)
        ],
    )
    assert (
        nearest_neighbours(graph, vectors.where("vec_id = 2"), k=1_000).count() == 303
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors = documents(spark, rows, EMBEDDING_SCHEMA)
    assert_rows(nearest_neighbours(build_graph(vectors), vectors), [])
