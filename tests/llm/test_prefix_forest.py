"""Test prefix forest nearest-neighbour search against brute-force inner products."""

import numpy as np
import pytest

from starloom.llm.prefix_forest import (
    ForestSettings,
    PrefixForest,
    nearest_neighbours,
    recall,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_synthetic_vectors(kind):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "lengths":
        vectors *= rng.lognormal(0, 0.2, (len(vectors), 1))
    if kind == "crowd":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("kind", ["directions", "lengths", "crowd"])
def test_neighbours_have_high_recall_and_are_ranked_by_exact_score(spark, kind):
    matrix = make_synthetic_vectors(kind)
    vectors_df = spark.createDataFrame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
    settings = ForestSettings(shard_rows=4000, block_queries=70)
    result_pdf = (
        nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 50 = 0"), 20, settings
        )
        .orderBy("rank")
        .toPandas()
    )
    hits = 0
    for query_id, neighbours in result_pdf.groupby("query_id"):
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert neighbours["rank"].tolist() == list(range(1, 21))
        assert neighbours.score.tolist() == pytest.approx(
            scores[neighbours.vec_id], abs=1e-12
        )
        assert neighbours.vec_id.tolist() == sorted(
            neighbours.vec_id, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(
            set(neighbours.vec_id) & set(np.argsort(-scores, kind="stable")[:20])
        )
    assert hits / (120 * 20) > 0.93


def test_small_candidate_sets_contain_near_neighbours():
    vectors = make_synthetic_vectors("directions")
    noisy_queries = vectors[:50] + np.random.default_rng(1).normal(0, 0.08, (50, 48))
    candidate_sets = list(
        PrefixForest(vectors, trees=64, seed=0).candidates(noisy_queries, wanted=60)
    )
    assert all(
        index in candidates and len(candidates) < 600
        for index, candidates in enumerate(candidate_sets)
    )


def test_recall_increases_with_effort(spark):
    vectors_df = spark.createDataFrame(
        enumerate(make_synthetic_vectors("directions")[:1500].tolist()), VECTOR_SCHEMA
    )
    queries_df = vectors_df.where("vec_id < 40")
    assert (
        recall(vectors_df, queries_df, 10, ForestSettings(effort=0.2))
        < 0.9
        < recall(vectors_df, queries_df, 10)
    )


def test_handles_invalid_vectors_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, -1.0]),
        (1, [1.0, 1.0]),
        (3, [-3.0, 0.0]),
    ]
    rows += [(4, [9.0, 9.0, 9.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)"), k=5
    )
    assert_rows_equal(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -3.0)])
