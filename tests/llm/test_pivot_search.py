"""Tests that pivot index search matches brute-force search and prunes candidates where its bounds allow."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.llm import pivot_search, queries
from cellcast.llm.pivot_search import PivotIndex, quantize
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, rows, run_named_statement, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    vectors: dict[int, list[int]],
    query_vectors: dict[int, list[int]],
    k: int,
    skip_own_id: bool,
) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        inner_products = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: max(1 - 2**63, min(score, 2**63 - 1))
            for vec_id, score in inner_products.items()
        }
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if not (skip_own_id and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(12, size=count)] + rng.normal(0, 30, (count, 6))
    ).astype(int)


@pytest.mark.parametrize(
    "points",
    [
        make_clustered_vectors(4000),
        np.random.default_rng(1).integers(-1, 2, (1500, 3))
        * (np.arange(1500) % 3 > 0)[:, None],
        np.random.default_rng(2).integers(-9, 10, (600, 20))
        * 10 ** (np.arange(600) % 13)[:, None],
    ],
    ids=["clusters", "ties and a third zeros", "lengths over twelve magnitudes"],
)
def test_search_matches_brute_force(spark, many_ranges, points):
    vectors = dict(enumerate(points.tolist()))
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    index = PivotIndex.build(
        table(spark, vectors.items(), VECTOR_SCHEMA), max_pivots=10, sample_rows=300
    )
    result_df = index.search(
        table(spark, query_vectors.items(), VECTOR_SCHEMA), k=7, skip_own_id=True
    )
    assert rows(result_df) == brute_force_knn(
        vectors, query_vectors, 7, skip_own_id=True
    )


def test_bounds_prune_most_candidates_in_clustered_data(spark):
    vectors_df = table(
        spark, enumerate(make_clustered_vectors(4000).tolist()), VECTOR_SCHEMA
    )
    scored_pair_count = spark.sparkContext.accumulator(0)
    original_exact_scores = pivot_search._exact_scores

    def spy_exact_scores(query_vectors, candidates, upper_bound):
        scored_pair_count.add(len(query_vectors) * len(candidates))
        return original_exact_scores(query_vectors, candidates, upper_bound)

    with mock.patch.object(pivot_search, "_exact_scores", spy_exact_scores):
        assert (
            PivotIndex.build(vectors_df)
            .search(vectors_df.filter("vec_id < 100"), k=5)
            .count()
            == 500
        )
    assert 0 < scored_pair_count.value < 0.25 * 100 * 4000


def test_handles_edge_case_rows(spark):
    records = [
        (1, [1, 2]),
        (1, [3, 0]),
        (2, [2]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [-1, 5]),
    ]
    index = PivotIndex.build(
        with_conflicting_columns(table(spark, records, VECTOR_SCHEMA))
    )
    valid_vectors = {1: [3, 0], 2: [2], 3: [], 6: [-1, 5]}
    query_vectors = {1: [1, 1, 100], 2: [0]}
    result_df = index.search(
        with_conflicting_columns(
            table(spark, [*query_vectors.items(), (3, None)], VECTOR_SCHEMA)
        ),
        k=10,
    )
    assert rows(result_df) == brute_force_knn(
        valid_vectors, query_vectors, 10, skip_own_id=False
    )
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert index.search(empty_df, k=3).count() == 0
    assert (
        PivotIndex.build(empty_df)
        .search(table(spark, records, VECTOR_SCHEMA), k=3)
        .count()
        == 0
    )


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    records = enumerate(
        [[0.5, -0.001], [float("nan"), 1.0], [float("-inf")], [None, 1.0], None, []]
    )
    quantized_df = table(spark, records, "id int, x array<float>").select(
        "id", quantize(F.col("x"), 64)
    )
    assert [vector for _, vector in rows(quantized_df)] == [
        [32, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.top_inner_products(spark, data_dir).toArrow(),
        run_named_statement("top_inner_products", data_dir),
    )
