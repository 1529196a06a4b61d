"""Tests that the Voronoi join returns exactly the same results as a brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from plantroom.llm import voronoi_join
from plantroom.llm.queries import nearest_embeddings
from plantroom.llm.queries_sql import NEAREST_EMBEDDINGS
from plantroom.llm.voronoi_join import JoinConfig, top_inner_products
from tests.llm.corpora import collect_sql_rows, table, with_conflicting_columns

SMALL_TASK_LAYOUT = JoinConfig(pivots=24, queries_per_task=6, vectors_per_task=50)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    )


def search(spark, queries, vectors, k, config=SMALL_TASK_LAYOUT) -> list[tuple]:
    neighbours_df = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, vectors), k, config
    )
    return sorted(neighbours_df.collect())


def brute_force_knn(queries, vectors, k) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


@pytest.mark.parametrize("layout", [SMALL_TASK_LAYOUT, JoinConfig()])
@pytest.mark.parametrize(
    ("width", "largest"), [(2, 1000), (3, 2), (16, 50), (4, 2**29)]
)
def test_matches_brute_force_with_ties_and_skew(spark, width, largest, layout):
    matrix = np.random.default_rng(width).integers(-largest, largest + 1, (600, width))
    matrix[::3], matrix[20] = matrix[0], 0
    vectors = list(enumerate(matrix.tolist()))
    assert search(spark, vectors[::10], vectors, 5, layout) == brute_force_knn(
        vectors[::10], vectors, 5
    )


def test_pruning_within_task_preserves_exact_results(spark):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-999, 999, (20_000, 2)).tolist())
    )
    queries = vectors[::1000]
    assert search(spark, queries, vectors, 3, JoinConfig()) == brute_force_knn(
        queries, vectors, 3
    )


def test_clustered_vectors_are_routed_only_to_relevant_groups(spark, monkeypatch):
    noise = np.random.default_rng(0).integers(-9, 10, (600, 6))
    vectors = list(
        enumerate((np.tile(np.eye(6, dtype=int) * 1000, (100, 1)) + noise).tolist())
    )
    group_counts = []
    original_with_groups = voronoi_join._with_groups

    def spy_with_groups(*args):
        routed_df = original_with_groups(*args)
        group_counts.extend(routed_df.groupBy("group").count().collect())
        return routed_df

    monkeypatch.setattr(voronoi_join, "_with_groups", spy_with_groups)
    assert search(spark, vectors[:36], vectors, 5) == brute_force_knn(
        vectors[:36], vectors, 5
    )
    assert len(group_counts) == 6 and all(size <= 100 for _, size in group_counts)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    vectors = [
        (1, [1, 2]),
        (2, [3]),
        (2, [9, 9]),
        (3, None),
        (4, [None, 1]),
        (None, [5, 5]),
        (5, []),
    ]
    queries = [(1, [1, 2]), (1, [1, 2]), (3, None), (8, [0, 1, 7])]
    assert search(spark, queries, vectors, 10) == [
        *[(1, 1, 2, 3), (1, 2, 5, 0)],
        *[(8, 1, 1, 2), (8, 2, 2, 0), (8, 3, 5, 0)],
    ]
    assert search(spark, [(0, [2**62])], [(1, [2**62])], 1) == [(0, 1, 1, 2**63 - 1)]
    assert search(spark, [], vectors, 3) == search(spark, queries, [], 3) == []


def test_excludes_non_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [0.5]),
        (1, [float("nan")]),
        (2, [float("-inf")]),
        (3, [-0.0001]),
        (100, [None]),
    ]
    embeddings_df = table(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert nearest_embeddings(spark, str(tmp_path)).collect() == [(0, 1, 3, -512)]


def test_sample_neighbours_match_reference_sql(spark, sample_folder):
    expected = collect_sql_rows(NEAREST_EMBEDDINGS, sample_folder, "embeddings")
    assert sorted(nearest_embeddings(spark, sample_folder).collect()) == expected
