"""Tests for the permutation index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from sparkspread.llm import permutation_index as index
from sparkspread.llm import queries
from sparkspread.runtime import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns, write_corpus


@pytest.mark.parametrize("count", [500, 9_000])
def test_recall_on_unclustered_vectors(spark, tmp_path, count):
    vectors = np.random.default_rng(count).normal(size=(count, 64)).astype(np.float32)
    neighbours_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors)))
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    recalls = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        similarities = unit_vectors @ unit_vectors[query_id]
        assert (
            rows["rank"].tolist() == [1, 2, 3, 4, 5]
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            similarities[rows.vec_id], abs=1e-12
        )
        recalls.append(np.isin(np.argsort(-similarities)[1:6], rows.vec_id).mean())
    assert len(recalls) == count // 50 and np.mean(recalls) >= 0.9


def test_footrule_distances_from_inverted_files_match_brute_force():
    rng = np.random.default_rng(1)
    rankings = np.array([rng.permutation(12)[:5] for _ in range(30)])
    positions = np.array(
        [
            [
                list(ranking).index(pivot) if pivot in ranking else 5
                for pivot in range(12)
            ]
            for ranking in rankings
        ]
    )
    distances = index.footrule_distances(
        rankings[0], *index.build_inverted_files(rankings, 12)
    )
    assert distances.tolist() == np.abs(positions - positions[0]).sum(axis=1).tolist()


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1e-200, 0.0]),
        (2, [0.0, -2.0]),
        (2, [0.0, -2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>"),
        "id",
        "vector",
        "shard",
    )
    vector_index = index.build_permutation_index(vectors_df)
    assert_rows_equal(
        index.nearest_neighbours(vector_index, vectors_df, 5),
        [(1, 1, 2, 0.0), (2, 1, 1, 0.0)],
    )
    assert index.measure_recall(vector_index, vectors_df, 5) == 1


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = create_small_dataframe(
        spark,
        [(vec_id, [3.0, 4.0]) for vec_id in range(900)],
        "vec_id long, embedding array<double>",
    )
    vector_index = index.build_permutation_index(
        vectors_df, index.IndexSettings(shard_rows=100, least_reranked=5)
    )
    neighbours_df = index.nearest_neighbours(
        vector_index, vectors_df.where("vec_id = 1"), 3
    )
    assert_rows_equal(neighbours_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])
