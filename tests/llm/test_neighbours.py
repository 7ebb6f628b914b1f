"""Tests for nearest neighbour search, compared with brute-force scoring of every pair."""

import math

import numpy as np
import pytest

from presstrace.llm.neighbours import (
    VectorIndex,
    build_index,
    find_nearest_neighbours,
    tune_probe_count,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(
    results: list[tuple], matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, counting ties with the k-th neighbour as hits. Assert that ranks, order and scores are exact."""
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    hits = 0
    for i, query_id in enumerate(query_ids):
        scores = matrix.astype(float) @ matrix[query_id].astype(float)
        scores[query_id] = -np.inf
        ids, actual_scores = zip(*(row[2:] for row in results[i * k : (i + 1) * k]))
        assert len(set(ids)) == k and actual_scores == pytest.approx(
            scores[list(ids)].tolist(), rel=1e-12, abs=1e-12
        )
        assert list(zip(actual_scores, ids)) == sorted(
            zip(actual_scores, ids), key=lambda pair: (-pair[0], pair[1])
        )
        hits += np.count_nonzero(scores[list(ids)] >= np.sort(scores)[-k] - 1e-12)
    return hits / len(results)


@pytest.mark.parametrize("kind", ["scattered", "clustered_with_uneven_lengths"])
def test_recall_is_at_least_90_percent_across_shards_and_query_batches(
    frame, kind, monkeypatch
):
    monkeypatch.setattr("presstrace.llm.neighbours._LANE_QUERIES", 250)
    rng = np.random.default_rng(17)
    matrix = rng.standard_normal((3000, 40))
    if kind != "scattered":
        matrix += 2 * rng.standard_normal((12, 40))[rng.integers(0, 12, 3000)]
        matrix *= rng.lognormal(size=(3000, 1))
    matrix = matrix.astype(np.float32)
    vectors_df = frame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df)
    assert len(index.sizes) > 20 and index.sizes.sum() == 3000
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 5 = 0"), k=10, shard_values=8000
    )
    assert (
        compute_recall(to_sorted_tuples(neighbours_df), matrix, range(0, 3000, 5), 10)
        >= 0.9
    )


def test_probes_few_lists_when_high_norm_vectors_dominate(frame):
    rng = np.random.default_rng(20)
    matrix = (rng.standard_normal((4000, 48)) * rng.lognormal(size=(4000, 1))).astype(
        np.float32
    )
    vectors_df = frame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df)
    assert (
        tune_probe_count(index, index.rows, k=10, recall=0.97) <= len(index.sizes) // 4
    )
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 10 = 0"), k=10
    )
    assert (
        compute_recall(to_sorted_tuples(neighbours_df), matrix, range(0, 4000, 10), 10)
        >= 0.9
    )


def test_extreme_norms_do_not_degrade_recall(frame):
    matrix = np.random.default_rng(21).standard_normal((2000, 24)).astype(np.float32)
    matrix[:2] *= np.array([[1e30], [1e-30]], np.float32)
    vectors_df = frame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 200"), k=10
    )
    assert (
        compute_recall(to_sorted_tuples(neighbours_df), matrix, range(200), 10) >= 0.9
    )


def test_duplicate_vectors_split_across_shards_break_ties_by_smallest_id(frame):
    matrix = np.random.default_rng(18).standard_normal((1500, 20)).astype(np.float32)
    matrix[::3] = 3 * matrix[0]
    vectors_df = frame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id IN (3, 900)"),
        k=4,
        shard_values=2000,
    )
    assert [row[2] for row in to_sorted_tuples(neighbours_df)] == [
        0,
        6,
        9,
        12,
        0,
        3,
        6,
        9,
    ]


def test_skips_invalid_vectors_and_returns_all_valid_neighbours(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.5, 0.25, 4.0]),
        (3, [0.5, 0.25, 4.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        frame([*rows, *enumerate(invalid_vectors, start=10)], VECTORS_SCHEMA)
    )
    results = to_sorted_tuples(
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id <> 2"), k=5
        )
    )
    expected_for_id_3 = [(3, 1, 1, 1.0), (3, 2, 2, -1.5)]
    assert results == sorted(
        [
            (1, 1, 3, 1.0),
            (1, 2, 3, 1.0),
            (1, 3, 2, -3.0),
            *expected_for_id_3,
            *expected_for_id_3,
        ]
    )


@pytest.mark.parametrize(
    "stored, asked",
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_rows_without_queries_or_candidates(frame, stored, asked):
    assert find_nearest_neighbours(
        build_index(frame(stored, VECTORS_SCHEMA)), frame(asked, VECTORS_SCHEMA), k=3
    ).isEmpty()


def test_saved_index_is_searchable_without_rebuilding(spark, frame, tmp_path):
    matrix = np.random.default_rng(12).standard_normal((400, 24)).astype(np.float32)
    vectors_df = frame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, seed=3)
    index.save(str(tmp_path))
    loaded_index = VectorIndex.load(spark, str(tmp_path))
    assert np.array_equal(loaded_index.outlooks, index.outlooks) and np.array_equal(
        loaded_index.sizes, index.sizes
    )
    results = to_sorted_tuples(
        find_nearest_neighbours(loaded_index, vectors_df.filter("vec_id % 20 = 0"), 5)
    )
    assert (
        loaded_index.seed == 3
        and compute_recall(results, matrix, range(0, 400, 20), 5) >= 0.9
    )
