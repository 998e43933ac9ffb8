"""Tests for Hilbert keys, and for Hilbert-curve nearest-neighbour search against brute force."""

import logging
from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.llm.support import read_input_rows, table, with_conflicting_columns
from vitalsieve.llm.hilbert import hilbert_keys
from vitalsieve.llm.jobs import embedding_neighbours
from vitalsieve.llm.neighbours import CurveSearchConfig, find_nearest_neighbours

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def collect_neighbour_lists(result):
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def compute_recall(result, vectors, query_stride, k):
    """Return recall@k, asserting that each query has k sorted neighbours with exact scores."""
    vectors = np.array(vectors, np.float32).astype(float)
    neighbours_by_query = collect_neighbour_lists(result)
    hits = 0
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), query_stride))
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        assert len(dict(neighbours)) == k and query_id not in dict(neighbours)
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        assert [score for _, score in neighbours] == pytest.approx(
            scores[list(dict(neighbours))], rel=1e-12
        )
        hits += len(dict(neighbours).keys() & exact_top_k)
    return hits / k / len(neighbours_by_query)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_embedding_neighbours_meets_recall_target_on_sample_data(spark, larger_dir):
    embeddings = sorted(
        read_input_rows(larger_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = [row["embedding"] for row in embeddings]
    assert (
        compute_recall(embedding_neighbours(spark, larger_dir), vectors, 20, 20) >= 0.9
    )


def test_clustered_vectors_with_varying_norms_use_small_search_windows(spark, caplog):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((200, 32))
    centres *= rng.uniform(0.9, 1, (200, 1)) / np.linalg.norm(
        centres, axis=1, keepdims=True
    )
    vectors = centres[rng.integers(200, size=8000)] + rng.normal(0, 0.01, (8000, 32))
    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    config = CurveSearchConfig(task_values=20_000)
    with caplog.at_level(logging.INFO, "vitalsieve.llm.neighbours"):
        result = find_nearest_neighbours(
            embeddings.filter("vec_id % 10 = 0"), embeddings, 10, config
        )
    assert compute_recall(result, vectors, 10, 10) >= 0.9
    window_size, num_curves = caplog.records[-1].args
    assert 2 * window_size * num_curves < len(vectors) / 4


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(tight_spark):
    vectors = np.random.default_rng(1).standard_normal((600, 8))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = table(tight_spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    config = CurveSearchConfig(recall=1, task_values=300)
    result = find_nearest_neighbours(
        embeddings.filter("vec_id % 30 = 0"), embeddings, 5, config
    )
    assert compute_recall(result, vectors, 30, 5) == 1


def test_multi_pass_search_matches_single_pass(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 8))
    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    queries = embeddings.filter("vec_id % 30 = 0")
    single_pass_config = CurveSearchConfig(curves=3, recall=0.8)
    multi_pass_config = replace(
        single_pass_config, task_values=2000, pass_values=50_000
    )
    expected = find_nearest_neighbours(queries, embeddings, 5, single_pass_config)
    assert compute_recall(expected, vectors, 30, 5) < 1
    assert collect_neighbour_lists(
        find_nearest_neighbours(queries, embeddings, 5, multi_pass_config)
    ) == collect_neighbour_lists(expected)


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (2, [-1, 0]),
        (3, [1, 1]),
        (3, [5, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [1, float("inf")],
    ]
    values = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9, 9])]
    embeddings = with_conflicting_columns(
        table(spark, values, EMBEDDING_SCHEMA), "vector"
    )
    actual = collect_neighbour_lists(
        find_nearest_neighbours(embeddings, embeddings, 20)
    )
    assert sorted(actual) == [0, 1, 2, 3]
    assert actual[0] == [(1, 3.0), (3, 3.0), (2, -1.0)]


def test_returns_empty_result_without_queries_or_candidates(spark):
    single_row_df = table(spark, [(0, [1.0])], EMBEDDING_SCHEMA)
    for queries, embeddings in (
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ):
        result = find_nearest_neighbours(queries, embeddings, 3)
        assert (
            result.columns == ["query_id", "rank", "vec_id", "score"]
            and result.isEmpty()
        )
