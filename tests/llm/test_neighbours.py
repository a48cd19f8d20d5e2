"""Tests for nearest-neighbour search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest

from marketframe.llm import jobs, neighbours
from marketframe.llm.neighbours import TuningConfig, nearest_neighbours, recall
from marketframe.llm.stable_hashing import HashFamily, probe_order
from tests.builders import collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(points: np.ndarray, query_ids, count: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        top_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :count
        ]
        rows += [(query_id, rank, n) for rank, n in enumerate(top_ids, 1)]
    return rows


def test_probe_order_lists_all_perturbations_nearest_boundary_first():
    probes = probe_order(3, 100).tolist()
    assert sorted(probes) == sorted(map(list, product((-1, 0, 1), repeat=3)))
    assert (
        probes[:4] == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 0]]
        and probes[-1] == [-1] * 3
    )
    assert probe_order(3, 9).tolist() == probes[:9]


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(4000, 16))
    perturbed = queries + rng.normal(0, 0.2, queries.shape)
    perturbed /= np.linalg.norm(perturbed, axis=1, keepdims=True)
    family = HashFamily(16, 1.0, hashes=8, width=1.0, probes=64)
    hit_rates = (
        family.probe_keys(queries, 0) == family.keys(perturbed, 0)[:, None]
    ).mean(axis=0)
    assert (
        hit_rates[0]
        > hit_rates[1:4].mean()
        > hit_rates[4:16].mean()
        > hit_rates[16:].mean()
    )
    assert hit_rates.sum() > 3 * hit_rates[0]


@pytest.mark.parametrize("shape", ["uniform", "clustered with uneven norms"])
def test_meets_recall_target_for_queries_outside_tuning_sample(
    frame, monkeypatch, shape
):
    monkeypatch.setattr(neighbours, "ROW_VALUES_PER_TASK", 24 * 500)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24))
    if shape != "uniform":
        points = (points / 4 + points[rng.integers(0, 40, 3000)]) * rng.lognormal(
            0, 0.3, (3000, 1)
        )
    vectors = frame(VECTOR_SCHEMA, list(enumerate(points.tolist())))
    tuning = TuningConfig(tables=6, sample_queries=60)
    result = nearest_neighbours(vectors, vectors.filter("vec_id % 10 = 0"), 10, tuning)
    exact = brute_force_neighbours(points, range(0, 3000, 10), 10)
    assert (
        0.9
        <= recall(result, frame("query_id bigint, rank int, vec_id bigint", exact))
        < 1
    )
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    scores = [points[query_id] @ points[vec_id] for query_id, _, vec_id, _ in rows]
    assert [row[3] for row in rows] == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    "tuning", [None, TuningConfig(tables=2)], ids=["exact", "hashed"]
)
def test_splits_duplicate_vectors_across_tasks_and_breaks_ties_by_id(
    frame, monkeypatch, tuning
):
    monkeypatch.setattr(neighbours, "ROW_VALUES_PER_TASK", 4 * 40)
    monkeypatch.setattr(neighbours, "QUERY_VALUES_PER_TASK", 4 * 8)
    points = np.random.default_rng(2).normal(size=(300, 4))
    points[::3] = [3.1, -2.7, 3.3, 2.9]
    vectors = frame(VECTOR_SCHEMA, list(enumerate(points.tolist())))
    result = nearest_neighbours(vectors, vectors.filter("vec_id % 15 = 0"), 5, tuning)
    expected = brute_force_neighbours(points, range(0, 300, 15), 5)
    assert collect_sorted_rows(result, "query_id", "rank", "vec_id") == expected


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, corpus_dir
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-4.0, 0.0]),
        (1, [-4.0, 0.0]),
        (2, [3.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    result = jobs.embedding_neighbours(spark, corpus_dir(embeddings=rows))
    assert collect_sorted_rows(result) == [(0, 1, 2, 3.0), (0, 2, 1, -4.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(frame, rows):
    assert nearest_neighbours(
        frame(VECTOR_SCHEMA, rows), frame(VECTOR_SCHEMA, rows), 3
    ).isEmpty()
