"""Tests for collision-counting nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import documents, with_conflicting_columns
from tillhouse.llm.neighbours import (
    CollisionIndex,
    collision_threshold,
    nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("norm_spread", [0, 1])
def test_recall_against_brute_force_across_shards_and_blocks(spark, norm_spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 32)) * rng.lognormal(0, norm_spread, (1500, 1))
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = nearest_neighbours(
        vectors_df, queries_df, 10, shard_rows=800, block_rows=40
    ).collect()
    dot_products = vectors @ vectors.T
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id])
        for row in actual
    )
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (q, n) for q in range(0, 1500, 20) for n in np.argsort(-dot_products[q])[:10]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.97 * len(
        expected
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row.query_id, -row.score))


def test_verifies_only_a_small_fraction_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(100, 64)), (40, 1)) + rng.normal(
        0, 0.5, (4000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), vectors, 128, seed=0)
    verify, candidate_counts = index._verify, []
    monkeypatch.setattr(
        index, "_verify", lambda *a: candidate_counts.append(len(a[1])) or verify(*a)
    )
    index.search(np.arange(10), vectors[:10], 20, collision_threshold(128, 0.98))
    assert 10 * 20 <= sum(candidate_counts) < 0.05 * 10 * 4000


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (8, [2.0, 1.0]),
        (8, [2.0, 1.0]),
        (8, [0.5, 0.0]),
    ]
    rows += [(7, [-1e30, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None])]
    rows += [
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (None, [5.0, 5.0]),
        (10, [1.0] * 5000),
    ]
    vectors_df = with_conflicting_columns(documents(spark, rows, SCHEMA))
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 6 OR vec_id = 10"), 20
    ).collect()
    assert sorted(actual) == [(0, 1, 8, 2.0), (0, 2, 9, 2.0), (0, 3, 7, -1e30)]


def test_returns_smallest_ids_among_many_identical_vectors(spark):
    vectors_df = documents(spark, [(n, [0.6, 0.8]) for n in range(600)], SCHEMA)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, shard_rows=255
    ).collect()
    assert [row.vec_id for row in sorted(actual)] == [0, 2, 3]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    single_df = documents(spark, [(0, [1.0])], SCHEMA)
    empty_df = documents(spark, [], SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df, 5).collect() == []
