"""Test vantage-point tree search against brute-force inner product search."""

import math

import numpy as np
import pytest

from pulseframe.llm import vantage_tree
from pulseframe.llm.neighbours import (
    RELAXATION,
    measure_recall,
    find_nearest_neighbours,
)
from pulseframe.llm.vantage_tree import VantageTree
from tests.llm.brute_force import top_k_inner_products
from tests.llm.made_up import embeddings, with_conflicting_columns


def make_random_vectors(count, dim, spread=0.3):
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(count, dim))
    scales = rng.lognormal(0, spread, (count, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    return (vectors * scales).astype(np.float32)


def compute_recall(vectors, relaxation):
    queries = np.arange(0, len(vectors), 20)
    tree = VantageTree(np.arange(len(vectors)), vectors.astype(float), leaf_rows=16)
    hits = set(zip(*tree.search(queries, tree.vectors[queries], 10, relaxation)[:2]))
    return np.mean(
        [
            (query, row) in hits
            for query in queries
            for row, _ in top_k_inner_products(vectors, query, 10)
        ]
    )


@pytest.mark.parametrize("spread", [0, 0.5])
@pytest.mark.parametrize("width", [3, 8, 64])
def test_search_is_exact_without_relaxation_and_has_high_recall_by_default(
    width, spread
):
    vectors = make_random_vectors(3000, width, spread)
    assert compute_recall(vectors, 1) == 1
    assert compute_recall(vectors, RELAXATION) >= 0.9


def test_larger_relaxation_factor_searches_fewer_leaves(monkeypatch):
    vectors = make_random_vectors(4000, 6, 0).astype(float)
    calls = []
    original_fn = vantage_tree.paired_products
    monkeypatch.setattr(
        vantage_tree,
        "paired_products",
        lambda *args: calls.append(factor) or original_fn(*args),
    )
    for factor in (1, 3):
        VantageTree(np.arange(4000), vectors, leaf_rows=16).search(
            np.arange(1), vectors[:1], 5, factor
        )
    assert calls.count(3) < calls.count(1) < 4000 / 16 / 2


@pytest.mark.parametrize("shard_values", [80, 1 << 20])
def test_breaks_ties_by_smallest_id_across_shards_and_blocks(spark, shard_values):
    vectors = make_random_vectors(60, 5)[
        np.random.default_rng(0).integers(60, size=200)
    ]
    df = with_conflicting_columns(embeddings(spark, vectors.tolist()))
    rows = find_nearest_neighbours(
        df, df.where("vec_id % 5 = 0"), 7, 1, shard_values
    ).collect()
    expected = (
        (query, top_k_inner_products(vectors, query, 7)) for query in range(0, 200, 5)
    )
    assert sorted(rows) == [
        (query, rank, *hit)
        for query, top_k in expected
        for rank, hit in enumerate(top_k, 1)
    ]


def test_measured_recall_drops_only_with_aggressive_pruning(spark):
    df = embeddings(spark, make_random_vectors(3000, 16, 0).tolist())
    default, aggressive = (
        measure_recall(df, df.where("vec_id % 50 = 0"), 10, factor)
        for factor in (RELAXATION, 100)
    )
    assert aggressive < 0.9 <= default


def test_ignores_invalid_vectors_and_null_ids_and_deduplicates_ids(spark):
    vectors = [
        [1, 2],
        [1, 2],
        [-3],
        [9, 9],
        None,
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [2, 0],
        [5, 5],
    ]
    df = embeddings(spark, vectors, [0, 0, 1, None, 2, 3, 4, 5, 6, 7, 7])
    rows = find_nearest_neighbours(df, df.where("vec_id IN (0, 2, 3, 5)"), 20).collect()
    assert sorted(rows) == [(0, 1, 7, 2.0), (0, 2, 1, -3.0)]


@pytest.mark.parametrize("vectors", [[], [[1.0]]])
def test_returns_no_neighbours_without_candidates(spark, vectors):
    assert (
        find_nearest_neighbours(
            embeddings(spark, vectors), embeddings(spark, vectors), 3
        ).collect()
        == []
    )
