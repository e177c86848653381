"""Test cover trees and embedding deduplication against the full cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pulseframe.llm import embedding_dedup
from pulseframe.llm.cover_tree import CoverTree, find_similar_node_pairs
from pulseframe.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tests.llm.brute_force import cosine_adjacency, smallest_reachable
from tests.llm.made_up import embeddings, with_conflicting_columns


def make_clustered_vectors(count, dim, seed=0):
    """Generate vectors of varying norm around a few centres, ranging from exact duplicates to weakly similar."""
    rng = np.random.default_rng(seed)
    noise = rng.choice([0, 1e-7, 0.02, 0.2, 0.35, 1], (count, 1)) * rng.normal(
        size=(count, dim)
    )
    vectors = rng.normal(size=(12, dim))[rng.integers(12, size=count)] + noise
    return (vectors * rng.choice([1, 1, 1e-3, 3], (count, 1))).astype(np.float32)


def get_node_members(tree, node):
    return tree.order[tree.first[node] : tree.first[node] + tree.size[node]]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(make_clustered_vectors(500, 6).astype(float))
    for node in np.flatnonzero(tree.radius > 1e-5):
        children, _ = tree.children(np.array([node]))
        scale = 2.0 ** math.floor(math.log2(tree.radius[node] - 1e-6))
        centres = tree.points[tree.center[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        radius = np.linalg.norm(
            tree.points[get_node_members(tree, node)] - tree.points[tree.center[node]],
            axis=1,
        ).max()
        assert (
            tree.center[children[0]] == tree.center[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert radius == pytest.approx(tree.radius[node])
        assert (
            tree.radius[children].max() <= scale + 1e-7
            and distances.min() >= scale - 1e-7
        )


@pytest.mark.parametrize(
    ("width", "min_cosine"), [(2, 0.9), (6, 0.9), (64, 0.9), (6, 0.9999), (6, -0.2)]
)
def test_traversal_reports_each_edge_once(width, min_cosine):
    vectors = make_clustered_vectors(400, width)
    left = CoverTree(vectors[:150].astype(float))
    right = CoverTree(vectors[150:].astype(float))
    edge_counts = np.zeros((150, 250), int)
    for pairs in find_similar_node_pairs(left, right, min_cosine):
        for left_node, right_node in zip(*pairs):
            edge_counts[
                np.ix_(
                    get_node_members(left, left_node),
                    get_node_members(right, right_node),
                )
            ] += 1
    assert np.array_equal(
        edge_counts, cosine_adjacency(vectors, min_cosine)[:150, 150:]
    )


def test_tight_cluster_yields_single_node_pair():
    tree = CoverTree(1 + np.random.default_rng(0).normal(0, 0.01, (1000, 16)))
    assert [
        len(left_nodes) for left_nodes, _ in find_similar_node_pairs(tree, tree, 0.9)
    ] == [1]


@pytest.mark.parametrize(
    ("width", "shard_rows", "tree_rows"), [(3, 25, 25), (24, 60, 16), (24, 4096, 4096)]
)
def test_edge_counts_and_components_are_exact_for_any_shard_size(
    spark, monkeypatch, width, shard_rows, tree_rows
):
    monkeypatch.setattr(embedding_dedup, "MAX_SHARD_VALUES", shard_rows * width)
    vectors = make_clustered_vectors(500, width, seed=width)
    adjacency = cosine_adjacency(vectors, 0.9)
    roots = smallest_reachable(range(500), np.argwhere(adjacency).tolist())
    rows = find_near_duplicate_vectors(
        embeddings(spark, vectors.tolist()), tree_rows=tree_rows
    ).collect()
    assert sorted(rows) == [
        (row, adjacency[row].sum() - 1, roots[row], roots[row] == row)
        for row in range(500)
    ]


def test_task_flushes_edge_counts_at_memory_limit(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TALLIES_IN_MEMORY", 12)
    rows = pa.record_batch(
        {
            "node": range(20),
            "copies": [2] * 20,
            "embedding": [[99.0, n] for n in range(20)],
        }
    )
    build_block, *probe_blocks = (
        embedding_dedup._Block.of(rows.slice(offset, 2), 2)
        for offset in range(0, 20, 2)
    )
    batches = list(
        embedding_dedup._count_edges(
            0.9, ((block, build_block) for block in probe_blocks)
        )
    )
    nodes, parents, counts = np.hstack(batches)
    assert len(batches) > 2 and set(parents) == {0}
    assert np.bincount(nodes, counts).tolist() == [36] * 2 + [4] * 18


def test_similar_pairs_use_smallest_id_of_each_distinct_vector(spark):
    vectors = make_clustered_vectors(200, 8)
    min_ids = np.sort(np.unique(vectors, axis=0, return_index=True)[1])
    expected = min_ids[
        np.argwhere(np.triu(cosine_adjacency(vectors[min_ids], 0.9), 1))
    ].tolist()
    pairs = find_similar_pairs(
        embeddings(spark, vectors.tolist()), tree_rows=20
    ).collect()
    assert sorted(map(sorted, pairs)) == expected


def test_handles_invalid_or_short_vectors_threshold_ties_and_null_or_duplicate_ids(
    spark,
):
    invalid = [
        None,
        [],
        [0, 0, 0],
        [0, 0, 0],
        [1, None, 0],
        [math.nan, 1, 0],
        [math.inf, 1, 0],
        [math.inf, 1, 0],
    ]
    # The first two vectors have a cosine similarity of exactly 0.9.
    valid = [[3, 1, 0], [3, 0, 1], [3, 0, 1], [-1e-40], [-3e38, 0, 0], [0, -1, 0]]
    df = embeddings(spark, invalid + valid, [*range(8), 20, 21, 21, None, 30, None])
    rows = (
        find_near_duplicate_vectors(with_conflicting_columns(df))
        .orderBy("vec_id", "n_links")
        .collect()
    )
    matched = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (30, 1, 30, True),
    ]
    assert rows == [
        (None, 0, None, True),
        (None, 1, 30, False),
        *((row, 0, row, True) for row in range(8)),
        *matched,
    ]


@pytest.mark.parametrize("vectors", [[], [None]])
def test_handles_table_without_valid_vectors(spark, vectors):
    assert find_near_duplicate_vectors(embeddings(spark, vectors)).collect() == [
        (0, 0, 0, True)
    ] * len(vectors)
