"""Test SimHash fingerprints, edges and duplicate groups against a brute-force all-pairs reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseframe.llm import queries
from pulseframe.llm.components import connected_components
from pulseframe.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_long_text,
    make_prose,
    with_conflicting_columns,
)


def make_clustered_fingerprints(count, seed=0):
    """Generate distinct signed 64-bit fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


def hamming_distance(left, right):
    return ((int(left) ^ int(right)) % 2**64).bit_count()


def brute_force_groups(texts_by_id):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in texts_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return fingerprints, brute_force.smallest_reachable(fingerprints, edges)


def test_fingerprints_match_reference_for_edge_case_and_long_texts():
    for text in [
        *EDGE_CASE_TEXTS,
        "four words tie votes",
        "É É É",
        make_long_text(70_000),
    ]:
        assert fingerprint((text or "").encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = np.append(make_clustered_fingerprints(299), 0)[::-1].copy()
    bucket_sizes = [1, 63, 1, 130, 105]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    expected = [
        (i, j)
        for i in range(300)
        for j in range(i + 1, bucket_ends[i])
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert (
        sorted(zip(*find_hamming_pairs(fingerprints, bucket_ends, radius))) == expected
    )


@pytest.mark.parametrize(("radius", "bucket_rows"), [(2, 8192), (2, 12), (3, 30)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_rows
):
    fingerprints = make_clustered_fingerprints(400).tolist()
    edges = build_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": fingerprints})), radius, bucket_rows
    )
    pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    expected = {
        node: root
        for node, root in brute_force.smallest_reachable(fingerprints, pairs).items()
        if node != root
    }
    assert dict(connected_components(edges).collect()) == expected


def test_groups_duplicates_near_duplicates_and_blank_texts(spark):
    rng = random.Random(0)
    originals = [make_prose(rng, 900) for _ in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *(f"{text} {word}" for text in originals for word in "abc"),
        originals[0].upper(),
    ]
    ids = rng.sample(range(-50, 50), len(texts))
    rows = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts, ids))
    ).collect()
    _, expected = brute_force_groups(dict(zip(ids, texts)))
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert {row.doc_id for row in rows if row.kept} == set(expected.values())
    assert (
        expected[ids[0]] == expected[ids[2]]
        and len(set(expected.values())) < len(texts) - 15
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    texts = ["a b c", "a b c", "A B C", "d e f", "d e f", "D e f", "g", "h"]
    ids = [3, 3, None, None, None, None, 9, 9]
    rows = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, texts, ids))
    ).collect()
    assert sorted((row.text.lower(), row.doc_id) for row in rows) == [
        ("a b c", 3),
        ("d e f", None),
        ("g", 9),
        ("h", 9),
    ]
    assert rows[0][2:] == ("extra",) * len(CONFLICTING_COLUMNS)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_groups_every_document(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    fingerprints, groups = brute_force_groups(
        {doc["doc_id"]: doc["text"] for doc in docs}
    )
    rows = queries.simhash_duplicates(spark, small_dir).drop("kept").collect()
    assert sorted(rows) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
