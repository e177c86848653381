"""Test suffix sorting against ``sorted`` and substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseframe.llm import queries, suffix_dedup
from pulseframe.llm.anchors import find_pieces
from pulseframe.llm.arrays import TextBytes, find_true_runs
from pulseframe.llm.suffix_dedup import drop_repeated_passages, remove_repeats
from pulseframe.llm.suffix_sorting import common_prefix_lengths, sort_suffixes
from tests.llm.brute_force import repeated_byte_mask
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_long_text,
    make_prose,
    with_conflicting_columns,
)


def expected_dedup_result(text, mask):
    return (
        list(zip(*find_true_runs(mask))),
        np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes(),
    )


def assert_matches_brute_force(docs, texts, length, **options):
    rows = (
        remove_repeats(docs, length, **options)
        .orderBy("doc_id")
        .select("removed", "kept")
        .collect()
    )
    for row, text, mask in zip(
        rows, texts, repeated_byte_mask(texts, length), strict=True
    ):
        assert (list(map(tuple, row.removed)), row.kept) == expected_dedup_result(
            text, mask
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()), max_size=60),
    st.integers(2, 9),
)
def test_sorts_selected_suffixes_and_computes_common_prefix_lengths(
    flagged_bytes, depth
):
    content = bytes([1, *(byte for byte, _ in flagged_bytes)]) + b"\2" * depth
    selected = np.array([True, *(is_selected for _, is_selected in flagged_bytes)])
    data = np.frombuffer(content, np.uint8)
    suffix_array = sort_suffixes(data, *find_true_runs(selected), depth)
    prefixes = [content[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(
        selected
    ).tolist() and prefixes == sorted(prefixes)
    expected_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert common_prefix_lengths(data, suffix_array, depth).tolist() == expected_lengths


@pytest.mark.parametrize("level", [0, 1, 9])
@pytest.mark.parametrize("length", [2, 7, 100])
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(length, level):
    passage = make_prose(random.Random(0), 4000).encode()
    texts = [b"", passage, b"x", b"ab" * 9000, passage[5:] + passage, b"a" * length]
    pieces = find_pieces(TextBytes.of(pa.array(texts)), length, level)
    anchors = {}
    starts = defaultdict(list)
    for text_index, offset, num_windows, anchor, may_have_duplicates in zip(*pieces):
        windows = [
            texts[text_index][start : start + length]
            for start in range(offset, offset + num_windows)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_have_duplicates or len(set(windows)) == len(windows)
        starts[text_index] += range(offset, offset + num_windows)
    assert all(
        starts[i] == list(range(len(text) - length + 1)) for i, text in enumerate(texts)
    )


@pytest.mark.parametrize(
    ("length", "crowded_pieces"), [(100, 100_000), (100, 3), (12, 100_000), (12, 2)]
)
def test_injected_duplicates_and_edge_case_texts_match_brute_force(
    spark, length, crowded_pieces
):
    rng = random.Random(length)
    passages = [
        make_prose(rng, num_words, lang)
        for num_words in (5, 18, 60)
        for lang in ("en", "ru")
    ]
    texts = [
        " ".join(
            rng.choice([make_prose(rng, 15), rng.choice(passages)]) for _ in range(5)
        )
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0], "on " * 400]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [2**40 * (i - 9) for i in range(len(texts))])
    )
    assert_matches_brute_force(
        docs.repartition(5), texts, length, crowded_pieces=crowded_pieces
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    unique = make_prose(random.Random(1), 40)[:150]
    texts = [
        unique,
        "#" + unique[:99] + "#",
        "%" + unique[:100] + "%",
        unique[:60],
        unique[60:],
        "z" * 101,
    ]
    rows = remove_repeats(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == [*texts[:2], "%%", *texts[3:5], "z"]


def test_long_texts_spanning_multiple_blocks(spark):
    text = make_long_text(120_000)
    excerpts = "#".join(text[start : start + 110] for start in range(0, len(text), 120))
    texts = [text + "q" * 50_000, "Before. " + text[1000:] + " After.", excerpts]
    assert_matches_brute_force(make_documents(spark, texts), texts, 100)


def test_anchor_spanning_multiple_blocks_keeps_only_first_occurrence(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 10)
    ranks = [5, 3, 8, 1, 9, 2, 7]
    piece = {"anchor": 0, "key": 0, "start": 0, "end": 6, "text": b"abcdef", "salts": 2}
    batches = (pa.RecordBatch.from_pylist([{**piece, "rank": rank}]) for rank in ranks)
    results = (
        zip(rank.to_pylist(), text.to_pylist())
        for _, rank, *_, text in suffix_dedup._deduplicate_shard(5, batches)
    )
    assert sorted(chain(*results)) == [
        (1, b"abcdef"),
        *((rank, None) for rank in (2, 3, 5, 7, 8, 9)),
    ]


def test_null_and_duplicate_ids(spark):
    passage = make_prose(random.Random(2), 40)
    texts = [passage + "!", passage, passage, "1" + passage[::-1], "2" + passage[::-1]]
    ids = [None, 4, 4, 5, 5]
    rows = (
        remove_repeats(make_documents(spark, texts, ids))
        .orderBy("doc_id", "kept_text")
        .collect()
    )
    assert [row.kept_text for row in rows[:3]] == ["!", passage, passage]
    assert sorted(len(row.kept_text) for row in rows[3:]) == [1, 1 + len(passage)]


def test_dropping_passages_preserves_utf8_boundaries_and_other_columns(spark):
    passage = make_prose(random.Random(3), 40)
    texts = [f"ā{passage}ā", f"aŁ{passage}Ăb", passage, None]
    rows = (
        drop_repeated_passages(with_conflicting_columns(make_documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert rows == [
        (0, texts[0], *["extra"] * len(CONFLICTING_COLUMNS)),
        (1, "ab", *["extra"] * len(CONFLICTING_COLUMNS)),
    ]


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_query_returns_stats_and_hash_for_every_document(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = sorted(queries.repeated_passages(spark, small_dir).collect())
    for row, text, mask in zip(
        rows, texts, repeated_byte_mask(texts, 100), strict=True
    ):
        removed_spans, retained_bytes = expected_dedup_result(text, mask)
        assert row[1:] == (
            len(mask),
            mask.sum(),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
