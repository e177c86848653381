"""Test that sequence packing exactly round-trips the token ids from the tokenizers library."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pulseframe.llm import queries
from pulseframe.llm.packing import (
    TIERS,
    Piece,
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from pulseframe.llm.vocabularies import is_unicode_stable
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_long_text,
    make_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def assert_contiguous(pieces, group_col, offset_col):
    ordered = pieces.sort_values([group_col, offset_col])
    assert (ordered.groupby(group_col).length.cumsum() - ordered.length).equals(
        ordered[offset_col]
    )


def test_fills_long_sequences_from_shorter_tiers_before_packing_remainder():
    sequences = pack_tiers([13, 3, 10, 7, 5, 3, 4], [4, 8, 16])
    assert sequences == {
        16: [[(0, 0, 13), (5, 0, 3)], [(2, 0, 10), (4, 0, 5), (1, 0, 1)]],
        8: [[(3, 0, 7), (1, 1, 1)]],
        4: [[(6, 0, 4)], [(1, 2, 1)]],
    }


def test_steps_group_by_tier_and_cost_with_equal_tokens_per_device():
    def make_sequence(*lengths):
        return [Piece(0, 0, length) for length in lengths]

    long = [
        make_sequence(4, 4),
        make_sequence(8),
        make_sequence(2, 2, 2, 2),
        make_sequence(7, 1),
    ]
    short = [
        make_sequence(1, 1, 1, 1),
        make_sequence(4),
        make_sequence(2, 2),
        make_sequence(3, 1),
    ]
    slots = [
        (*slot, pieces[0].length)
        for *slot, pieces in balance_steps({8: long, 4: short}, 8, 2)
    ]
    assert slots[:4] == [(8, 0, 0, 8), (8, 0, 1, 7), (8, 1, 0, 4), (8, 1, 1, 2)]
    assert slots[4:] == [(4, 2, 0, 4), (4, 2, 1, 3), (4, 2, 1, 2), (4, 2, 0, 1)]


def test_packs_each_token_once_and_pads_only_last_sequence_per_pool(
    spark, byte_bpe, ids_of
):
    rng = random.Random(0)
    stable_chars = [c for c in map(chr, range(0x3400)) if is_unicode_stable(c)]
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(),
        " " * 400_000,
        "".join(f"a{c}.{c}1{c} {c}" for c in stable_chars),
    ]
    texts += [make_prose(rng, int(rng.lognormvariate(3.5, 1))) for _ in range(1500)]
    docs = with_conflicting_columns(make_documents(spark, texts))
    pieces = (
        pack_documents(docs, byte_bpe, 1, pool_bytes=800_000)
        .orderBy("doc_id", "start")
        .toPandas()
    )

    assert pieces.groupby("doc_id").ids.agg(b"".join).tolist() == [
        ids_of(text).tobytes() for text in texts
    ]
    assert pieces.groupby("doc_id").length.transform("sum").equals(pieces.doc_tokens)
    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")
    sequences = pieces.groupby(["sequence_id", "tier"], as_index=False).length.sum()
    assert (
        set(sequences.tier) == set(TIERS) and (sequences.length <= sequences.tier).all()
    )
    assert (
        (sequences.length < sequences.tier).sum()
        <= 3
        == (sequences.sequence_id // 2**32).nunique()
    )

    rerun = (
        pack_documents(docs.repartition(3), byte_bpe, 1, pool_bytes=800_000)
        .orderBy("doc_id", "start")
        .toPandas()
    )
    assert rerun.equals(pieces)


def test_packs_and_assembles_rows_with_null_or_duplicate_ids(spark, byte_bpe, ids_of):
    texts = ["Same text", "Same text", "Another", None]
    (sequence,) = assemble_sequences(
        pack_documents(make_documents(spark, texts, [1, 1, None, None]), byte_bpe, 1)
    ).collect()
    pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    assert Counter(map(tuple, pieces)) == Counter(tuple(ids_of(text)) for text in texts)


def test_handles_empty_table(spark, byte_bpe):
    assert pack_documents(make_documents(spark, []), byte_bpe, 1).collect() == []


def test_query_checksums_every_piece(spark, small_dir, ids_of):
    ids = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    rows = queries.packed_sequences(spark, small_dir).collect()
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
