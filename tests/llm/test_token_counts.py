"""Test unigram token counts against SentencePiece and Hugging Face Tokenizers."""

import itertools
import random
import struct

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from pulseframe.llm import queries
from pulseframe.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_long_text,
    with_conflicting_columns,
)


def make_sentencepiece_model(scores):
    """Serialize a unigram model to protobuf with the unknown token, the scored pieces and an empty normalizer."""
    pieces = [b"\n\x05<unk>\x18\x02"]
    pieces += [
        b"\n%c%b\x15%b" % (len(p.encode()), p.encode(), struct.pack("<f", score))
        for p, score in scores.items()
    ]
    return b"".join(b"\n%c%b" % (len(piece), piece) for piece in pieces) + b"\x1a\x00"


def make_reference_model(scores, byte_fallback):
    min_score = min(scores.values())
    fallback_pieces = (
        [(f"<0x{byte:02X}>", min_score) for byte in range(256)] if byte_fallback else []
    )
    return Unigram(
        [("\ue000", min_score), *scores.items(), *fallback_pieces], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def library_count(piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    normal_piece_ids = range(3 + 256, processor.get_piece_size())
    model = make_reference_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in normal_piece_ids},
        True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(12))
def test_tied_scores_and_unknown_characters(seed, byte_fallback):
    rng = random.Random(seed)
    pieces = [
        "".join(rng.choices("ab▁é" if seed % 2 else "abé", k=rng.randint(2, 4)))
        for _ in range(14)
    ]
    scores = {
        piece: -float(rng.choice([len(piece), len(piece), 1, 3]))
        for piece in ["a", "b", "▁", "▁a", *pieces]
    }
    counter = UnigramCounter(scores, byte_fallback)
    model = make_reference_model(scores, byte_fallback)
    for text in (
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("ab▁é", repeat=size)
    ):
        assert counter.count(text) == len(model.tokenize(text)), text


def test_ties_are_broken_by_longest_final_piece():
    assert UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.0}, False).count("ab") == 1
    assert UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.5}, False).count("ab") == 2


def test_edge_case_long_and_duplicate_rows(spark, piece_model, library_count):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], make_long_text()]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, *[7] * (len(texts) - 1)])
    )
    rows = count_tokens(docs, piece_model).collect()
    assert len(rows) == len(texts)
    assert [(row.n_tokens, row.key) for row in rows] == [
        (library_count(row.text), "extra") for row in rows
    ]


def test_counts_match_sentencepiece_with_tied_scores(spark, tmp_path):
    rng = random.Random(0)
    model_path = tmp_path / "made_up.model"
    stems = ["".join(rng.choices("abcé", k=rng.randint(1, 3))) for _ in range(50)]
    pieces = [*"▁abc", *(rng.choice(["", "▁"]) + stem for stem in stems)]
    model_path.write_bytes(
        make_sentencepiece_model(
            {piece: -rng.choice([len(piece), len(piece), 2.5]) for piece in pieces}
        )
    )
    texts = ["".join(rng.choices("aabbccéx  ", k=60)) for _ in range(300)]
    rows = count_tokens(make_documents(spark, texts), str(model_path)).collect()
    processor = SentencePieceProcessor(model_file=str(model_path))
    assert [row.n_tokens for row in rows] == [
        len(processor.encode(row.text)) for row in rows
    ]


def test_empty_input(spark, piece_model):
    assert count_tokens(make_documents(spark, []), piece_model).count() == 0


def test_query_counts_tokens_for_every_document(spark, small_dir, library_count):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    counts = dict(queries.unigram_token_counts(spark, small_dir).collect())
    assert counts == {doc["doc_id"]: library_count(doc["text"]) for doc in docs}
