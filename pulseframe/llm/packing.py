"""Pack tokenized documents into training sequences of several lengths (Yao et al., 2025).

Each document is split into full context windows plus a remainder, and each part is assigned to the smallest context
size that fits it, its *tier*. Tiers are packed longest first. Gaps are filled with whole parts from shorter tiers, and
any space left with a prefix of one more part, so sequences need no padding. Finally, sequences with the same tier and
similar attention cost are grouped into training steps to balance the load across devices.

Parts are hash-partitioned into pools of bounded size, which are packed independently.
"""

import json
import math
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from pulseframe.llm.arrays import TextBytes
from pulseframe.llm.batches import Columns, map_batches, map_groups, slice_by_bytes
from pulseframe.llm.documents import sanitize_text
from pulseframe.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    broadcast_file,
    is_unicode_stable,
    token_bytes,
)
from pulseframe.operators.reshape import ensure_min_partitions

TIERS = (256, 512, 1024, 2048)
DEVICES = 8
POOL_BYTES = 8 << 20

_ID_BYTES = 4
_PART_SCHEMA = "doc_id bigint, lot bigint, start bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "tier int, step_id bigint, device int, ids binary"
)
# Per-document overhead used to size pools, and the size of each pool's range of sequence and step ids.
_BYTES_PER_DOCUMENT = 64
_IDS_PER_POOL = 2**32
# Longer texts could contain a run of one character class that overflows the stack of tiktoken's regex engine.
_FAST_ENCODING_MAX_CHARS = 500_000


class Piece(NamedTuple):
    """A span of ``length`` tokens at token offset ``start`` in the part with index ``part`` in its pool."""

    part: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    devices: int = DEVICES,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, append ``end_id``, and assign every token to exactly one piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as little-endian 32-bit
    ``ids``. It is placed at ``offset`` in a sequence of ``tier`` tokens, which ``device`` reads in step ``step_id``.
    Only the last sequence of a pool may be shorter than its tier. Sequence and step ids are unique but not consecutive.

    Null or empty text produces only ``end_id``. Every row is packed, including those with a null or duplicate
    ``doc_id``. Other columns are ignored. With unique ids, the result is independent of partitioning and row order.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    total_bytes = texts.agg(
        F.sum(F.octet_length("text").cast("bigint") + _BYTES_PER_DOCUMENT)
    ).first()[0]
    tokenize = partial(
        _tokenize, broadcast_file(docs.sparkSession, tokenizer_file), end_id, max(tiers)
    )
    parts = map_batches(ensure_min_partitions(texts), tokenize, _PART_SCHEMA)
    pool_id = F.pmod(
        F.xxhash64("doc_id", "lot", "start"), math.ceil((total_bytes or 1) / pool_bytes)
    )
    pack = partial(_pack_pool, sorted(tiers), devices)
    return map_groups(parts.withColumn("pool", pool_id), "pool", pack, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and the ``offsets`` where attention resets."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col("ids").cast("string").alias("ids")))
    )
    return pieces.groupBy("sequence_id", "tier", "step_id", "device").agg(
        sorted_pieces["offset"].alias("offsets"),
        F.array_join(sorted_pieces["ids"], "").cast("binary").alias("ids"),
    )


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack parts into sequences, keyed by tier. ``tiers`` must be ascending, and no part may exceed the largest."""
    pending = _PendingPieces()
    for part, length in enumerate(lengths):
        pending.add(Piece(part, 0, length))

    sequences = defaultdict(list)
    while pending.lengths:
        tier = next(tier for tier in tiers if tier >= pending.lengths[-1])
        pieces, remaining = [], tier
        while remaining and pending.lengths:
            pieces.append(pending.take(remaining))
            remaining -= pieces[-1].length
        sequences[tier].append(pieces)
    return sequences


class _PendingPieces:
    """Pieces not yet packed, indexed by length. ``lengths`` holds the distinct lengths in ascending order."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._of_length: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if not self._of_length[piece.length]:
            insort(self.lengths, piece.length)
        self._of_length[piece.length].append(piece)

    def take(self, max_length: int) -> Piece:
        """Pop the longest piece within ``max_length``. If none fits, split the shortest and requeue its remainder."""
        index = max(bisect_right(self.lengths, max_length) - 1, 0)
        piece = self._of_length[self.lengths[index]].pop()
        if not self._of_length[piece.length]:
            del self.lengths[index]
        if piece.length <= max_length:
            return piece
        self.add(Piece(piece.part, piece.start + max_length, piece.length - max_length))
        return piece._replace(length=max_length)


def balance_steps(
    sequences: dict[int, list[list[Piece]]], context: int, devices: int
) -> Iterator[tuple[int, int, int, list[Piece]]]:
    """Yield ``(tier, step, device, pieces)`` per sequence. Each device reads ``context`` tokens of one tier per step.

    The attention cost of a sequence is the sum of its squared piece lengths. Sequences of similar cost share a step and
    are assigned to devices round-robin, reversing direction each round.
    """
    first_step = 0
    for tier, tier_sequences in sequences.items():
        sequences_per_step = devices * (context // tier)
        for rank, pieces in enumerate(
            sorted(
                tier_sequences,
                key=lambda pieces: -sum(piece.length**2 for piece in pieces),
            )
        ):
            round_index, device = divmod(rank % sequences_per_step, devices)
            yield tier, first_step + rank // sequences_per_step, (
                devices - 1 - device if round_index % 2 else device
            ), pieces
        first_step += math.ceil(len(tier_sequences) / sequences_per_step)


def _pack_pool(
    tiers: Sequence[int], devices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    # Sort so that packing is deterministic across task retries, regardless of shuffle order.
    parts = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    tokens = TextBytes.of(parts["ids"])
    schedule = balance_steps(
        pack_tiers((tokens.sizes // _ID_BYTES).tolist(), tiers), tiers[-1], devices
    )
    part, start, length, sequence, offset, tier, step, device = np.array(
        [
            (*piece, sequence, offset, *assignment)
            for sequence, (*assignment, pieces) in enumerate(schedule)
            for piece, offset in zip(
                pieces, accumulate((piece.length for piece in pieces), initial=0)
            )
        ]
    ).T
    doc_id, part_start, doc_tokens = (
        parts.select(["doc_id", "start", "doc_tokens"]).take(part).columns
    )
    start_byte = tokens.offsets[part] + _ID_BYTES * start
    base_id = parts["pool"][0].as_py() * _IDS_PER_POOL
    ids = tokens.cut(start_byte, start_byte + _ID_BYTES * length)
    start += part_start.to_numpy()
    yield doc_id, start, length, doc_tokens, base_id + sequence, offset, tier, base_id + step, device, ids


def _tokenize(
    definition: Broadcast, end_id: int, context: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Tokenize each document and split it into parts of at most ``context`` tokens.

    Duplicate rows within a partition get distinct salts in the ``lot`` column, regardless of row order.
    """
    fast_encoding = _load_tiktoken_encoding(definition.value)
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def encode(text: str) -> bytes:
        if (
            fast_encoding
            and len(text) <= _FAST_ENCODING_MAX_CHARS
            and is_unicode_stable(text)
        ):
            return (
                fast_encoding.encode_to_numpy(text, allowed_special="all")
                .astype("<u4")
                .tobytes()
            )
        return np.array(
            _load_tokenizer(definition.value)
            .encode(text, add_special_tokens=False)
            .ids,
            "<u4",
        ).tobytes()

    occurrences = Counter()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            parts = []
            for doc_id, text in zip(*batch[row_slice].to_pydict().values()):
                ids = encode(text) + end_bytes
                occurrences[doc_id, digest := xxh64_intdigest(ids) >> 2] += 1
                for start in range(0, token_count := len(ids) // _ID_BYTES, context):
                    part = ids[_ID_BYTES * start : _ID_BYTES * (start + context)]
                    parts.append(
                        (
                            doc_id,
                            digest + occurrences[doc_id, digest],
                            start,
                            token_count,
                            part,
                        )
                    )
            yield list(zip(*parts))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _load_tiktoken_encoding(definition: bytes) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer to tiktoken, which is several times faster, or return ``None``."""
    match json.loads(definition):
        case {
            "normalizer": None,
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            },
            "model": {
                "type": "BPE",
                "dropout": None,
                "end_of_word_suffix": None,
                "vocab": vocab,
                "merges": merges,
            },
            "added_tokens": added_tokens,
        } if [vocab.get("".join(merge)) for merge in merges] == list(
            range(256, 256 + len(merges))
        ):
            special_tokens = {token["content"]: token["id"] for token in added_tokens}
            ranks = {
                token_bytes(token): token_id
                for token, token_id in vocab.items()
                if token not in special_tokens
            }
            return tiktoken.Encoding(
                "bpe",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
    return None
