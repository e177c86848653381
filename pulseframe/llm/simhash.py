"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and bit-sliced Hamming distance.

Two fingerprints within Hamming distance ``radius`` match on at least one of any ``radius + 1`` disjoint sets of bits
(Manku et al., 2007). Distinct fingerprints are bucketed by each set, and oversized buckets are split recursively on
their remaining bits. This misses no matching pairs and keeps bucket sizes bounded as the data grows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulseframe.llm.arrays import change_mask, concat_ranges
from pulseframe.llm.batches import (
    Columns,
    map_batches,
    temp_column_name,
    with_derived_columns,
)
from pulseframe.llm.components import (
    EDGE_SCHEMA,
    min_label_per_component,
    contract_to_stars,
)
from pulseframe.llm.documents import document_key, document_order
from pulseframe.operators.joins import left_join_lookup
from pulseframe.operators.reshape import ensure_min_partitions, union_all
from pulseframe.session import materialize, write_scratch_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BUCKET_ROWS = 8192

BITS = LANES = 64
_VOTES_PER_CHUNK = 2**16 - 1
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = np.uint64(2**LANES - 1)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    Lowercasing and splitting use ASCII rules. A text shorter than one shingle is treated as a single shingle, and a
    text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_CHUNK):
        votes += _unpack_bits(hashes[start : start + _VOTES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little"), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the document ``key``, the 64-bit ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest id in the connected
    component, or null if all its ids are null. ``kept`` flags the document with that id, breaking ties by lowest key.
    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows each get the same result,
    and other columns are ignored.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1}")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[fingerprint(text or b"", shingle_words) for text in texts.to_pylist()]]

    label = F.struct(
        document_order().alias("rank"),
        document_key().alias("key"),
        F.col("doc_id").cast("bigint"),
    )
    texts = ensure_min_partitions(
        docs.select(
            label.cast("struct<rank: bigint, key: bigint, doc_id: bigint>").alias(
                "label"
            ),
            "text",
        )
    )
    hashed = with_derived_columns(
        texts,
        F.col("text").cast("string").cast("binary"),
        compute_fingerprints,
        "node bigint",
    )
    doc_fingerprints = write_scratch_table(hashed.drop("text"))

    # Exact duplicates share a fingerprint, so collapse them into a single graph node.
    nodes = write_scratch_table(
        doc_fingerprints.groupBy("node").agg(F.min("label").alias("label"))
    )
    component_labels = min_label_per_component(
        nodes, build_fingerprint_edges(nodes.select("node"), radius, max_bucket_rows)
    )
    representatives = nodes.join(component_labels, "node", "left").select(
        "node", F.coalesce("smallest", "label").alias("first")
    )
    return left_join_lookup(
        doc_fingerprints, representatives, ["node"], nodes.count()
    ).select(
        "label.doc_id",
        "label.key",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.key") == F.col("label.key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    rank_col = temp_column_name("rank")
    key_col = temp_column_name("key")
    representatives = (
        find_near_duplicate_groups(docs, shingle_words, radius)
        .where("kept")
        .select(document_order(), "key")
    )
    unique_docs = docs.withColumns(
        {rank_col: document_order(), key_col: document_key()}
    ).dropDuplicates([rank_col, key_col])
    return unique_docs.join(
        representatives.toDF(rank_col, key_col).distinct().hint("merge"),
        [rank_col, key_col],
    ).drop(rank_col, key_col)


def build_fingerprint_edges(
    nodes: DataFrame, radius: int = RADIUS, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Build edges that give the same connected components as linking all fingerprint pairs within ``radius``.

    ``nodes`` must be materialized, with distinct fingerprints in its ``node`` column.
    """
    pending_rows, masks, bucketed_dfs = (
        nodes.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.create_map(
            *(
                F.lit(entry)
                for mask in masks
                for entry in (np.int64(mask), _refine_mask(mask, radius))
            )
        )
        rows = pending_rows.select(
            "node", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        rows = rows.withColumn("bucket", F.col("node").bitwiseAND(F.col("mask")))
        # A bucket with no more unmasked bits than the radius holds at most 2^radius fingerprints and can't be split.
        bucket_counts = (
            rows.where(F.bit_count("mask") < BITS - radius)
            .groupBy("mask", "bucket")
            .count()
        )
        oversized_buckets = materialize(
            bucket_counts.where(F.col("count") > max_bucket_rows)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            flagged_rows = write_scratch_table(
                left_join_lookup(rows, oversized_buckets, ["mask", "bucket"])
            )
            rows = flagged_rows.where("count IS NULL").drop("count")
            pending_rows = flagged_rows.where("count IS NOT NULL")
        bucketed_dfs.append(rows)
    buckets = (
        union_all(bucketed_dfs)
        .repartition("bucket", "mask")
        .sortWithinPartitions("bucket", "mask")
    )
    return map_batches(buckets, partial(_build_bucket_edges, radius), EDGE_SCHEMA)


def _refine_mask(mask: int, radius: int) -> np.ndarray:
    """Split the unmasked bits into ``radius + 1`` disjoint bands and return ``mask`` combined with each."""
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    band_masks = np.array(
        [sum(free_bits[band :: radius + 1]) for band in range(radius + 1)], np.uint64
    )
    return band_masks.view(np.int64) | mask


def _build_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def build_edges(mask: np.ndarray, node: np.ndarray) -> Columns:
        starts = np.flatnonzero(change_mask(mask, node & mask))
        sizes = np.diff(starts, append=len(node))
        left, right = find_hamming_pairs(node, np.repeat(starts + sizes, sizes), radius)
        return contract_to_stars(node[left], node[right])

    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        mask, node = buffer = np.hstack(
            [buffer, [batch["mask"].to_numpy(), batch["node"].to_numpy()]]
        )
        last_bucket_start = np.flatnonzero(change_mask(mask, node & mask))[-1]
        yield build_edges(*buffer[:, :last_bucket_start])
        buffer = buffer[:, last_bucket_start:]
    yield build_edges(*buffer)


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all index pairs ``i < j < ends[i]`` whose fingerprints are within Hamming distance ``radius``.

    Blocks of 64 fingerprints are transposed to one word per bit plane, so each bitwise operation updates 64 distances.
    The counters are also bit-sliced, and are initialized to overflow when a distance exceeds the radius.
    """
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    ).reshape(-1, LANES, BITS)
    planes = np.packbits(
        blocks.transpose(2, 0, 1).copy(), axis=2, bitorder="little"
    ).view("<u8")[..., 0]

    probe = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    block_counts = (ends[probe] - 1) // LANES - (probe + 1) // LANES + 1
    probe, block = np.repeat(probe, block_counts), concat_ranges(
        (probe + 1) // LANES, block_counts
    )
    rejected_lanes = _lane_prefix_mask(probe + 1 - block * LANES) | ~_lane_prefix_mask(
        ends[probe] - block * LANES
    )

    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probe), _ALL_LANES * (initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        values = fingerprints[probe]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][block] ^ (-(values >> bit & 1)).view(np.uint64)
                for bit in (plane, plane + 1)
            )
            # A carry-save adder adds two planes to the lowest counter bit and propagates one carry to the higher bits.
            partial_sum = diff_a ^ diff_b
            carry, counters[0] = (
                diff_a & diff_b | partial_sum & counters[0],
                partial_sum ^ counters[0],
            )
            for bit in range(1, counter_bits):
                carry, counters[bit] = carry & counters[bit], carry ^ counters[bit]
            rejected_lanes |= carry
        has_candidates = rejected_lanes != _ALL_LANES
        probe, block, rejected_lanes, *counters = (
            column[has_candidates]
            for column in (probe, block, rejected_lanes, *counters)
        )

    pair, lane = np.nonzero(_unpack_bits(~rejected_lanes))
    return probe[pair], block[pair] * LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _lane_prefix_mask(counts: np.ndarray) -> np.ndarray:
    return ~(_ALL_LANES << np.clip(counts, 0, LANES).astype(np.uint64))
