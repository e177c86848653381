"""Exact substring deduplication with suffix arrays (Lee et al., 2022), sharded so that no task holds the corpus.

Suffixes are partitioned by the anchor of their leading bytes, so those with equal prefixes share a suffix array:

1. Shuffle only the anchors of all pieces. A piece with a unique anchor cannot contain a duplicate and is skipped.
2. Extract the other pieces and suffix-sort them in their documents' partitions. This deduplicates locally, so even a
   passage that occurs in a third of all documents is shuffled only once per block.
3. Shuffle the pieces that still contain a first occurrence by anchor and suffix-sort them again.
4. Anchors with too many pieces for one task are salted in step 3. Re-split their remaining pieces, such as a licence
   line in many different contexts, with longer anchors and repeat step 3.

Hashes only determine partitioning. Duplicates are identified by comparing bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.anchors import MAX_WINDOW_BYTES, Pieces, find_pieces
from pulseframe.llm.arrays import TextBytes, change_mask, find_true_runs
from pulseframe.llm.batches import (
    Columns,
    map_batches,
    replace_columns,
    slice_by_bytes,
    temp_column_name,
)
from pulseframe.llm.documents import document_key, document_order
from pulseframe.llm.suffix_sorting import common_prefix_lengths, sort_suffixes
from pulseframe.operators.joins import left_join_lookup
from pulseframe.operators.reshape import ensure_min_partitions, union_all
from pulseframe.session import materialize, write_scratch_table

REPEAT_BYTES = 100
BLOCK_BYTES = 2 << 20

# Maximum pieces per anchor that one task sorts together, and the expected number sampled from an anchor of that size.
SKEW_THRESHOLD_PIECES = 100_000
_SAMPLES_AT_SKEW_THRESHOLD = 100

# Rows with a ``text`` are pieces. Rows with a null ``text`` are duplicate spans, to be joined back to their documents.
_PIECE_COLUMNS = ["anchor", "rank", "key", "start", "end", "text"]
_PIECE_SCHEMA = (
    "anchor bigint, rank bigint, key bigint, start int, end int, text binary"
)


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    crowded_pieces: int = SKEW_THRESHOLD_PIECES,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings are matched against the original input and
    never span documents. Adds three columns, replacing any with the same names:

    - ``removed``: the merged removed spans as ``start`` and ``end`` byte offsets;
    - ``kept``: the remaining bytes;
    - ``kept_text``: the remaining bytes as a string, excluding partially removed characters.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by a hash.
    Rows with the same id and text count as one document and all receive the same result.
    """
    with_spans, spans_col = _with_removed_runs(docs, length, crowded_pieces)
    removed = F.col(spans_col)
    return replace_columns(
        with_spans,
        removed=removed,
        kept=_remaining_bytes(removed),
        kept_text=_remaining_text(removed),
    ).drop(spans_col)


def drop_repeated_passages(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeats` and drop rows left empty. Other columns are preserved."""
    (with_spans, spans_col), remaining_col = _with_removed_runs(
        docs, length, SKEW_THRESHOLD_PIECES
    ), temp_column_name("text")
    remaining = with_spans.select(
        "*",
        F.explode(F.array_remove(F.array(_remaining_text(F.col(spans_col))), "")).alias(
            remaining_col
        ),
    )
    return remaining.withColumn("text", F.col(remaining_col)).drop(
        remaining_col, spans_col
    )


def _with_removed_runs(
    docs: DataFrame, length: int, crowded_pieces: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a column of merged spans to remove, and the name of that column."""
    if not 2 <= length <= MAX_WINDOW_BYTES or crowded_pieces < 2:
        raise ValueError(
            f"length must be from 2 to {MAX_WINDOW_BYTES}, and crowded_pieces at least 2"
        )
    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    # Both joins reuse one shuffle of the texts, provided they need the same columns and no anchor is skewed.
    keyed = docs.withColumn(key_col, document_key()).hint("merge")

    candidates = _find_candidate_pieces(docs, length).withColumnsRenamed(
        {"key": key_col, "starts": spans_col}
    )
    candidate_docs = keyed.join(candidates, key_col).select(
        document_order().alias("rank"),
        key_col,
        _text_as_binary().alias("text"),
        spans_col,
    )
    pieces = map_batches(
        candidate_docs.toDF("rank", "key", "text", "starts"),
        partial(_deduplicate_locally, length),
        _PIECE_SCHEMA,
    )
    duplicate_spans = _sort_by_anchor(
        pieces, _estimate_skew(docs, length, crowded_pieces), length, crowded_pieces
    )

    spans_per_doc = (
        duplicate_spans.repartition("key")
        .groupBy("key")
        .agg(F.collect_set(F.struct("rank", "start", "end")))
    )
    with_spans = keyed.join(
        spans_per_doc.toDF(key_col, spans_col), key_col, "left"
    ).drop(key_col)
    return with_spans.withColumn(spans_col, _merge_spans(F.col(spans_col))), spans_col


def _text_as_binary() -> Column:
    return F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))


def _find_candidate_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Return, per document ``key``, the ``starts`` of pieces whose anchor occurs more than once in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_blocks(batches):
            pieces = find_pieces(TextBytes.of(block["text"]), length)
            keys = block["key"].to_numpy()[pieces.text]
            _, first_indices, inverse_indices, counts = np.unique_all(pieces.anchor)
            # Keep each anchor on one piece per block. The rest are known candidates, so re-key them to avoid skew.
            anchors = keys + pieces.start
            anchors[first_indices] = pieces.anchor[first_indices]
            yield anchors, keys, pieces.start, pieces.holds_anchor_twice | (
                counts[inverse_indices] > 1
            )

    # Sort so that a retried task builds the same blocks and sends each row to the same shuffle partition.
    texts = ensure_min_partitions(
        docs.select(document_key().alias("key"), _text_as_binary().alias("text"))
    ).sortWithinPartitions("key")
    anchors = map_batches(
        texts,
        extract_anchors,
        "anchor bigint, key bigint, start int, is_shared boolean",
    )
    with_counts = anchors.withColumn(
        "blocks", F.count("*").over(Window.partitionBy("anchor"))
    )
    candidates = with_counts.where("is_shared OR blocks > 1").select("key", "start")
    return _materialize_and_clean_shuffle(
        candidates.repartition("key")
        .groupBy("key")
        .agg(F.collect_set("start").alias("starts"))
    )


def _materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its upstream shuffle files without waiting for garbage collection."""
    materialized = materialize(df)
    # Spark only cleans up resolved dependencies, and toDebugString() resolves the whole lineage.
    df.rdd.toDebugString()
    df.rdd.cleanShuffleDependencies()
    return materialized


def _estimate_skew(docs: DataFrame, length: int, crowded_pieces: int) -> DataFrame:
    """Run :func:`_find_skewed_anchors` on a sample. The estimate only affects load balancing, never the result."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [find_pieces(TextBytes.of(block["text"]), length).anchor]
            for block in _iter_blocks(batches)
        )

    fraction = min(1.0, _SAMPLES_AT_SKEW_THRESHOLD / crowded_pieces)
    sample = map_batches(
        docs.select(_text_as_binary().alias("text")).sample(fraction, seed=0),
        extract_anchors,
        "anchor bigint",
    )
    return _find_skewed_anchors(sample, fraction * crowded_pieces)


def _find_skewed_anchors(pieces: DataFrame, threshold: float) -> DataFrame:
    """Return the anchors with more than ``threshold`` pieces and the number of ``salts`` needed to split each."""
    return materialize(
        pieces.groupBy("anchor")
        .agg(F.ceil(F.count("*") / threshold).alias("salts"))
        .where("salts > 1")
    )


def _sort_by_anchor(
    pieces: DataFrame, skewed_anchors: DataFrame, length: int, crowded_pieces: int
) -> DataFrame:
    """Partition pieces by anchor, suffix-sort each shard and return all spans to remove."""
    spans = []
    for level in count(1):
        salted_anchor = F.expr(
            "IF(salts IS NULL, anchor, xxhash64(anchor, pmod(xxhash64(key, start), salts)))"
        )
        shards = (
            left_join_lookup(pieces, skewed_anchors, ["anchor"])
            .withColumn("anchor", salted_anchor)
            .repartition("anchor")
        )
        results = map_batches(
            shards.sortWithinPartitions("anchor"),
            partial(_deduplicate_shard, length),
            _PIECE_SCHEMA,
        )
        if skewed_anchors.isEmpty():
            return union_all([*spans, results])
        results = _materialize_and_clean_shuffle(results)
        spans.append(results.where("text IS NULL"))
        pieces = write_scratch_table(
            map_batches(
                results.dropna(), partial(_resplit_pieces, length, level), _PIECE_SCHEMA
            )
        )
        skewed_anchors = _find_skewed_anchors(pieces, crowded_pieces)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], BLOCK_BYTES)
    )


def _extract_pieces(
    block: pa.RecordBatch, pieces: Pieces, doc_offsets: np.ndarray, length: int
) -> Iterator[pa.Table]:
    """Yield ``pieces`` with their text, in blocks. ``doc_offsets`` locates each text of ``block`` in its document."""
    texts = TextBytes.of(block["text"])
    sizes = pieces.windows + length - 1
    for chunk in np.split(
        np.arange(len(sizes)),
        np.flatnonzero(change_mask(np.cumsum(sizes) // BLOCK_BYTES)),
    )[1:]:
        text_indices = pieces.text[chunk]
        size = sizes[chunk]
        start = doc_offsets[text_indices] + pieces.start[chunk]
        buffer_start = texts.offsets[text_indices] + pieces.start[chunk]
        doc_columns = block.select(["rank", "key"]).take(text_indices).columns
        columns = [
            pieces.anchor[chunk],
            *doc_columns,
            start,
            start + size,
            texts.cut(buffer_start, buffer_start + size),
        ]
        yield pa.table(columns, _PIECE_COLUMNS)


def _resplit_pieces(
    length: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        subpieces = find_pieces(TextBytes.of(block["text"]), length, level)
        yield from (
            pieces.columns
            for pieces in _extract_pieces(
                block, subpieces, block["start"].to_numpy(), length
            )
        )


def _deduplicate_locally(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Extract the candidate pieces from their documents and deduplicate them within each block."""
    for block in _iter_blocks(batches):
        texts = TextBytes.of(block["text"])
        all_pieces = find_pieces(texts, length)
        candidate_offsets = (
            np.repeat(texts.offsets[:-1], block["starts"].value_lengths())
            + block["starts"].flatten().to_numpy()
        )
        is_candidate = np.isin(
            texts.offsets[all_pieces.text] + all_pieces.start, candidate_offsets
        )
        candidates = Pieces(*(column[is_candidate] for column in all_pieces))
        for pieces in _extract_pieces(
            block, candidates, np.zeros(len(block), int), length
        ):
            yield from (
                result.columns for result in _deduplicate_pieces(pieces, length)
            )


def _deduplicate_shard(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Deduplicate anchor-sorted pieces block by block, yielding duplicate spans and the remaining salted pieces."""

    def build_output(removed: pa.Table, originals: pa.Table) -> list[Columns]:
        return [
            removed.columns,
            originals.filter(originals["salts"].is_valid())
            .select(_PIECE_COLUMNS)
            .columns,
        ]

    buffer, remaining_capacity = [], BLOCK_BYTES
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(_PIECE_COLUMNS).columns
        for block in _iter_blocks([batch.filter(batch["text"].is_valid())]):
            buffer.append(pa.table(block))
            remaining_capacity -= block["text"].nbytes
            if remaining_capacity <= 0:
                removed, originals = _deduplicate_pieces(
                    pa.concat_tables(buffer), length
                )
                # The last anchor may continue into the next block, so carry over its first occurrences.
                is_last_anchor = pc.equal(originals["anchor"], block["anchor"][-1])
                yield from build_output(
                    removed, originals.filter(pc.invert(is_last_anchor))
                )
                buffer = [originals.filter(is_last_anchor)]
                remaining_capacity = max(BLOCK_BYTES, buffer[0]["text"].nbytes // 2)
    if buffer:
        yield from build_output(*_deduplicate_pieces(pa.concat_tables(buffer), length))


def _deduplicate_pieces(pieces: pa.Table, length: int) -> tuple[pa.Table, pa.Table]:
    """Suffix-sort pieces and return the duplicate spans and the pieces that contain a first occurrence."""
    sort_keys = ["rank", "key", "start"]
    pieces = pieces.sort_by([(name, "ascending") for name in sort_keys])
    pieces = pieces.filter(
        change_mask(*(pieces[name].to_numpy() for name in sort_keys))
    )
    texts = TextBytes.of(pieces["text"])

    suffix_array = sort_suffixes(
        texts.data, texts.offsets[:-1], texts.offsets[1:] - length + 1, length
    )
    # Pieces are in corpus order, so the lowest position among equal windows is their first occurrence.
    first_positions = np.minimum.reduceat(
        suffix_array,
        np.flatnonzero(
            common_prefix_lengths(texts.data, suffix_array, length) < length
        ),
    )
    is_first, is_window_start = np.zeros((2, len(texts.data) + 1), bool)
    is_first[first_positions] = is_window_start[suffix_array] = True

    starts, ends = find_true_runs(is_window_start & ~is_first)
    piece_indices = texts.text_at(starts)
    rank, key, start = (pieces[name].to_numpy()[piece_indices] for name in sort_keys)
    start = start + starts - texts.offsets[piece_indices]
    spans = [
        key + start,
        rank,
        key,
        start,
        start + ends - starts + length - 1,
        pa.nulls(len(key), pa.binary()),
    ]
    return pa.table(spans, _PIECE_COLUMNS), pieces.filter(
        np.logical_or.reduceat(is_first, texts.offsets[:-1])
    )


def _merge_spans(spans: Column) -> Column:
    """Merge a document's overlapping or adjacent spans."""

    def merge_intervals(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
        starts = F.filter(
            bounds.starts,
            lambda start, i: F.coalesce(start > F.get(bounds.ends, i - 1), F.lit(True)),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: F.coalesce(end < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.arrays_zip(starts.alias("start"), ends.alias("end"))

    doc_spans = F.filter(
        F.coalesce(spans, F.array()), lambda span: span.rank == document_order()
    )
    return _evaluate_once(
        F.struct(
            F.sort_array(doc_spans.start).alias("starts"),
            F.sort_array(doc_spans.end).alias("ends"),
        ),
        merge_intervals,
    )


def _remaining_bytes(removed: Column) -> Column:
    return _concat_remaining_segments(
        removed, lambda content, offset, direction: offset
    ).cast("binary")


def _remaining_text(removed: Column) -> Column:
    def align_to_utf8_boundary(
        content: Column, offset: Column, direction: int
    ) -> Column:
        candidates = (offset + direction * step for step in range(4))
        boundaries = (
            F.when(~F.substring(content, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        )
        return F.coalesce(*boundaries, offset)

    return _concat_remaining_segments(removed, align_to_utf8_boundary)


def _concat_remaining_segments(
    removed: Column, align_offset: Callable[[Column, Column, int], Column]
) -> Column:
    """Concatenate the text segments outside the removed spans."""
    starts = F.array_prepend(removed.end, 0)
    ends = F.array_append(removed.start, F.length(_text_as_binary()))

    def extract_segment(content: Column, start: Column, end: Column) -> Column:
        start = align_offset(content, start, 1)
        end = align_offset(content, end, -1)
        return F.substring(content, start + 1, end - start).cast("string")

    segments = _evaluate_once(
        _text_as_binary(),
        lambda content: F.zip_with(starts, ends, partial(extract_segment, content)),
    )
    return F.array_join(segments, "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` once so Spark doesn't recompute or copy it per element in a lambda."""
    return F.transform(F.array(value), func)[0]
