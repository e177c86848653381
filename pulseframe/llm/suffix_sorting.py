"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) of one block of bytes.

Suffixes are ordered by their first ``depth`` bytes, which is sufficient to find duplicates of that length.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseframe.llm.arrays import coverage_mask, sliding_byte_windows, concat_ranges

# Number of adjacent suffixes compared per batch, small enough to fit in the CPU cache.
COMPARED_ROWS = 2048


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> np.ndarray:
    """Build the suffix array for the positions in the non-empty ranges from ``starts`` to ``ends``.

    Only S-type suffixes (smaller than their successors) are sorted by comparison. Within each first-byte bucket, the
    L-type suffixes precede them and are ordered by their successors, so one scan over the buckets induces their order.
    """
    # Two sentinel bytes make the suffix after the data S-type, which terminates every induction chain.
    text = np.concatenate([data, np.array([0, 1], np.uint8)])
    run_ends = np.flatnonzero(text[:-1] != text[1:]).astype(np.int32)
    run_lengths = np.diff(run_ends, prepend=np.int32(-1))
    is_s_run = text[run_ends] < text[1:][run_ends]
    is_s_type = np.append(np.repeat(is_s_run, run_lengths), False)

    chain_ends = run_ends[is_s_run]
    is_needed = coverage_mask(
        len(text),
        starts,
        chain_ends[np.searchsorted(chain_ends, (ends - 1).astype(np.int32))] + 1,
    )
    bucket_sizes = np.bincount(text[is_needed], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array = np.empty(bucket_ends[-1], np.int32)

    s_positions = np.flatnonzero(is_needed & is_s_type)
    s_positions = s_positions[np.argsort(text[s_positions], kind="stable")]
    prefixes = sliding_byte_windows(text, f"V{depth}")
    for byte, (start, end) in enumerate(
        pairwise(np.searchsorted(text[s_positions], np.arange(257)).tolist())
    ):
        if start < end:
            positions = s_positions[start:end]
            suffix_array[bucket_ends[byte] - len(positions) : bucket_ends[byte]] = (
                positions[_argsort_bytes(prefixes[positions])]
            )

    run_offsets = np.zeros(len(text), np.int32)
    run_offsets[run_ends] = run_lengths - 1
    for byte in np.flatnonzero(bucket_sizes):
        bucket = suffix_array[
            bucket_ends[byte] - bucket_sizes[byte] : bucket_ends[byte]
        ]
        # Induce suffixes within a run of this byte from the run's last suffix: shorter runs first, then by successor.
        induced = bucket[
            : bucket_heads[byte] - (bucket_ends[byte] - bucket_sizes[byte])
        ]
        steps = concat_ranges(1, run_offsets[induced])
        run_positions = (np.repeat(induced, run_offsets[induced]) - steps)[
            np.argsort(steps, kind="stable")
        ]
        run_positions = run_positions[is_needed[run_positions]]
        bucket[len(induced) : len(induced) + len(run_positions)] = run_positions

        predecessors = bucket - 1
        predecessors = predecessors[
            is_needed[predecessors] & (text[predecessors] > byte)
        ]
        counts = np.bincount(text[predecessors], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        bucket_heads += counts
    return suffix_array[coverage_mask(len(text), starts, ends)[suffix_array]]


def common_prefix_lengths(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array of ``suffix_array``, capped at ``depth``. The first entry is 0."""
    prefixes = sliding_byte_windows(data, f"V{depth}")
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), COMPARED_ROWS):
        rows = (
            prefixes[suffix_array[start - 1 : start + COMPARED_ROWS]]
            .view(np.uint8)
            .reshape(-1, depth)
        )
        differs = rows[1:] != rows[:-1]
        first_mismatch = differs.argmax(axis=1)
        lcp[start : start + COMPARED_ROWS] = np.where(
            (first_mismatch > 0) | differs[:, 0], first_mismatch, depth
        )
    return lcp


def _argsort_bytes(keys: np.ndarray) -> np.ndarray:
    strings = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys.view(np.uint8))]
    )
    return pc.sort_indices(strings).to_numpy()
