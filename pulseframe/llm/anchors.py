"""Split texts into independently sortable pieces using minimizers (Roberts et al., 2004).

A *window* is a fixed-length substring, and its *anchor* (minimizer) is the minimum hash of its n-grams. Identical
windows have the same anchor regardless of position. A *piece* is a run of consecutive windows sharing an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pulseframe.llm.arrays import HASH_MULTIPLIER, TextBytes, change_mask, concat_ranges

MAX_PIECE_WINDOWS = 4096
MAX_WINDOW_BYTES = 16_384

# Number of windows hashed per block. Byte offsets in a block fit in the low 15 bits, even at the maximum window size.
_BLOCK_WINDOWS = 16_384
_POSITION_BITS = np.uint64(2**15 - 1)


class Pieces(NamedTuple):
    """Pieces in text order. Each window starts in exactly one piece, and a text's splits depend only on that text."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    holds_anchor_twice: np.ndarray


def find_pieces(texts: TextBytes, window_bytes: int, level: int = 0) -> Pieces:
    """Split ``texts`` into pieces using windows of size ``window_bytes``. ``start`` is relative to the piece's text.

    At level 0 an anchor hashes a third of a window: long enough to be rare, but short enough to be shared by many
    windows. Each higher level halves the part of the window left out, giving shorter pieces and rarer anchors.
    """
    change_positions, anchors = _find_anchor_changes(
        texts.data, window_bytes, window_bytes - (2 * window_bytes // 3 >> level)
    )
    window_counts = np.maximum(texts.sizes - window_bytes + 1, 0)
    split_counts = -(-window_counts // MAX_PIECE_WINDOWS)
    split_positions = np.repeat(
        texts.offsets[:-1], split_counts
    ) + MAX_PIECE_WINDOWS * concat_ranges(0, split_counts)

    positions = np.sort(
        np.concatenate([change_positions, split_positions]), kind="stable"
    )
    text_indices = texts.text_at(positions)
    starts = positions - texts.offsets[text_indices]
    is_valid = change_mask(positions) & (starts < window_counts[text_indices])
    text_indices = text_indices[is_valid]
    starts = starts[is_valid]
    piece_anchors = anchors[
        np.searchsorted(change_positions, positions[is_valid], "right") - 1
    ]

    first_indices = np.flatnonzero(
        change_mask(piece_anchors) | (starts % MAX_PIECE_WINDOWS == 0)
    )
    has_repeated_anchor = np.diff(first_indices, append=len(starts)) > 1
    text_indices = text_indices[first_indices]
    starts = starts[first_indices]
    piece_anchors = piece_anchors[first_indices]
    next_starts = np.roll(starts, -1)
    return Pieces(
        text_indices,
        starts,
        np.where(next_starts > 0, next_starts, window_counts[text_indices]) - starts,
        piece_anchors,
        has_repeated_anchor,
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor position differs from the previous window's."""
    positions = np.arange(_BLOCK_WINDOWS + window_bytes, dtype=np.uint64)
    change_positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    prev_anchor_position = -1
    for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_WINDOWS):
        hashes = (
            data[block_start : block_start + _BLOCK_WINDOWS + window_bytes - 1]
            * HASH_MULTIPLIER
        )
        for step in _doubling_steps(anchor_bytes):
            hashes = (
                hashes[:-step] * np.uint64(pow(int(HASH_MULTIPLIER), step, 2**64))
                + hashes[step:]
            )

        minimizers = hashes & ~_POSITION_BITS | positions[: len(hashes)]
        for step in _doubling_steps(window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        change_offsets = np.flatnonzero(change_mask(minimizers))
        anchor_offsets = (minimizers[change_offsets] & _POSITION_BITS).astype(np.int64)
        is_new = block_start + anchor_offsets != prev_anchor_position
        change_positions.append(block_start + change_offsets[is_new])
        anchors.append(hashes[anchor_offsets[is_new]].view(np.int64))
        prev_anchor_position = block_start + anchor_offsets[-1]
    return np.concatenate(change_positions), np.concatenate(anchors)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each entry covers ``width`` consecutive elements."""
    span = 1
    while span < width:
        yield (step := min(span, width - span))
        span += step
