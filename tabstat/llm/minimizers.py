"""Minimizers: content-defined anchors of sliding windows (Schleimer et al. 2003; Roberts et al. 2004).

A window's anchor is the half-length substring whose prefix has the lowest hash. Identical windows have identical
anchors, and adjacent windows usually share one. A run of windows can therefore be shuffled as a single row keyed by
its anchor, which puts all identical windows in the same partition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabstat.llm.arrays import HASH_MULTIPLIER, to_bytes_and_offsets

# Windows are processed in chunks of this size so that a hash and a position can be packed into 32 bits.
MAX_WINDOW = 2**15


class AnchoredRuns(NamedTuple):
    """Per-run arrays: source row index, byte offset of the first window in that row, window count and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


def find_anchored_runs(texts: pa.Array, window_size: int) -> AnchoredRuns:
    """Group each text's sliding windows of ``window_size`` bytes into consecutive runs that share an anchor."""
    data, offsets = to_bytes_and_offsets(texts)
    anchor_size = (window_size + 1) // 2
    words = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    # Shift the multiplier so that bytes past the end of a short anchor don't affect the hash of a 64-bit word.
    multiplier = HASH_MULTIPLIER << np.uint64(8 * max(8 - anchor_size, 0))
    anchors = _find_minimizer_positions(
        words,
        multiplier,
        max(len(data) - window_size + 1, 0),
        window_size - anchor_size + 1,
    )

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[
        np.concatenate([offsets, offsets - window_size + 1]).clip(0, len(anchors))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds[:-1], offsets))
    )
    within_text = bounds[:-1] + window_size <= offsets[1:][rows]
    rows = rows[within_text]
    starts = bounds[:-1][within_text]
    window_counts = np.diff(bounds)[within_text]

    keys = np.zeros(len(starts), np.uint64)
    positions = anchors[starts].astype(np.intp)
    for word_offset in [*range(0, anchor_size - 8, 8), max(anchor_size - 8, 0)]:
        keys = (keys ^ keys >> 29) * HASH_MULTIPLIER + words[
            positions + word_offset
        ] * multiplier
    return AnchoredRuns(
        rows,
        starts - offsets[rows],
        window_counts,
        (keys ^ keys >> 29) * HASH_MULTIPLIER,
    )


def _find_minimizer_positions(
    words: np.ndarray, multiplier: np.uint64, num_windows: int, num_candidates: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position among the first ``num_candidates`` positions of each window."""
    minimizers = np.empty(num_windows, np.uint32)
    positions = np.arange(2 * MAX_WINDOW, dtype=np.uint32)
    for start in range(0, num_windows, MAX_WINDOW):
        chunk = words[start : min(start + MAX_WINDOW, num_windows) + num_candidates - 1]
        rolling_min = (chunk * multiplier >> 48).astype(np.uint32) << 16 | positions[
            : len(chunk)
        ]
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        minimizers[start : start + MAX_WINDOW] = (rolling_min & 0xFFFF) + start
    return minimizers
