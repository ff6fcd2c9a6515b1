"""Select anchors (minimizers): short substrings that identical text windows are guaranteed to share.

A window's anchor starts where the hash of the next few bytes is smallest (winnowing). This depends only on the
window's bytes, so all occurrences of a window have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wattshed.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    uint64_windows,
    run_offsets,
    hash_spans,
    segment_sums,
    find_true_spans,
)

# Number of windows processed per batch, regardless of text length.
_WINDOW_BATCH_SIZE = 64 * 1024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share a ``key`` and start at offsets ``[start, end)`` in text ``row``."""

    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_anchors: np.ndarray

    def merged(self) -> AnchorRuns:
        """Merge contiguous runs with the same key. Assumes the runs are in text order."""
        key, row, start, end, n_anchors = self
        offsets = run_offsets(
            (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (start[1:] != end[:-1]),
            len(key),
        )
        first_indices = offsets[:-1]
        last_indices = offsets[1:] - 1
        return AnchorRuns(
            key[first_indices],
            row[first_indices],
            start[first_indices],
            end[last_indices],
            segment_sums(n_anchors, offsets),
        )


def iter_anchor_runs(
    texts: TextBuffer, length: int, anchor_bytes: int
) -> Iterator[AnchorRuns]:
    """Yield all windows of ``length`` bytes in ``texts``, grouped into runs keyed by anchor hash."""
    for batch_start in range(0, len(texts.data) - length + 1, _WINDOW_BATCH_SIZE):
        data = texts.data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1]
        anchors = _anchor_positions(data, length, anchor_bytes)

        boundary_slice = slice(
            *np.searchsorted(texts.offsets, [batch_start + 1, batch_start + len(data)])
        )
        segment_sizes = np.diff(
            texts.offsets[boundary_slice] - batch_start, prepend=0, append=len(data)
        )
        window_counts = np.maximum(segment_sizes - length + 1, 0)
        within_text = np.repeat(
            np.tile([True, False], len(segment_sizes)),
            np.column_stack([window_counts, segment_sizes - window_counts]).ravel(),
        )

        starts, ends = find_true_spans(
            within_text, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        )
        anchor_starts = anchors[starts].astype(np.int64)
        row_indices = np.searchsorted(texts.offsets, batch_start + starts, "right") - 1
        offset_shift = batch_start - texts.offsets[row_indices]
        keys = hash_spans(data, anchor_starts, anchor_starts + anchor_bytes).view(
            np.int64
        )
        yield AnchorRuns(
            keys,
            row_indices,
            starts + offset_shift,
            ends + offset_shift,
            np.ones(len(keys), np.int64),
        )


def _anchor_positions(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's anchor offset via a sliding minimum over packed (high: hash, low: position) integers."""
    prefixes = uint64_windows(data) & np.uint64(256 ** min(anchor_bytes, 8) - 1)
    sliding_min = ((prefixes + GOLDEN_GAMMA) * GOLDEN_GAMMA) & np.uint64(
        2**64 - 2**32
    ) | np.arange(len(data), dtype=np.uint64)
    width, n_candidates = 1, length - anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    return sliding_min.astype(np.uint32)
