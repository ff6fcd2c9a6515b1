"""Vectorized NumPy helpers for operators that process text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time, sized so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer(NamedTuple):
    """A contiguous buffer of texts, where text n is ``data[offsets[n]:offsets[n + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a byte buffer, treating nulls as empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(texts: TextBuffer) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(texts.offsets.astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive items spanning at most ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def iter_text_slices(column: pa.Array) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield ``(row slice, texts)`` chunks of about :data:`SLICE_BYTES` from ``column``, never splitting a text."""
    data, offsets = to_text_buffer(column)
    for start_row, end_row in iter_chunk_ranges(offsets, SLICE_BYTES):
        start, end = offsets[start_row], offsets[end_row]
        yield slice(start_row, end_row), TextBuffer(
            data[start:end], offsets[start_row : end_row + 1] - start
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    shifts = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return shifts + np.arange(len(shifts))


def extract_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> TextBuffer:
    """Copy spans of ``data`` into a contiguous buffer."""
    return TextBuffer(data[concat_ranges(starts, sizes)], counts_to_offsets(sizes))


def run_offsets(changed: np.ndarray, count: int) -> np.ndarray:
    """Return the run offsets for ``count`` elements. ``changed`` flags run starts from the second element on."""
    is_boundary = np.ones(count + 1, bool)
    is_boundary[1:-1] = changed
    return np.flatnonzero(is_boundary)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    offsets = run_offsets(values[1:] != values[:-1], len(values))
    return offsets[:-1], offsets[1:] - offsets[:-1]


def find_true_spans(
    mask: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the true spans in ``mask``, split before each position in ``breaks``."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_span[:-1]),
        np.flatnonzero(mask & ~continues_span[1:]) + 1,
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``, which must be non-negative.

    When key and index fit in one integer, sorting the packed values is several times faster than a stable sort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    counts = (ends - starts + 7) >> 3
    chunk_idx = concat_ranges(0, counts)
    pos = np.repeat(starts, counts) + 8 * chunk_idx
    overrun = np.maximum(pos + 8 - np.repeat(ends, counts), 0).view(np.uint64)
    hashes = mix64(
        (uint64_windows(data)[pos] << (overrun << np.uint64(3)))
        + (chunk_idx + 1).view(np.uint64) * GOLDEN_GAMMA
    )
    return mix64(
        segment_sums(hashes, counts_to_offsets(counts))
        + (ends - starts).view(np.uint64)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``hashes``, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return mix64(combined)
