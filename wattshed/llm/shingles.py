"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wattshed.llm import arrays


class ShingleSets(NamedTuple):
    """Sorted sets stored in one flat array: set n is ``hashes[offsets[n]:offsets[n + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return one 64-bit hash per set."""
        return arrays.segment_sums(
            arrays.mix64(self.hashes + np.uint64(seed)), self.offsets
        ).view(np.int64)


def build_shingle_sets(texts: arrays.TextBuffer, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles, lowercasing A-Z. A shorter text yields a single shingle."""
    data = texts.data | (
        (texts.data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    )
    starts, ends = arrays.find_true_spans(
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4), texts.offsets
    )
    word_offsets = np.searchsorted(starts, texts.offsets)
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that shingles never cross into the next text and short texts still fill one shingle.
    padded_starts = word_offsets + (width - 1) * np.arange(len(word_offsets))
    word_hashes = np.zeros(padded_starts[-1], np.uint64)
    word_hashes[arrays.concat_ranges(padded_starts[:-1], n_words)] = arrays.hash_spans(
        data, starts, ends
    )
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = arrays.hash_windows(word_hashes, width)[
        arrays.concat_ranges(padded_starts[:-1], n_shingles)
    ]

    offsets = arrays.counts_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(
        hashes[is_first[:-1]],
        arrays.counts_to_offsets(arrays.segment_sums(is_first[:-1], offsets)),
    )
