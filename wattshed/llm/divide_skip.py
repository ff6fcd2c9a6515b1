"""T-occurrence search in an inverted index using DivideSkip (Li, Lu and Lu, ICDE 2008).

To find the sets that occur in at least T of a query's posting lists, the L longest lists are handled separately. A
match must occur at least T - L times in the short lists, which are heap-merged with MergeSkip. Each candidate is then
looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from wattshed.llm import arrays

# Cost of a binary search probe relative to a heap step, from the paper. Determines the number of long lists.
_PROBE_COST = 0.0085


class InvertedIndex:
    """An index from each token to the sorted ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._n_sets = len(offsets) - 1
        self._set_offsets = offsets
        _, self._list_of, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._list_offsets = arrays.counts_to_offsets(self._lengths)
        self._postings = np.sort(
            self._list_of * self._n_sets + arrays.offsets_to_segment_ids(offsets)
        )

    def sharing(self, query_id: int) -> np.ndarray:
        """Return the ids of the sets that share any token with set ``query_id``, possibly with duplicates."""
        return self._holders(self._lists(query_id))

    def search(
        self, query_id: int, min_overlap: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``allowed`` sets sharing at least ``min_overlap`` tokens with set ``query_id``, and their overlaps."""
        list_ids = self._lists(query_id)
        if len(list_ids) < min_overlap:
            return np.empty((2, 0), np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            min_overlap - 1,
            int(
                min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
            ),
        )
        long_lists = np.sort(list_ids[:n_long])
        short_lists = list_ids[n_long:]

        set_ids = self._holders(short_lists)
        is_allowed = allowed[set_ids]
        bounds = arrays.counts_to_offsets(is_allowed)[
            arrays.counts_to_offsets(self._lengths[short_lists])
        ]
        merged = list(
            merge_skip(
                set_ids[is_allowed].tolist(), bounds.tolist(), min_overlap - n_long
            )
        )
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T

        probes = long_lists[:, None] * self._n_sets + candidates
        found = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        counts = counts + found.sum(axis=0)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]

    def _lists(self, query_id: int) -> np.ndarray:
        return self._list_of[
            self._set_offsets[query_id] : self._set_offsets[query_id + 1]
        ]

    def _holders(self, list_ids: np.ndarray) -> np.ndarray:
        return (
            self._postings[
                arrays.concat_ranges(
                    self._list_offsets[list_ids], self._lengths[list_ids]
                )
            ]
            % self._n_sets
        )


def merge_skip(
    values: list[int], bounds: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``min_count`` of the sorted lists delimited by ``bounds``."""
    heap = [
        (values[start], start, end)
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # After these pops, any value below the top of the heap occurs in too few lists and can be skipped.
            popped.extend(heappop(heap) for _ in range(min_count - 1 - len(popped)))
            target = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(values, target, pos, end)
            if pos < end:
                heappush(heap, (values[pos], pos, end))
