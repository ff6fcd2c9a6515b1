"""Suffix array construction by Lyndon grouping, based on Baier, "Linear-time suffix sorting" (CPM 2016).

The first phase groups suffixes by their longest Lyndon prefix. Groups are processed in descending order, and each
suffix's prefix is appended to that of its previous smaller suffix, which moves up within its own group. The second
phase emits the groups in ascending order: suffixes with the same prefix are ordered by the remaining suffix, which is
smaller and therefore already sorted (Bertram, Ellert and Fischer, ESA 2021). No recursion or renaming is needed.

Many texts are sorted in lockstep, one group per text at a time, to amortize the overhead of each numpy call.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wattshed.llm.arrays import (
    TextBuffer,
    find_equal_runs,
    concat_ranges,
    run_offsets,
    stable_argsort,
)


class _RefinementStep(NamedTuple):
    """The members of one finalized group per text, split into runs of consecutive repeats of the group's prefix."""

    members: np.ndarray
    run_lengths: np.ndarray
    next_smaller: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. Each group covers a range of the suffix array and is identified by its first slot."""

    def __init__(self, keys: np.ndarray):
        count, order = len(keys), stable_argsort(keys)
        self.of, self._size, self._list_start, self._list_size = np.empty(
            (4, count), np.int64
        )
        self.ending_at = np.empty(count + 1, np.int64)
        self._listed = np.empty(2 * count, np.int64)
        self._used = 0
        self._create(order, keys[order], np.arange(count))

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in ``groups`` by position, skipping stale entries for those that have changed group."""
        counts = self._list_size[groups]
        entries = self._listed[concat_ranges(self._list_start[groups], counts)]
        return entries[self.of[entries] == np.repeat(groups, counts)]

    def move_up(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move ``suffixes`` into new groups at the top of their current ones, in ascending order of ``run_lengths``."""
        keys = self.of[suffixes] * (run_lengths.max() + 1) + run_lengths
        order = stable_argsort(keys)
        suffixes = suffixes[order]
        starts, n_moved = find_equal_runs(self.of[suffixes])
        old_groups = self.of[suffixes[starts]]
        self._size[old_groups] -= n_moved
        ends = old_groups + self._size[old_groups]
        self.ending_at[ends[ends > old_groups]] = old_groups[ends > old_groups]
        self._create(suffixes, keys[order], concat_ranges(ends, n_moved))

    def _create(
        self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray
    ) -> None:
        starts, sizes = find_equal_runs(keys)
        groups = slots[starts]
        self.of[suffixes] = np.repeat(groups, sizes)
        self.ending_at[groups + sizes] = groups
        self._size[groups] = self._list_size[groups] = sizes
        self._list_start[groups] = self._used + starts
        self._listed[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def build_suffix_arrays(texts: TextBuffer) -> np.ndarray:
    """Return each text's suffix array as positions in ``texts.data``, concatenated at the same offsets as the texts."""
    # Insert a sentinel, smaller than any byte, before each text and after the last.
    symbols = np.insert(texts.data.astype(np.int64) + 1, texts.offsets, 0)
    sentinels = texts.offsets + np.arange(len(texts.offsets))
    sentinel_counts = np.cumsum(symbols == 0)
    groups = _SuffixGroups(sentinel_counts * 257 + symbols)
    slots = _assign_suffix_slots(groups.of, _group_by_lyndon_prefix(groups, sentinels))

    suffix_arrays = np.empty(len(texts.data), np.int64)
    suffix_arrays[(slots - sentinel_counts)[symbols > 0]] = np.arange(
        len(suffix_arrays)
    )
    return suffix_arrays


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_RefinementStep]:
    """Refine ``groups`` in descending order.

    Suffixes of unprocessed groups form a doubly linked list by position. All processed suffixes are larger, so the
    neighbours of a run of the highest group's members are their previous and next smaller suffixes.
    """
    prev_pos = np.arange(len(groups.of)) - 1
    next_pos = np.arange(len(groups.of)) + 1
    highest = groups.ending_at[sentinels[1:]]
    lowest = sentinels[:-1]
    steps = []
    while (active := highest > lowest).any():
        highest, lowest = highest[active], lowest[active]
        members = groups.members(highest)
        offsets = run_offsets(prev_pos[members[1:]] != members[:-1], len(members))
        previous_smaller = prev_pos[members[offsets[:-1]]]
        next_smaller = next_pos[members[offsets[1:] - 1]]
        next_pos[previous_smaller], prev_pos[next_smaller] = (
            next_smaller,
            previous_smaller,
        )
        steps.append(_RefinementStep(members, offsets[1:] - offsets[:-1], next_smaller))
        groups.move_up(previous_smaller, steps[-1].run_lengths)
        highest = groups.ending_at[highest]
    return steps


def _assign_suffix_slots(
    group_ids: np.ndarray, steps: list[_RefinementStep]
) -> np.ndarray:
    """Return each suffix's slot, ordering each group by number of prefix repeats, then by the remaining suffix."""
    slots = np.zeros(len(group_ids), np.int64)
    for members, run_lengths, next_smaller in reversed(steps):
        groups = group_ids[members]
        remaining_repeats = -concat_ranges(1 - run_lengths, run_lengths)
        order = stable_argsort(
            (groups + remaining_repeats) * len(slots)
            + np.repeat(slots[next_smaller], run_lengths)
        )
        starts, sizes = find_equal_runs(groups)
        slots[members[order]] = concat_ranges(groups[starts], sizes)
    return slots
