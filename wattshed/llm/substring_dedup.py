"""Exact substring deduplication: use suffix arrays to remove long passages that occurred earlier in the corpus.

A suffix array of the whole corpus would not fit on one machine, so the text is first partitioned into small groups of
segments such that identical windows always land in the same group:

1. Windows are indexed by their :mod:`~wattshed.llm.anchors`. A window with a unique anchor cannot be a duplicate,
   which rules out most of the corpus.
2. The remaining windows are extracted as segments and grouped. Identical segments are deduplicated before the
   shuffle, and groups that are still too large are split again using longer anchors.
3. Each group's :mod:`~wattshed.llm.suffix_array` makes identical windows adjacent, which reveals the first occurrence.

Hashes are only used for partitioning. Duplicates are identified by comparing bytes, so the result does not depend on
the tuning constants below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    octet_length,
    sort_array,
    struct,
)

from wattshed.llm import arrays, packing
from wattshed.llm.anchors import AnchorRuns, iter_anchor_runs
from wattshed.llm.corpus import deduplicate_by_id
from wattshed.llm.steps import checkpoint
from wattshed.llm.suffix_array import build_suffix_arrays
from wattshed.session import get_shuffle_partitions

# Anchor lengths as fractions of the window length: first for the index, then for each split of oversized groups.
_ANCHOR_LENGTH_RATIOS = (0.4, 0.8, 1.0)

# An anchor with more runs than this gets its own group. Rarer anchors are grouped by text block.
_MAX_RARE_RUNS = 6
_BLOCK_BYTES = 1024

# Number of bytes a task extracts or sorts at a time.
_BATCH_BYTES = 768 * 1024

# Windows are identified by start offset: each row represents the windows starting in [start, end).
_WINDOWS_SCHEMA = "doc_id long, start long, end long"
_SEGMENTS_SCHEMA = f"group long, {_WINDOWS_SCHEMA}, bytes binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, *, length: int = 100, max_group_bytes: int = 8192
) -> DataFrame:
    """Remove every byte covered by a window of ``length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same document; the two may
    overlap. Windows never cross documents and are all evaluated against the original input. ``max_group_bytes``
    bounds the size of a single suffix array.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (0-based, end-exclusive byte offsets) and the
    ``kept`` bytes, which are binary because a span boundary may fall inside a character. Null text is treated as
    empty, and ids are handled as in :func:`deduplicate_by_id`. Empty input returns no rows. Texts are not truncated,
    and other columns are ignored.
    """
    if not 1 <= length <= max_group_bytes:
        raise ValueError("A window has at least one byte and must fit into a group.")
    texts = deduplicate_by_id(docs).selectExpr("bigint(doc_id) AS doc_id", "text")
    anchor_bytes, *next_anchor_lengths = (
        max(1, round(ratio * length)) for ratio in _ANCHOR_LENGTH_RATIOS
    )

    runs = _find_candidate_runs(texts, length, anchor_bytes)
    runs_by_doc = runs.groupBy("doc_id").agg(
        collect_list(struct("group", "start", "end")).alias("runs")
    )
    segments = checkpoint(
        texts.join(runs_by_doc, "doc_id").mapInArrow(
            partial(_extract_runs, length=length), _SEGMENTS_SCHEMA
        )
    )
    first_occurrences = _find_first_occurrences(
        segments, length, next_anchor_lengths, max_group_bytes
    )

    # First occurrences are a subset of the candidates, so their combined sorted bounds pair up into duplicate ranges.
    bounds = expr("sort_array(flatten(collect_list(array(start, end)))) AS bounds")
    duplicates = checkpoint(
        segments.select(*first_occurrences.columns)
        .union(first_occurrences)
        .groupBy("doc_id")
        .agg(bounds)
    )
    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_windows, length=length), _RESULT_SCHEMA
    )


def _find_candidate_runs(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, each with its ``group``."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = packing.bucket_count(
        2 * total_bytes / (length - anchor_bytes + 2),
        get_shuffle_partitions(texts.sparkSession),
    )

    def iter_anchor_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for runs in iter_anchor_runs(
                arrays.to_text_buffer(batch["text"]), length, anchor_bytes
            ):
                anchor, row, *other_fields = runs.merged()
                yield np.column_stack(
                    [anchor, batch["doc_id"].to_numpy()[row], *other_fields]
                )

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in packing.batch_records(iter_anchor_records(batches)):
            records = records.take(np.argsort(records[:, 0], kind="stable"), axis=0)
            yield packing.pack(records, _salt_anchors(records) % n_buckets)

    # Sort so that salting is deterministic across task retries.
    packs = texts.sortWithinPartitions("doc_id").mapInArrow(
        bucket_by_anchor, packing.PACKS_SCHEMA
    )
    return packs.groupBy("bucket").applyInArrow(
        _assign_run_groups, f"group long, {_WINDOWS_SCHEMA}"
    )


def _salt_anchors(records: np.ndarray) -> np.ndarray:
    """Return each record's bucketing key, salting hot anchors. ``records`` must be sorted by anchor.

    A hot anchor keeps just enough runs in its own bucket to be classified as frequent there. The rest go to a random
    bucket, where there are also too many of them to be classified as rare.
    """
    anchor, doc_id = records[:, 0], records[:, 1]
    starts, counts = arrays.find_equal_runs(anchor)
    needs_salt = np.repeat(counts >= 2 * (_MAX_RARE_RUNS + 1), counts) & (
        arrays.concat_ranges(0, counts) > _MAX_RARE_RUNS
    )
    salts = arrays.mix64(doc_id[starts].view(np.uint64) + arrays.GOLDEN_GAMMA).view(
        np.int64
    )
    return anchor ^ (np.repeat(salts, counts) * needs_salt)


def _assign_run_groups(bucket: pa.Table) -> pa.Table:
    """Drop runs with a unique anchor and assign the rest a group that depends only on the anchor.

    A rare anchor uses the minimum hash of the blocks it occurs in. Anchors within a duplicated passage mostly share
    that hash, so the passage is shuffled as a few long segments rather than many overlapping ones.
    """
    records = packing.unpack(bucket, len(AnchorRuns._fields))
    anchor, doc_id, start, end, n_anchors = records.take(
        np.argsort(records[:, 0]), axis=0
    ).T
    starts, counts = arrays.find_equal_runs(anchor)
    block_hashes = arrays.mix64(
        doc_id.astype(np.uint64) * arrays.GOLDEN_GAMMA
        + (start // _BLOCK_BYTES).view(np.uint64)
    )
    min_block_hash = np.minimum.reduceat(block_hashes.view(np.int64), starts)
    group = np.repeat(
        np.where(counts > _MAX_RARE_RUNS, anchor[starts], min_block_hash), counts
    )
    is_candidate = np.repeat(counts > 1, counts) | (n_anchors > 1)
    return pa.table(
        {
            "group": group[is_candidate],
            "doc_id": doc_id[is_candidate],
            "start": start[is_candidate],
            "end": end[is_candidate],
        }
    )


def _extract_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract each document's ``runs`` from its ``text`` as segments."""
    for batch in batches:
        texts, run_lists = arrays.to_text_buffer(batch["text"]), batch["runs"]
        group, start, end = (
            field.to_numpy() for field in run_lists.flatten().flatten()
        )
        runs = AnchorRuns(
            group,
            arrays.offsets_to_segment_ids(run_lists.offsets.to_numpy()),
            start,
            end,
            np.ones_like(start),
        )
        text_order = np.argsort(texts.offsets[runs.row] + start)
        runs = AnchorRuns(*(field[text_order] for field in runs)).merged()
        yield from _build_segments(
            texts,
            runs,
            batch["doc_id"].to_numpy(),
            np.zeros(len(batch), np.int64),
            length,
        )


def _split_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into smaller ones, each grouped by its own anchor."""
    for batch in batches:
        texts = arrays.to_text_buffer(batch["bytes"])
        for runs in iter_anchor_runs(texts, length, anchor_bytes):
            yield from _build_segments(
                texts,
                runs,
                batch["doc_id"].to_numpy(),
                batch["start"].to_numpy(),
                length,
            )


def _build_segments(
    texts: arrays.TextBuffer,
    runs: AnchorRuns,
    doc_ids: np.ndarray,
    text_starts: np.ndarray,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of ``runs`` as segments. Text i starts at offset ``text_starts[i]`` in document ``doc_ids[i]``."""
    sizes = runs.end - runs.start + length - 1
    for chunk_start, chunk_end in arrays.iter_chunk_ranges(
        arrays.counts_to_offsets(sizes), _BATCH_BYTES
    ):
        key, row, start, end, _ = (field[chunk_start:chunk_end] for field in runs)
        payloads = arrays.to_binary_array(
            arrays.extract_spans(
                texts.data, texts.offsets[row] + start, sizes[chunk_start:chunk_end]
            )
        )
        start = text_starts[row] + start
        end = text_starts[row] + end
        yield pa.record_batch(
            {
                "group": key,
                "doc_id": doc_ids[row],
                "start": start,
                "end": end,
                "bytes": payloads,
            }
        )


def _find_first_occurrences(
    segments: DataFrame,
    length: int,
    next_anchor_lengths: list[int],
    max_group_bytes: int,
) -> DataFrame:
    """Return the first occurrence of each distinct window in ``segments``."""
    earliest = segments.groupBy("group", "bytes").agg(
        F.min(struct("doc_id", "start")).alias("place")
    )
    deduped = checkpoint(earliest.select("group", "place.*", "bytes"))
    group_sizes = deduped.groupBy("group").agg(F.sum(F.length("bytes")).alias("size"))
    oversized_groups = checkpoint(
        group_sizes.where(col("size") > max_group_bytes).select("group")
    )
    if not next_anchor_lengths or oversized_groups.count() == 0:
        return _scan_suffix_arrays(deduped, length)
    split_segments = partial(
        _split_segments, length=length, anchor_bytes=next_anchor_lengths[0]
    )
    subsegments = deduped.join(oversized_groups, "group", "left_semi").mapInArrow(
        split_segments, _SEGMENTS_SCHEMA
    )
    oversized_result = _find_first_occurrences(
        subsegments, length, next_anchor_lengths[1:], max_group_bytes
    )
    return _scan_suffix_arrays(
        deduped.join(oversized_groups, "group", "left_anti"), length
    ).union(oversized_result)


def _scan_suffix_arrays(segments: DataFrame, length: int) -> DataFrame:
    """Find each window's first occurrence using a suffix array of its group's segments, concatenated in corpus order."""

    def scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, starts, payloads = batch["pieces"].flatten().flatten()
            data, byte_offsets = arrays.to_text_buffer(payloads)
            counts = batch["pieces"].value_lengths().to_numpy()
            first_segment_ids = arrays.counts_to_offsets(counts)
            sizes = np.diff(byte_offsets[first_segment_ids])

            # Groups are sorted in lockstep, so batch those of similar size together.
            size_order = np.argsort(sizes)
            for chunk_start, chunk_end in arrays.iter_chunk_ranges(
                arrays.counts_to_offsets(sizes[size_order]), _BATCH_BYTES
            ):
                groups = size_order[chunk_start:chunk_end]
                indices = arrays.concat_ranges(
                    first_segment_ids[groups], counts[groups]
                )
                texts = arrays.extract_spans(
                    data,
                    byte_offsets[indices],
                    byte_offsets[indices + 1] - byte_offsets[indices],
                )
                row, start, end = _find_leftmost_runs(
                    texts, arrays.counts_to_offsets(sizes[groups]), length
                )
                offset = starts.to_numpy()[indices[row]]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(indices[row]),
                        "start": offset + start,
                        "end": offset + end,
                    }
                )

    sorted_segments = sort_array(collect_list(struct("doc_id", "start", "bytes")))
    return (
        segments.repartition("group")
        .groupBy("group")
        .agg(sorted_segments.alias("pieces"))
        .mapInArrow(scan_groups, _WINDOWS_SCHEMA)
    )


def _find_leftmost_runs(
    segments: arrays.TextBuffer, group_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each run of windows that are first occurrences in their group."""
    suffixes = build_suffix_arrays(arrays.TextBuffer(segments.data, group_offsets))
    segment_ids = arrays.offsets_to_segment_ids(segments.offsets)
    starts = suffixes[suffixes + length <= segments.offsets[segment_ids[suffixes] + 1]]

    windows = np.ndarray(
        len(segments.data) - length + 1, f"S{length}", segments.data, strides=1
    )
    chunk_size = max(1, _BATCH_BYTES // length)
    chunks = (
        windows[starts[i : i + chunk_size + 1]]
        for i in range(0, len(starts), chunk_size)
    )
    equal_run_offsets = arrays.run_offsets(
        np.concatenate([chunk[1:] != chunk[:-1] for chunk in chunks]), len(starts)
    )

    is_first = np.zeros(len(segments.data), bool)
    is_first[np.minimum.reduceat(starts, equal_run_offsets[:-1])] = True
    start, end = arrays.find_true_spans(is_first, segments.offsets)
    segment = segment_ids[start]
    return segment, start - segments.offsets[segment], end - segments.offsets[segment]


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Remove duplicate windows from each ``text``. Each pair of ``bounds`` is a range of their start offsets."""
    for batch in batches:
        for rows, (data, offsets) in arrays.iter_text_slices(batch["text"]):
            bounds = batch["bounds"][rows]
            row = np.repeat(
                np.arange(len(bounds)),
                bounds.value_lengths().fill_null(0).to_numpy() // 2,
            )
            start, end = bounds.flatten().to_numpy().reshape(-1, 2).T
            row, start, end = (
                row[start < end],
                start[start < end],
                end[start < end] + length - 1,
            )

            merge_offsets = arrays.run_offsets(
                (row[1:] != row[:-1]) | (start[1:] > end[:-1]), len(row)
            )
            row = row[merge_offsets[:-1]]
            start = start[merge_offsets[:-1]]
            end = end[merge_offsets[1:] - 1]
            span_offsets = np.searchsorted(row, np.arange(len(bounds) + 1))

            edges = np.column_stack([offsets[row] + start, offsets[row] + end]).ravel()
            keep_mask = np.repeat(
                np.arange(len(edges) + 1) % 2 == 0,
                np.diff(edges, prepend=0, append=len(data)),
            )
            deduped = arrays.TextBuffer(
                data[keep_mask],
                offsets - arrays.counts_to_offsets(end - start)[span_offsets],
            )
            removed_spans = arrays.to_list_array(
                pa.StructArray.from_arrays([start, end], ["start", "end"]), span_offsets
            )
            columns = [
                batch["doc_id"][rows],
                np.diff(offsets),
                removed_spans,
                arrays.to_binary_array(deduped),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_bytes", "removed", "kept"]
            )
