"""Pack large numbers of small records into binary values to reduce shuffle overhead when grouping them.

An index has one entry for every few bytes of text, so Spark's per-row overhead would dominate the processing cost.
Each task therefore shuffles all its records for a bucket as a single binary value.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wattshed.llm.arrays import (
    TextBuffer,
    to_binary_array,
    find_equal_runs,
    counts_to_offsets,
    stable_argsort,
    to_text_buffer,
)

PACKS_SCHEMA = "bucket long, records binary"

# Target number of records a task holds in memory when packing or unpacking.
_RECORDS_IN_MEMORY = 400_000

# Buckets are hash-partitioned, so using several per partition reduces the skew caused by collisions.
_BUCKETS_PER_PARTITION = 6


def bucket_count(n_records: float, n_partitions: int) -> int:
    """Return the number of buckets to use when shuffling ``n_records`` records into ``n_partitions`` partitions."""
    return max(
        _BUCKETS_PER_PARTITION * n_partitions, math.ceil(n_records / _RECORDS_IN_MEMORY)
    )


def batch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate ``chunks`` of records into batches large enough to pack efficiently."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= _RECORDS_IN_MEMORY:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialise ``records`` (rows of 64-bit integers) into one :data:`PACKS_SCHEMA` row per bucket."""
    order = stable_argsort(bucket_ids)
    starts, counts = find_equal_runs(bucket_ids[order])
    packed = TextBuffer(
        records.take(order, axis=0).ravel().view(np.uint8),
        counts_to_offsets(counts) * records[0].nbytes,
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "records": to_binary_array(packed)}
    )


def unpack(packed: pa.Table, width: int) -> np.ndarray:
    """Deserialise one bucket's records into an integer array with ``width`` columns."""
    return (
        np.concatenate(
            [to_text_buffer(chunk).data for chunk in packed["records"].chunks]
        )
        .view(np.int64)
        .reshape(-1, width)
    )
