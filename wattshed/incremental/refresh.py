"""Incrementally refresh a derived table by rebuilding only the partitions whose input has changed.

A digest of each partition's input is committed with the table's data. A scheduled refresh therefore skips
unchanged months, and a run interrupted between two layers is completed by the next run.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from hashlib import sha1

from pyspark.sql import DataFrame

from wattshed.operators.compare import fingerprint
from wattshed.storage import Batch, Contents, Layout, Partition, Table

# Maps each partition to a value that changes whenever its input does, such as a version or checksum.
PartitionStates = Mapping[Partition, object]

_WRITER = "inputs"


def compute_partition_checksums(df: DataFrame, layout: Layout) -> PartitionStates:
    """Compute a checksum of ``df`` for each partition of ``layout``. Requires a scan but no shuffle."""
    return fingerprint(df, layout.partition_value()).sections


def filter_to_partitions(
    df: DataFrame, layout: Layout, partitions: Collection[Partition] | None
) -> DataFrame:
    """Filter ``df`` to the given ``partitions`` of ``layout``, or return all rows if ``partitions`` is None."""
    if partitions is None:
        return df
    partition_expr = layout.partition_value()
    non_null_values = [partition for partition in partitions if partition is not None]
    return df.where(
        partition_expr.isin(non_null_values) | partition_expr.isNull()
        if None in partitions
        else partition_expr.isin(non_null_values)
    )


def refresh(
    target: Table,
    layout: Layout,
    input_states: PartitionStates,
    compute: Callable[[Collection[Partition] | None], DataFrame],
    *,
    by_partition: bool = True,
    full: bool = False,
) -> Table:
    """Recompute and overwrite the partitions whose ``input_states`` differ from the recorded ones.

    ``compute`` receives the stale partitions, or None for a full refresh. A full refresh runs if ``full`` is set,
    if another writer has since modified the table, or if a state differs and ``by_partition`` is false.
    """
    digests = {
        partition: sha1(repr(state).encode()).hexdigest()
        for partition, state in input_states.items()
    }
    version = target.version()
    last_batch = target.last_batch(_WRITER)
    batch = Batch(_WRITER, version + 1, json.dumps(list(digests.items())))
    if (
        not full
        and last_batch
        and last_batch.number == version
        and target.layout == layout
    ):
        stale_partitions = {
            partition
            for partition, _ in digests.items()
            ^ dict(json.loads(last_batch.position)).items()
        }
        if not stale_partitions:
            return target
        if by_partition:
            return target.replace_partitions(
                compute(stale_partitions), stale_partitions, batch
            )
    return target.set_contents(Contents(compute(None), layout, [batch]))
