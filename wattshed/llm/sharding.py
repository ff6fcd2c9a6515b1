"""Partition documents into shards of nearly equal byte size, using a k-d tree over their metadata.

Each node is split along its widest dimension at the byte-weighted median, and each leaf is a shard. A shard therefore
holds few sources, few languages and a narrow range of lengths, so readers that filter on these can skip most shards.
Medians are exact and computed from histograms: building the tree shuffles no rows and keeps only a few numbers of
state per shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rank, row_number, struct, xxhash64

from wattshed.llm.steps import constant_sql, checkpoint
from wattshed.operators.shaping import with_computed_once

# Bytes stored per document in addition to its text.
ROW_OVERHEAD_BYTES = 16

# Numeric SQL expressions. Categorical columns have no natural distance, so they are hashed.
DIMENSIONS = ("hash(source)", "hash(lang)", "log1p(octet_length(text))")

# The split key packs a row's position in the node's range (high bits) and a random tiebreaker (low bits).
_PLACE_BITS, _DRAW_BITS = 20, 42
_MAX_KEY = 2 ** (_PLACE_BITS + _DRAW_BITS) - 1

# Histogram bins per pass, shared by all nodes of a level, and the minimum per node.
_BINS, _MIN_BINS_PER_NODE = 16_384, 16

# Shards are sub-partitioned into lanes for slot numbering: minimum total lane count and maximum bytes per lane.
_MIN_LANES, _LANE_BYTES = 2_048, 64 * 1024**2


@dataclass
class Split:
    """A node's split rule: rows whose key along ``dimension`` exceeds ``cut`` go right. By default all rows go left."""

    dimension: int = 0
    low: float = 0.0
    scale: float = 0.0
    cut: int = _MAX_KEY


def assign_shards(
    docs: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int = 1024**3,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add each document's ``size`` in bytes, ``shard`` and ``slot`` (a contiguous, 0-based index within the shard).

    Nodes are split until the leaves reach ``target_bytes``, or into exactly ``shards`` leaves if given; a node with
    an odd number of leaves is split proportionally. Shard sizes differ from the mean by at most about one document.
    Slot order is pseudorandom and deterministic across runs.

    Every row is assigned, including those with a null or duplicate id. Null text counts as zero bytes, and a null or
    non-finite dimension counts as 0. Ties in metadata are broken by a hash of id and text, so only exact duplicates
    must share a shard. Documents are never split, so some shards stay empty if documents are too few or too long.
    Empty input returns no rows. Input columns with the same name as an output column are replaced.
    """
    if (shards is not None and shards < 1) or target_bytes < 1 or not dimensions:
        raise ValueError(
            "Sharding needs at least one shard, one byte per shard and one dimension."
        )
    input_cols = [
        docs[index]
        for index, name in enumerate(docs.columns)
        if name.lower() not in ("size", "shard", "slot")
    ]
    coordinates = (
        F.expr(f"IF(abs(double({expr})) < 1e300D, double({expr}), 0D)")
        for expr in dimensions
    )
    docs_with_coords = docs.select(
        struct(*input_cols).alias("row"),
        F.expr(
            f"bigint(coalesce(octet_length(text), 0)) + {ROW_OVERHEAD_BYTES} AS size"
        ),
        F.expr(
            f"shiftrightunsigned(xxhash64(doc_id, text), {64 - _DRAW_BITS}) AS draw"
        ),
        array(*coordinates).alias("coordinates"),
    )
    points = checkpoint(docs_with_coords.drop("row"))
    total_bytes = points.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    levels, shard_by_node = _build_kd_tree(points, shards, len(dimensions))

    n_lanes = math.ceil(max(_MIN_LANES, total_bytes / _LANE_BYTES) / shards)
    key_cols = {
        "shard": F.expr(f"{constant_sql(shard_by_node, 'array<int>')}[node]"),
        "lane": col("draw") % n_lanes,
    }
    lane_counts = (
        _assign_nodes(points, levels).withColumns(key_cols).groupBy(*key_cols).count()
    )
    return _with_slots(
        _assign_nodes(docs_with_coords, levels).withColumns(key_cols), lane_counts
    ).select("row.*", "size", "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _with_slots(df: DataFrame, lane_counts: DataFrame) -> DataFrame:
    """Add ``slot``: the row's index within its lane, offset by the row counts of the shard's preceding lanes."""
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    df = df.join(
        lane_counts.select("shard", "lane", lane_offset.alias("first_slot")),
        ["shard", "lane"],
    )

    # Number duplicate rows so that they hash differently and don't end up in adjacent slots.
    lane_window = Window.partitionBy("shard", "lane")
    draw_window = lane_window.orderBy("draw", "row.doc_id")
    df = df.withColumn(
        "copy", row_number().over(draw_window) - rank().over(draw_window)
    )
    slot_window = lane_window.orderBy(xxhash64("draw", "copy"), "row.doc_id")
    return df.withColumn("slot", col("first_slot") + row_number().over(slot_window) - 1)


def _build_kd_tree(
    points: DataFrame, shards: int, n_dimensions: int
) -> tuple[list[list[Split]], list[int]]:
    """Return the splits for each level and the shard of each leaf node. Node n has children 2n and 2n + 1."""
    levels: list[list[Split]] = []
    nodes, root_box = [range(shards)], None
    while any(len(leaves) > 1 for leaves in nodes):
        boxes = [
            box
            for box in _compute_bounding_boxes(points, levels, n_dimensions)
            if len(nodes[box.node]) > 1
        ]
        if not boxes:
            break
        root_box = root_box or boxes[0]
        splits = [Split() for _ in nodes]
        for box in boxes:
            splits[box.node] = _split_widest_dimension(box, root_box)
        byte_targets = {
            box.node: box.bytes * (len(nodes[box.node]) // 2) / len(nodes[box.node])
            for box in boxes
        }
        keyed_points = _with_split_key(_assign_nodes(points, levels), splits)
        for node_id, cut in _find_weighted_cuts(
            keyed_points, byte_targets, len(nodes)
        ).items():
            splits[node_id].cut = cut
        levels.append(splits)
        nodes = [half for leaves in nodes for half in _split_in_half(leaves)]
    return levels, [leaves.start for leaves in nodes]


def _split_in_half(leaves: range) -> tuple[range, range]:
    middle = max(1, len(leaves) // 2)
    return leaves[:middle], leaves[middle:]


def _compute_bounding_boxes(
    points: DataFrame, levels: list[list[Split]], n_dimensions: int
) -> list[Row]:
    """Return the total ``bytes`` and coordinate bounds (``lows``, ``highs``) of each non-empty ``node``."""
    coordinates = [col("coordinates")[dimension] for dimension in range(n_dimensions)]
    bounds = array(*map(F.min, coordinates)).alias("lows"), array(
        *map(F.max, coordinates)
    ).alias("highs")
    return (
        _assign_nodes(points, levels)
        .groupBy("node")
        .agg(F.sum("size").alias("bytes"), *bounds)
        .collect()
    )


def _split_widest_dimension(box: Row, root_box: Row) -> Split:
    """Return a split along the dimension in which ``box`` spans the largest fraction of the corpus-wide range."""
    widths, root_widths = (
        [high - low for low, high in zip(bbox.lows, bbox.highs)]
        for bbox in (box, root_box)
    )
    widest = max(
        range(len(widths)),
        key=lambda dimension: widths[dimension] / (root_widths[dimension] or 1),
    )
    return Split(
        widest, box.lows[widest], (2**_PLACE_BITS - 1) / max(widths[widest], 1e-290)
    )


def _find_weighted_cuts(
    keyed_points: DataFrame, byte_targets: dict[int, float], n_nodes: int
) -> dict[int, int]:
    """For each node in ``byte_targets``, find the key at which the cumulative size is closest to its target.

    Each pass narrows a node's key range to the histogram bin that contains the target, until one key remains.
    """
    cuts, remaining_bytes = {}, dict(byte_targets)
    key_ranges = dict.fromkeys(byte_targets, (0, _MAX_KEY))
    while key_ranges:
        n_bins = max(_MIN_BINS_PER_NODE, _BINS // len(key_ranges))
        bounds = constant_sql(
            [key_ranges.get(node_id) for node_id in range(n_nodes)],
            "array<array<bigint>>",
        )
        in_range = keyed_points.withColumn("bounds", F.expr(f"{bounds}[node]")).where(
            "key BETWEEN bounds[0] AND bounds[1]"
        )
        binned = in_range.groupBy(
            "node",
            F.expr(f"(key - bounds[0]) DIV ((bounds[1] - bounds[0]) DIV {n_bins} + 1)"),
        )
        histogram = binned.agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("bytes"),
        )
        for node_id, node_bins in groupby(
            sorted(histogram.collect()), lambda row: row[0]
        ):
            for _, _, low, high, bin_bytes in node_bins:
                if bin_bytes > remaining_bytes[node_id]:
                    break
                remaining_bytes[node_id] -= bin_bytes
            key_ranges[node_id] = (low, high)
            if low == high:
                cuts[node_id] = (
                    low if 2 * remaining_bytes[node_id] >= bin_bytes else low - 1
                )
                del key_ranges[node_id]
    return cuts


def _with_split_key(df: DataFrame, splits: list[Split]) -> DataFrame:
    """Add the ``split`` of each row's node, and the row's ``key`` along that split's dimension."""
    splits_sql = constant_sql(
        list(map(asdict, splits)),
        "array<struct<dimension: int, low: double, scale: double, cut: long>>",
    )
    position_sql = "bigint((coordinates[split.dimension] - split.low) * split.scale)"
    key = F.expr(f"shiftleft({position_sql}, {_DRAW_BITS}) + draw")
    return df.withColumn("split", F.expr(f"{splits_sql}[node]")).withColumn("key", key)


def _assign_nodes(df: DataFrame, levels: list[list[Split]]) -> DataFrame:
    """Add the ``node`` that each row reaches after traversing all ``levels``."""
    df = df.withColumn("node", lit(0))
    for splits in levels:
        df = with_computed_once(
            _with_split_key(df, splits), "node", "2 * node + int(key > split.cut)"
        )
    return df
