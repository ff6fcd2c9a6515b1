"""Distributed set similarity self-join, using one small inverted index per tile.

Uses prefix filtering: two similar sets must share one of their rarest tokens. A token's leader is the smallest set
with that token in its prefix, and each set is assigned to the neighbourhoods of its few leaders. Neighbourhoods are
partitioned into blocks, and each tile of one or two blocks is searched with :mod:`~wattshed.llm.divide_skip`. A tile
returns one row per set rather than per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from wattshed.llm.divide_skip import InvertedIndex
from wattshed.llm.steps import (
    aggregate_group_totals,
    checkpoint_narrow,
    with_group_totals,
)

# Each set counts as at least this many tokens when sizing blocks, which bounds the number of sets per block.
_MIN_LOAD = 1_000

_LINKS_SCHEMA = "leader long, node long, root long, linked_weight long"


def min_overlap(size_col: str, threshold: Fraction) -> Column:
    """Return the minimum number of tokens a set of size ``size_col`` must share with any similar set."""
    return expr(
        f"({size_col} * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def find_similarity_links(
    sets: DataFrame, threshold: Fraction, *, count_links: bool, block_tokens: int
) -> DataFrame:
    """Return (``node``, ``root``) edges that together connect all similar sets.

    ``sets`` has the columns ``node``, ``size``, ``weight`` and ``tokens`` (those shared with other sets, rarest first).

    With ``count_links``, every similar pair is visited exactly once, and a node's ``linked_weight`` values sum to the
    total weight of its matches. This is quadratic in the size of a near-duplicate cluster. Without it, a large
    neighbourhood is first searched from a single seed block. Sets connected in that pass need no pairwise comparison,
    so such a cluster takes linear time, and only the remaining sets are searched against all others.
    """
    members = _build_neighbourhoods(sets, threshold, block_tokens)
    search = partial(
        _search_neighbourhoods, sets, threshold=threshold, count_links=count_links
    )
    if count_links:
        return search(members.withColumn("n_searching", col("n_blocks")))

    seed_links = search(members.withColumn("n_searching", lit(1)))
    non_seeds = members.where("block > 0")
    if non_seeds.isEmpty():
        return seed_links
    root_counts = seed_links.groupBy("leader", "root").count()
    top_roots = aggregate_group_totals(
        root_counts, "leader", F.max(struct("count", "root"))["root"].alias("root")
    )
    connected = seed_links.join(top_roots, ["leader", "root"]).select(
        "leader", "node", "root"
    )
    non_seeds = checkpoint_narrow(
        non_seeds.join(connected, ["leader", "node"], "left").withColumn(
            "outside", isnull("root")
        )
    )
    if non_seeds.where("outside").isEmpty():
        return seed_links

    # Reassign sets outside the largest component to new blocks, numbered before the existing ones.
    n_searching = expr(
        f"ceil(sum(IF(outside, load, 0)) / {block_tokens}) AS n_searching"
    )
    block = expr(
        "IF(outside, pmod(xxhash64('outside', node), n_searching), n_searching + block)"
    )
    second_pass = with_group_totals(non_seeds, "leader", n_searching).where(
        "n_searching > 0"
    )
    return seed_links.union(
        search(
            second_pass.withColumns(
                {"block": block, "n_blocks": expr("n_searching + n_blocks")}
            )
        )
    )


def _build_neighbourhoods(
    sets: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Return one row per (``leader``, ``node``) with its ``load``, ``earlier`` leaders, ``block`` and ``n_blocks``."""
    prefix = F.slice(
        "tokens", 1, (size("tokens") - min_overlap("size", threshold) + 1).cast("int")
    )
    load = greatest(size("tokens"), lit(_MIN_LOAD))
    postings = sets.select("node", load.alias("load"), explode(prefix).alias("token"))
    by_node = (
        with_group_totals(postings, "token", F.min("node").alias("leader"))
        .where("count > 1")
        .groupBy("node", "load")
    )
    members = checkpoint_narrow(
        by_node.agg(sort_array(collect_set("leader")).alias("leaders"))
        .selectExpr("*", "posexplode(leaders) AS (rank, leader)")
        .selectExpr("leader", "node", "load", "slice(leaders, 1, rank) AS earlier")
    )
    with_n_blocks = with_group_totals(
        members, "leader", ceil(F.sum("load") / block_tokens).alias("n_blocks")
    )
    return checkpoint_narrow(
        with_n_blocks.withColumn("block", expr("pmod(xxhash64(node), n_blocks)")).drop(
            "count"
        )
    )


def _search_neighbourhoods(
    sets: DataFrame, members: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Search each of a neighbourhood's first ``n_searching`` blocks against itself and all later blocks."""
    partner_blocks = expr(
        "explode(sequence(0L, IF(block < n_searching, n_blocks, n_searching) - 1))"
    )
    tile_members = (
        members.join(sets, "node")
        .withColumn("partner", partner_blocks)
        .selectExpr(
            "leader",
            "least(block, partner) AS one",
            "greatest(block, partner) AS other",
            "struct(block, node, size, weight, earlier, tokens) AS member",
        )
    )
    tile_keys = ["leader", "one", "other"]
    tiles = (
        tile_members.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(sort_array(collect_list("member")).alias("members"))
    )
    return checkpoint_narrow(
        tiles.mapInArrow(
            partial(_search_tiles, threshold=threshold, count_links=count_links),
            _LINKS_SCHEMA,
        )
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, count_links: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        counts = batch["members"].value_lengths().to_numpy()
        nodes = members.field("node").to_numpy()
        roots, linked_weights = np.empty((2, len(nodes)), np.int64)
        tiles = zip(
            pairwise([0, *np.cumsum(counts)]),
            batch["one"].to_pylist(),
            batch["other"].to_pylist(),
        )
        for (start, end), left_block, right_block in tiles:
            labels, linked_weights[start:end] = _search_tile(
                members[start:end], left_block, right_block, threshold, count_links
            )
            roots[start:end] = nodes[start + labels]
        columns = [
            np.repeat(batch["leader"].to_numpy(), counts),
            nodes,
            roots,
            linked_weights,
        ]
        yield pa.record_batch(
            columns, names=["leader", "node", "root", "linked_weight"]
        ).filter(linked_weights > 0)


def _search_tile(
    members: pa.StructArray,
    left_block: int,
    right_block: int,
    threshold: Fraction,
    count_links: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Match each member of ``left_block`` against the later members of the tile.

    With ``count_links``, a pair is compared only in the tile of its blocks under its first common leader. Otherwise,
    members that are already connected are skipped.

    Returns each member's component label (the lowest index in its component) and the total weight of its matches.
    """
    blocks, sizes, weights = (
        members.field(name).to_numpy() for name in ("block", "size", "weight")
    )
    token_index = _index(members.field("tokens"))
    earlier_leader_index = _index(members.field("earlier")) if count_links else None
    labels = np.arange(len(members))
    linked_weights = np.zeros(len(members), np.int64)
    for query in np.flatnonzero(blocks[:-1] == left_block):
        min_overlaps = -(
            -(sizes + sizes[query])
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        eligible = min_overlaps <= np.minimum(sizes, sizes[query])
        eligible[: query + 1] = False
        if count_links:
            eligible[blocks != right_block] = eligible[
                earlier_leader_index.sharing(query)
            ] = False
        else:
            eligible[labels == labels[query]] = False
        if not eligible.any():
            continue
        candidates, overlaps = token_index.search(
            query, int(min_overlaps[eligible].min()), eligible
        )
        matches = candidates[overlaps >= min_overlaps[candidates]]
        linked_weights[matches] += weights[query]
        linked_weights[query] += weights[matches].sum()
        merge_mask = np.zeros(len(members), bool)
        merge_mask[labels[query]] = merge_mask[labels[matches]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
    return labels, linked_weights


def _index(lists: pa.ListArray) -> InvertedIndex:
    offsets = lists.offsets.to_numpy()
    return InvertedIndex(lists.flatten().to_numpy(), offsets - offsets[0])
