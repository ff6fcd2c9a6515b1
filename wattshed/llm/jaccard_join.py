"""Exact Jaccard similarity self-join of documents on their word shingles.

The join runs a T-occurrence search over an inverted index (:mod:`~wattshed.llm.set_search`). Three preprocessing
steps shrink the index without losing any matches:

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to reach the minimum overlap with any other set. A sample of the
   shingles is enough to prune most of the corpus.
3. Drop shingles that occur in only one set, since they count towards its size but never towards an overlap. Then
   deduplicate the sets that have become identical, such as pages that differ only in a timestamp.

Shingles are compared by a 64-bit hash and whole sets by a 128-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, size

from wattshed.llm import arrays, packing
from wattshed.llm.components import connected_components
from wattshed.llm.corpus import join_by_id, deduplicate_by_id
from wattshed.llm.set_search import find_similarity_links, min_overlap
from wattshed.llm.shingles import build_shingle_sets
from wattshed.llm.steps import (
    checkpoint,
    checkpoint_narrow,
    align_columns,
    with_group_totals,
)
from wattshed.session import get_shuffle_partitions

# Number of shingles to sample per mismatch allowed by the threshold. Affects performance only, not results.
_PROBES_PER_MISS = 2.5

# Sentinel owner for a shingle that occurs in multiple sets. Real owner fingerprints are always odd.
_SHARED = 0


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_tokens: int = 200_000,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a shorter document yields
    one shingle. Two documents are linked if intersection / union is at least ``threshold``, compared using integer
    arithmetic. ``count_links`` adds ``n_links``, the number of other documents each one is linked to.
    ``block_tokens`` limits how many tokens a task indexes at once.

    Null texts and texts without words have no links. Ids are handled as in :func:`deduplicate_by_id`. Empty input
    returns no rows. Texts are never truncated, and other columns are ignored regardless of their names.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles have at least one word, and the threshold lies above 0 and at most at 1."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_id(docs).selectExpr("bigint(doc_id) AS doc_id", "text")
    fingerprints = checkpoint(
        texts.mapInArrow(
            partial(_fingerprint_sets, width=width),
            "doc_id long, size long, high long, low long",
        )
    )
    by_fingerprint = fingerprints.where("size > 0").groupBy("high", "low", "size")
    sets = checkpoint_narrow(
        by_fingerprint.agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )

    candidates = _shared_shingles(
        texts,
        _filter_candidate_sets(texts, sets, width, threshold_ratio),
        width,
        threshold_ratio,
    )
    merged_sets = candidates.groupBy("digest", "size").agg(
        F.min("set_id").alias("node"),
        F.sum("copies").alias("weight"),
        first("tokens").alias("tokens"),
    )
    nodes = checkpoint(merged_sets.withColumn("n_shared", size("tokens")))
    links = find_similarity_links(
        nodes, threshold_ratio, count_links=count_links, block_tokens=block_tokens
    )
    set_components = checkpoint_narrow(
        sets.join(
            _resolve_set_components(candidates, nodes, links, threshold_ratio),
            "set_id",
            "left",
        )
    )

    result = fingerprints.join(
        set_components, ["high", "low", "size"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, set_id, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(n_similar, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each component found by :func:`jaccard_components`."""
    docs = deduplicate_by_id(docs)
    representatives = jaccard_components(docs, width=width, threshold=threshold).where(
        "doc_id = component_id"
    )
    return align_columns(
        docs, join_by_id(docs, representatives.select("doc_id"), "left_semi")
    )


def _fingerprint_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the size of each document's shingle set and the high and low halves of its fingerprint."""
    for batch in batches:
        for rows, texts in arrays.iter_text_slices(batch["text"]):
            sets = build_shingle_sets(texts, width)
            columns = [
                batch["doc_id"][rows],
                np.diff(sets.offsets),
                sets.fingerprints(0),
                sets.fingerprints(1),
            ]
            yield pa.record_batch(columns, names=["doc_id", "size", "high", "low"])


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Prune ``sets`` with too many unique shingles to reach ``threshold``, using a hash-based sample of shingles."""
    sample_fraction = min(1.0, _PROBES_PER_MISS * float(1 - threshold))
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = packing.bucket_count(
        sample_fraction * total_shingles, get_shuffle_partitions(texts.sparkSession)
    )

    def sample_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for rows, text_slice in arrays.iter_text_slices(batch["text"]):
                shingle_sets = build_shingle_sets(text_slice, width)
                sampled_indices = np.flatnonzero(shingle_sets.hashes <= max_hash)
                row_indices = arrays.offsets_to_segment_ids(
                    np.searchsorted(sampled_indices, shingle_sets.offsets)
                )
                owner_columns = (
                    shingle_sets.fingerprints(0)[row_indices] | 1,
                    batch["doc_id"][rows].to_numpy()[row_indices],
                )
                yield np.column_stack(
                    [
                        shingle_sets.hashes[sampled_indices].view(np.int64),
                        *owner_columns,
                    ]
                )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(
            _reduce_by_shingle, packing.batch_records(sample_postings(batches))
        ):
            yield packing.pack(records, records[:, 0] % n_buckets)

    def find_unique_shingle_owners(bucket: pa.Table) -> pa.Table:
        _, owner, doc_id = _reduce_by_shingle(packing.unpack(bucket, 3)).T
        return pa.table({"set_id": doc_id[owner != _SHARED]})

    unique_postings = (
        texts.mapInArrow(pack_postings, packing.PACKS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_unique_shingle_owners, "set_id long")
    )
    sets_with_counts = sets.join(
        unique_postings.groupBy("set_id").count(), "set_id", "left"
    )
    candidates = sets_with_counts.where(
        expr("size - coalesce(count, 0)") >= min_overlap("size", threshold)
    )
    return checkpoint_narrow(candidates.select("set_id", "size", "copies"))


def _reduce_by_shingle(records: np.ndarray) -> np.ndarray:
    """Reduce ``(shingle, owner, doc_id)`` records to one per shingle, keeping the smallest ``doc_id``."""
    shingle, owner, doc_id = records.take(np.argsort(records[:, 0]), axis=0).T
    starts, _ = arrays.find_equal_runs(shingle)
    has_single_owner = np.minimum.reduceat(owner, starts) == np.maximum.reduceat(
        owner, starts
    )
    owners = np.where(has_single_owner, owner[starts], _SHARED)
    return np.column_stack(
        [shingle[starts], owners, np.minimum.reduceat(doc_id, starts)]
    )


def _shared_shingles(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``sets`` that have enough shared shingles to reach ``threshold``.

    Adds ``tokens``, the shared shingles in ascending order of frequency, and ``digest``, a hash of that array.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in arrays.iter_text_slices(batch["text"]):
                hashes, offsets = build_shingle_sets(text_slice, width)
                shingles = arrays.to_list_array(hashes.view(np.int64), offsets)
                yield pa.record_batch(
                    {"set_id": batch["doc_id"][rows], "shingles": shingles}
                )

    candidate_texts = join_by_id(
        texts, sets.selectExpr("set_id AS doc_id"), "left_semi"
    )
    shingled = checkpoint(
        candidate_texts.mapInArrow(shingle_batches, "set_id long, shingles array<long>")
    )
    postings = shingled.selectExpr("set_id", "explode(shingles) AS shingle")
    shared_postings = with_group_totals(postings, "shingle").where("count > 1")
    sorted_tokens = (
        shared_postings.repartition("set_id")
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(struct(count, shingle))).shingle AS tokens"))
    )
    candidates = sets.join(sorted_tokens, "set_id").where(
        size("tokens") >= min_overlap("size", threshold)
    )
    return checkpoint(
        candidates.withColumn(
            "digest", expr("array(xxhash64(tokens), xxhash64(1, tokens))")
        )
    )


def _resolve_set_components(
    candidates: DataFrame, nodes: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each candidate ``set_id`` with its ``component`` and ``n_similar`` (similar documents in other sets).

    Sets merged into one node have the same external neighbours, and either all or none of them link to each other.
    """
    external_counts = links.groupBy("node").agg(
        F.sum("linked_weight").alias("n_outside")
    )
    has_internal_links = expr(
        f"bigint(n_shared) * {threshold.denominator} >= (2 * size - n_shared) * {threshold.numerator}"
    )
    node_stats = (
        nodes.drop("tokens")
        .join(external_counts, "node", "left")
        .withColumn("twins_link", has_internal_links)
    )
    node_components = node_stats.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    return (
        candidates.drop("tokens")
        .join(node_components, ["digest", "size"])
        .selectExpr(
            "set_id",
            "coalesce(n_outside, 0) + IF(twins_link, weight - copies, 0) AS n_similar",
            "IF(n_similar > 0, coalesce(component, node), set_id) AS component",
        )
    )
