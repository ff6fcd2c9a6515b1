"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Items and documents are normalised to :mod:`~wattshed.llm.templates`, whose windows are hash-joined. Matches at the
same relative offset form an alignment. An alignment is consistent if the item's slot values map one-to-one to the
document's, as they do when the question is still the same. In an inconsistent alignment, only windows with unchanged
values count.

A run is a window made up entirely of slots, so its template matches any table of numbers. A run can therefore seed an
alignment only by matching on values. Matching on its template only extends alignments seeded by literal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    flatten,
    least,
    sort_array,
    struct,
    when,
)

from wattshed.llm import arrays
from wattshed.llm.corpus import deduplicate_by_id
from wattshed.llm.steps import (
    checkpoint,
    checkpoint_narrow,
    align_columns,
    with_group_totals,
)
from wattshed.llm.templates import ENGLISH, Lexicon, Templates, build_templates

# The Bloom filter that prunes corpus windows before the join uses this many bits per benchmark window, capped at
# 32 MB. Beyond the cap the false positive rate rises, but there are never false negatives.
_FILTER_BITS_PER_KEY = 128
_MAX_FILTER_WORDS = 2**22

# Windows occurring more often than this in the benchmark are common. This affects performance only, not results.
_COMMON_WINDOW_THRESHOLD = 16

# Minimum number of literal words, at any distance, to distinguish a partial match with changed values from chance.
_MIN_LITERALS = 2

# ``form`` identifies which of a text's two templates a window came from. Each run is emitted twice: keyed by its
# values, and keyed by its template as an open run.
_WINDOWS_SCHEMA = """
    id long, n_words long, n_terms long, form int, width int, key long,
    position long, first_word long, last_word long, slots array<long>, literals array<long>, open_run boolean
"""
_JOIN_KEY = ["form", "width", "key"]

_KeyPredicate = Callable[[np.ndarray], np.ndarray]


class _BloomFilter(NamedTuple):
    """A Bloom filter that sets two bits of one 64-bit word for each key."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> _BloomFilter:
        size = min(
            _MAX_FILTER_WORDS,
            2 ** (keys.count() * _FILTER_BITS_PER_KEY // 64).bit_length(),
        )
        bits = expr(
            "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))) AS bits"
        )
        nonzero_words = (
            keys.groupBy(expr(f"shiftright(key, 12) & {size - 1} AS word"))
            .agg(bits)
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[(keys >> 12) & (len(self.words) - 1)]
        return (words >> (keys & 63)) & (words >> ((keys >> 6) & 63)) & 1 == 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.7,
    min_item_words: int = 5,
    lexicon: Lexicon = ENGLISH,
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` where the document contains the item, ignoring case and punctuation.

    A leak requires one alignment of at least ``min_words`` words, or alignments that together cover ``min_coverage``
    of the item. The output also includes ``matched_words``, ``coverage`` and a ``reparameterised`` flag. A value may
    be replaced by one with more or fewer words, and then counts as one word of an alignment. ``lexicon`` lists the
    number words and units of the benchmark's language. An item made up entirely of values is matched on those values.

    Items shorter than ``window`` must match in full. Items shorter than ``min_item_words`` are indistinguishable from
    chance and never match, nor do null or empty texts. Both inputs are deduplicated with :func:`deduplicate_by_id`.
    Texts are never truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    items = deduplicate_by_id(benchmark.selectExpr("item_id AS doc_id", "text"))
    # Names can't be detected in an all-lowercase or all-uppercase copy, so also match each item in lowercase.
    case_variants = items.selectExpr(
        "doc_id", "explode(array(text, lower(text))) AS text"
    )
    widths = range(min(min_item_words, window), window + 1)
    all_windows = _extract_windows(
        case_variants, lexicon, widths, lambda keys: np.ones(len(keys), bool)
    )
    widest_windows = all_windows.where(f"width = least(n_terms, {window})").drop(
        "n_terms"
    )
    renames = {
        "id": "item_id",
        "n_words": "item_words",
        "position": "item_position",
        "slots": "item_slots",
    }
    item_windows = checkpoint_narrow(
        widest_windows.distinct().withColumnsRenamed(renames)
    )

    key_filter = docs.sparkSession.sparkContext.broadcast(
        _BloomFilter.of(item_windows).words
    )
    seed_windows = item_windows.where("NOT open_run")
    open_runs = item_windows.where("open_run")
    max_counts = dict(
        seed_windows.groupBy(*_JOIN_KEY).count().groupBy("width").max("count").collect()
    )
    widths = list(max_counts)
    doc_windows = _extract_windows(
        deduplicate_by_id(docs),
        lexicon,
        widths,
        lambda keys: _BloomFilter(key_filter.value).may_hold(keys),
    )
    doc_windows = doc_windows.selectExpr(
        "id AS doc_id", *_JOIN_KEY, "position", "slots"
    )
    has_common = any(count > _COMMON_WINDOW_THRESHOLD for count in max_counts.values())
    has_runs = not open_runs.isEmpty()
    if has_common or has_runs:
        doc_windows = checkpoint(doc_windows)
    if has_common:
        hits = _join_rare_windows_first(
            doc_windows,
            _mark_deferred(item_windows, min_words, min_coverage).where("NOT open_run"),
        )
    else:
        hits = doc_windows.join(seed_windows, _JOIN_KEY)
    if has_runs:
        hits = _extend_hits_over_runs(checkpoint(hits), doc_windows, open_runs)
    matches = _matched_words(hits).withColumn(
        "coverage", col("matched_words") / col("item_words")
    )
    is_leak = (col("longest") >= min_words) | (col("coverage") >= min_coverage)
    return matches.where(is_leak).select(
        "doc_id", "item_id", "matched_words", "coverage", "reparameterised"
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and the ``leaks`` detected by :func:`find_leaks`.

    An empty benchmark flags no documents, and an empty corpus returns no rows.
    """
    docs = deduplicate_by_id(docs)
    leak_list = sort_array(
        collect_list(struct("item_id", "matched_words", "coverage", "reparameterised"))
    )
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy("doc_id")
        .agg(leak_list.alias("leaks"))
    )
    flagged = docs.select("doc_id").join(leaks, "doc_id", "left")
    return flagged.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` detects a benchmark item."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = checkpoint_narrow(
        find_leaks(docs, benchmark, **options).select("doc_id")
    )
    return align_columns(docs, docs.join(contaminated_ids, "doc_id", "left_anti"))


def _extract_windows(
    texts: DataFrame, lexicon: Lexicon, widths: Sequence[int], key_filter: _KeyPredicate
) -> DataFrame:
    """Extract windows of the given ``widths`` from both templates of each text, keeping those that pass ``key_filter``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in arrays.iter_text_slices(batch["text"]):
                for (form, templates), width in product(
                    enumerate(build_templates(chunk, lexicon)), widths
                ):
                    yield _window_batch(
                        batch["id"][rows], templates, form, width, key_filter
                    )

    return texts.selectExpr("bigint(doc_id) AS id", "text").mapInArrow(
        extract_batches, _WINDOWS_SCHEMA
    )


def _window_batch(
    ids: pa.Array,
    templates: Templates,
    form: int,
    width: int,
    key_filter: _KeyPredicate,
) -> pa.RecordBatch:
    keys = templates.window_keys(width)
    run_starts, run_keys = templates.runs(width)
    template_starts = np.flatnonzero(key_filter(keys))
    run_mask = key_filter(run_keys)
    starts = np.concatenate([template_starts, run_starts[run_mask]])
    row = np.searchsorted(templates.offsets, starts, "right") - 1
    text_start = templates.offsets[row]
    text_end = templates.offsets[row + 1]
    word_offsets = templates.word_offsets
    windows = {
        "id": ids.take(row),
        "n_words": word_offsets[text_end] - word_offsets[text_start],
        "n_terms": text_end - text_start,
        "form": np.full(len(starts), form, np.int32),
        "width": np.full(len(starts), width, np.int32),
        "key": np.concatenate([keys[template_starts], run_keys[run_mask]]),
        "position": starts - text_start,
        "first_word": word_offsets[starts] - word_offsets[text_start],
        "last_word": word_offsets[starts + width] - word_offsets[text_start] - 1,
        "slots": templates.slot_values(starts, width),
        "literals": templates.literal_places(starts, width),
        "open_run": np.concatenate(
            [np.isin(template_starts, run_starts), np.zeros(run_mask.sum(), bool)]
        ),
    }
    return pa.record_batch(windows).filter(starts + width <= text_end)


def _mark_deferred(
    item_windows: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Mark each item's most frequent windows as ``deferred``, as long as they cover too few words to form a leak.

    Open runs can extend any alignment, so they rank as the most frequent.
    """
    with_counts = with_group_totals(item_windows, "key").withColumn(
        "count", expr(f"IF(open_run, {2**63 - 1}, count)")
    )
    words = with_counts.withColumn(
        "word", expr("explode(sequence(first_word, last_word))")
    )
    max_counts = words.groupBy("item_id", "item_words", "word").agg(
        F.max("count").alias("level")
    )
    is_leak_sql = f"(level, at) -> at + 1 >= {min_words} OR (at + 1) / item_words >= {min_coverage}D"
    cutoff_sql = f"greatest({_COMMON_WINDOW_THRESHOLD}, array_max(filter(sort_array(collect_list(level), false), {is_leak_sql})))"
    cutoffs = (
        max_counts.groupBy("item_id", "item_words")
        .agg(expr(f"{cutoff_sql} AS cut"))
        .drop("item_words")
    )
    return checkpoint_narrow(
        with_counts.join(cutoffs, "item_id").selectExpr(
            *item_windows.columns, "count > cut AS deferred"
        )
    )


def _join_rare_windows_first(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return all hits for the document-item pairs that share a non-deferred window, as every leak must.

    This avoids a join explosion when many items and documents share boilerplate, such as an opening instruction.
    """
    hits = checkpoint(doc_windows.join(item_windows.where("NOT deferred"), _JOIN_KEY))
    deferred = (
        hits.select("doc_id", "item_id")
        .distinct()
        .join(item_windows.where("deferred"), "item_id")
    )
    return hits.unionByName(deferred.join(doc_windows, ["doc_id", *_JOIN_KEY])).drop(
        "deferred"
    )


def _extend_hits_over_runs(
    hits: DataFrame, doc_windows: DataFrame, open_runs: DataFrame
) -> DataFrame:
    """Extend ``hits`` with the ``open_runs`` that match at the same offset as an alignment with literal words."""
    literal_hits = hits.where("size(literals) > 0")
    alignments = literal_hits.selectExpr(
        "doc_id", "item_id", "form", "position - item_position AS shift"
    ).distinct()
    expected = alignments.join(open_runs, ["item_id", "form"]).withColumn(
        "position", expr("item_position + shift")
    )
    return hits.unionByName(
        expected.drop("shift").join(doc_windows, ["doc_id", "position", *_JOIN_KEY])
    )


def _matched_words(hits: DataFrame) -> DataFrame:
    """Count the words covered by valid windows and the terms in the longest alignment, per document and item."""
    pair_cols = ["doc_id", "item_id", "item_words"]
    window_sql = """struct(
        sequence(item_position, item_position + width - 1) AS terms,
        sequence(first_word, last_word) AS words,
        transform(literals, place -> item_position + place) AS literals,
        arrays_zip(item_slots, slots) AS replacements,
        item_slots = slots AS unchanged)"""
    grouped_hits = hits.groupBy(*pair_cols, "form", expr("position - item_position"))
    alignments = grouped_hits.agg(expr(f"collect_list({window_sql}) AS windows"))

    def flatten_distinct(column: str) -> Column:
        return array_distinct(flatten(column))

    replacements = flatten_distinct("windows.replacements")
    is_one_to_one = F.size(replacements) == least(
        F.size(array_distinct(replacements["item_slots"])),
        F.size(array_distinct(replacements["slots"])),
    )
    unchanged_windows = expr("filter(windows, window -> window.unchanged)")
    is_full_match = F.size(flatten_distinct("windows.words")) == col("item_words")
    is_significant = is_full_match | (
        F.size(flatten_distinct("windows.literals")) >= _MIN_LITERALS
    )
    valid_windows = when(is_one_to_one & is_significant, col("windows")).otherwise(
        unchanged_windows
    )
    validated = alignments.select(
        *pair_cols, unchanged_windows.alias("unchanged"), valid_windows.alias("counted")
    )

    metrics = validated.select(
        *pair_cols,
        flatten_distinct("counted.words").alias("words"),
        F.size(flatten_distinct("counted.words")).alias("length"),
        F.size(flatten_distinct("counted.terms")).alias("terms"),
        F.size(flatten_distinct("unchanged.words")).alias("verbatim"),
    )
    return (
        metrics.withColumn("word", explode("words"))
        .groupBy(*pair_cols)
        .agg(
            count_distinct("word").alias("matched_words"),
            F.max("terms").alias("longest"),
            (F.max("length") > F.max("verbatim")).alias("reparameterised"),
        )
    )
