"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and licence notices.

Only line hashes are shuffled. The result is one small bitmap per document, which can be stored and applied the next
time the texts are read.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc, expr, first

from wattshed.functions.sql import let, literal
from wattshed.llm.corpus import LINES, WHITE_SPACE, deduplicate_by_id
from wattshed.llm.steps import checkpoint
from wattshed.session import get_shuffle_partitions

# A hash is a hot key once it reaches this fraction of a shuffle partition's lines. Also bounds the number of hot keys.
_HOT_KEY_FRACTION = 0.25

# Expected number of sampled lines for a hash exactly at the hot-key threshold.
_SAMPLED_LINES = 50


def build_keep_bitmaps(docs: DataFrame, *, min_key_chars: int = 10) -> DataFrame:
    """Build a bitmap of lines to keep per document, returning ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    ``keep_runs`` is the run-length encoded bitmap: alternating counts of kept and dropped lines, starting with kept.

    The deduplication key is the line with whitespace trimmed and A-Z lowercased. A key of at least ``min_key_chars``
    code points is kept only in the document with the smallest id, including any repeats within that document.
    Keys are compared by a 128-bit hash. A null or empty text counts as one empty line. Ids are handled as in
    :func:`deduplicate_by_id`. Empty input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    lines_sql = f"split(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '\\n', -1)"
    digest_sql = f"IF(length(key) >= {min_key_chars}, struct(xxhash64(key) AS high, xxhash64(1, key) AS low), NULL)"
    hashes_sql = f"transform({lines_sql}, line -> {let('key', f'btrim(line, {literal(WHITE_SPACE)})', digest_sql)})"
    hashed = checkpoint(
        deduplicate_by_id(docs).selectExpr("doc_id", f"{hashes_sql} AS hashes")
    )

    occurrences = hashed.selectExpr(
        "doc_id", "posexplode(hashes) AS (line_no, hash)"
    ).where("hash IS NOT NULL")
    duplicates = find_duplicate_occurrences(
        occurrences.select("hash.*", "doc_id", "line_no")
    )
    dropped_lines = duplicates.groupBy("doc_id").agg(
        collect_list("line_no").alias("dropped")
    )
    docs_with_drops = hashed.selectExpr("doc_id", "size(hashes) AS n_lines").join(
        dropped_lines, "doc_id", "left"
    )
    return docs_with_drops.withColumn(
        "dropped", expr("coalesce(dropped, array())")
    ).selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
        f"{_run_lengths_sql('dropped', 'n_lines')} AS keep_runs",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``bitmaps`` with a ``text`` column containing each document's kept lines, joined by newlines."""
    keep_mask_sql = "flatten(transform(keep_runs, (length, turn) -> array_repeat(turn % 2 = 0, length)))"
    filtered_text_sql = f"array_join(zip_with({LINES}, {keep_mask_sql}, (line, keep) -> IF(keep, line, NULL)), '\\n')"
    return bitmaps.join(
        deduplicate_by_id(docs).select("doc_id", "text"), "doc_id"
    ).withColumn("text", expr(filtered_text_sql))


def find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each hash outside the first document that contains it.

    Rows are range-partitioned by hash and sorted by document and line, so each hash starts with its first document.
    Hot keys are salted across all partitions to avoid skew, and their first document comes from an aggregation instead.
    """
    n_partitions = get_shuffle_partitions(occurrences.sparkSession)
    hot_occurrences = occurrences.join(
        broadcast(_find_hot_hashes(occurrences, n_partitions)),
        ["high", "low"],
        "left_semi",
    )
    hot_first_docs = checkpoint(
        hot_occurrences.groupBy("high", "low").agg(F.min("doc_id").alias("hot_first"))
    )

    salt = expr(
        f"IF(hot_first IS NULL, 0, pmod(xxhash64(doc_id, line_no), {4 * n_partitions}))"
    )
    salted = occurrences.join(
        broadcast(hot_first_docs), ["high", "low"], "left"
    ).withColumn("stripe", salt)
    window = Window.partitionBy("high", "low", "stripe").orderBy("doc_id", "line_no")
    first_doc_id = first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_first_doc = salted.repartitionByRange("high", "low", "stripe").withColumn(
        "first", first_doc_id
    )
    return with_first_doc.where("doc_id > coalesce(hot_first, first)")


def _find_hot_hashes(occurrences: DataFrame, n_partitions: int) -> DataFrame:
    """Find up to ``2 * n_partitions / _HOT_KEY_FRACTION`` hot keys by sampling. Affects partitioning, not results."""
    max_hot_keys = round(n_partitions / _HOT_KEY_FRACTION)
    sample = occurrences.sample(
        min(1.0, _SAMPLED_LINES * max_hot_keys / max(occurrences.count(), 1)), seed=0
    )
    hot_keys = (
        sample.groupBy("high", "low").count().where(col("count") >= _SAMPLED_LINES)
    )
    return hot_keys.orderBy(desc("count")).limit(2 * max_hot_keys).drop("count")


def _run_lengths_sql(dropped: str, n_lines: str) -> str:
    """Build SQL that run-length encodes a bitmap of ``n_lines`` bits with the ``dropped`` positions unset."""
    transitions_sql = let(
        "next",
        f"transform({dropped}, line_no -> line_no + 1)",
        f"concat(array_except({dropped}, next), array_except(next, {dropped}))",
    )
    run_ends_sql = f"sort_array(array_union({transitions_sql}, array({n_lines})))"
    return let(
        "ends",
        run_ends_sql,
        "transform(ends, (stop, turn) -> stop - coalesce(get(ends, turn - 1), 0))",
    )
