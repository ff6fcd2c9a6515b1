"""Corpus table readers, and the word and document definitions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct

from wattshed.functions.sql import literal
from wattshed.llm.steps import sample_by_id, checkpoint, checkpoint_narrow
from wattshed.sources.tables import get_source_path

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# SQL expressions for a document's text, words and lines. Null text is treated as empty.
TEXT = "coalesce(text, '')"
WORDS = f"regexp_extract_all({TEXT}, {literal(WORD)}, 0)"
LINES = f"split({TEXT}, '\\n', -1)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(get_source_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(get_source_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not appear in training data: ``item_id`` and ``text``."""
    return spark.read.parquet(get_source_path(data_dir, "benchmark"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` on ``doc_id``, for operators whose output is keyed by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the lexicographically greatest
    text is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs_with_id
    rows = docs_with_id.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.groupBy("doc_id").agg(
        expr("max_by(row, struct(row.text, to_json(row))) AS row")
    )
    return checkpoint(deduplicated.select("row.*"))


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` to a narrow ``results`` DataFrame with one row per ``doc_id``.

    ``results`` grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Null labels are ignored, and conflicts resolve to 1."""
    valid_labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(expr("max(int(int(label) > 0)) AS label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents labelled by :func:`resolve_labels`: ``doc_id``, ``text``, ``label``, ``draw``."""
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    matched_labels = checkpoint_narrow(
        resolve_labels(labels).join(texts, "doc_id", "left_semi")
    )
    return texts.join(broadcast(sample_by_id(matched_labels, max_rows)), "doc_id")
