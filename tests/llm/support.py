"""Helpers for building small test corpora for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from importlib import resources
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit

from tests.support import assert_same_rows
from wattshed.llm.corpus import read_documents, read_labels
from wattshed.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    size count score label draw node lane shard slot row key split copies rate target weight origin units set_id tokens
    component_id n_shingles hashes high low first stripe n_lines keep_runs group start end bytes runs bounds host words
    lines kept spans matches match id position width slots item_id leaks contaminated threshold features _range
""".split()

_SYLLABLES = ("ba", "ko", "mi", "tu", "re", "san", "el", "di", "on", "ler")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\f",
    "one",
    "ONE",
    "Éa éa",
    "\x00",
    "a b c",
    "😀 汉字 😀",
    "x" * 5000,
]


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create documents with sequential IDs starting at 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts)
    ]
    return make_documents(spark, rows)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            name: create_map(lit("unrelated"), lit(1))
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Return ``docs`` plus an exact duplicate, a null-text copy and a null-ID copy of each row."""
    null_text_df, null_id_df = (
        docs.withColumn(name, lit(None)) for name in ("text", "doc_id")
    )
    return docs.union(docs).union(null_text_df).union(null_id_df)


def make_edge_case_corpus(
    spark: SparkSession, texts: Iterable[str | None], sources: Sequence = ("web",)
) -> DataFrame:
    """Extend :func:`make_corpus` with duplicate IDs, null IDs and conflicting column names."""
    return with_conflicting_columns(
        with_duplicate_and_null_ids(make_corpus(spark, texts, sources))
    )


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate pronounceable pseudo-words with a skewed frequency distribution."""

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(_SYLLABLES[int(digit)] for digit in str(word_id))

    return " ".join(generate_word() for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``df`` matches the named reference SQL query on every column the query returns."""
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(
        (resources.files("wattshed.llm") / "sql" / f"{query_name}.sql").read_text()
    )
    assert_same_rows(df.select(*expected.columns).collect(), expected.fetchall())


def copy_with_altered_metadata(
    spark: SparkSession, data_dir: str, output_dir: Path, holdout_filter: str
) -> str:
    """Copy the tables, swapping ``lang`` and ``source`` and flipping labels of rows matching ``holdout_filter``."""
    docs = read_documents(spark, data_dir).withColumns(
        {"lang": col("source"), "source": col("lang")}
    )
    docs.repartition(3).write.parquet(f"{output_dir}/documents.parquet")
    flipped_labels = {
        name: expr(f"IF({holdout_filter}, 1 - {name}, {name})")
        for name in ("quality", "toxic")
    }
    read_labels(spark, data_dir).withColumns(flipped_labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)
