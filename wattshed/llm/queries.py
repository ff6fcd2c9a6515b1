"""Jobs that run each corpus operator on a directory of tables, using the standard corpus settings.

Each job returns a report with one row per document. Texts are reported as digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from wattshed.functions.sql import is_in
from wattshed.llm.additive_model import AdditiveModel
from wattshed.llm.corpus import read_benchmark, read_documents, read_labels
from wattshed.llm.decontamination import flag_contaminated
from wattshed.llm.host_rules import RULES, score_hosts
from wattshed.llm.jaccard_join import jaccard_components
from wattshed.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from wattshed.llm.mixing import plan_mix, assign_cyclic_weights
from wattshed.llm.quality_classifier import score_quality, train_quality_model
from wattshed.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    build_training_samples,
    train_randomness_model,
)
from wattshed.llm.sharding import assign_shards
from wattshed.llm.substring_dedup import remove_duplicate_substrings
from wattshed.llm.toxicity import flag_toxic, train_toxicity_model

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
SHARDS = 40
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.7

# Holdout sets: these documents' labels are excluded from training so that classifier accuracy can be evaluated.
QUALITY_HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
TOXICITY_HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def build_default_mix_plan(docs: DataFrame) -> DataFrame:
    """Build a mix plan with round-robin source weights of 3, 1 and 2 and a budget of 1.5x the corpus word count."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=MIX_BUDGET,
        max_copies=MAX_COPIES,
    )


def train_default_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labels outside the holdout set."""
    labels = (
        read_labels(spark, data_dir)
        .where(f"NOT {QUALITY_HOLDOUT_FILTER}")
        .selectExpr("doc_id", "quality AS label")
    )
    return train_quality_model(read_documents(spark, data_dir), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the default mix (``taken``), including repeats."""
    plan = build_default_mix_plan(read_documents(spark, data_dir))
    sampled_words_sql = "size * copies AS taken"
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words_sql,
        "source",
        "rate",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and matched word count."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "contaminated",
        "aggregate(leaks.matched_words, 0L, (total, words) -> total + words) AS matched_words",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot in a 40-shard layout.

    The sharding strategy (``law``) balances shards by bytes. Adding a shard would move every boundary, so
    ``grown_shard`` is null.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    sharded = assign_shards(
        docs.withColumn("text_crc32", expr("crc32(coalesce(text, ''))")), shards=SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts by kind, all ``spans``, and a digest of the pattern-matched spans."""
    docs = read_documents(spark, data_dir)
    findings = find_secrets(docs, train_randomness_model(build_training_samples(docs)))

    def count_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans_sql: str) -> Column:
        return expr(
            f"array_join(transform({spans_sql}, span -> concat(span.kind, ':', span.start, ':', span.end)), ',')"
        )

    digest = sha2(
        format_spans(f"filter(spans, span -> {is_in('span.kind', PATTERNS)})"), 256
    ).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
        count_spans("random"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component, using 3-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_components(read_documents(spark, data_dir), width=3, threshold=0.9)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's component and near-duplicate count, using 5-word shingles and a threshold of 0.8."""
    return jaccard_components(read_documents(spark, data_dir), count_links=True)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using its source as the host.

    ``base_failed`` flags documents that are too short or repetitive.
    """
    return score_hosts(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{RULES['too_short']} OR {RULES['repetitive']} AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of lines duplicated from earlier documents and a digest of the remaining text."""
    docs = read_documents(spark, data_dir)
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256", "keep_runs"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as duplicate substrings (100+ bytes) and a digest of the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted probability of being labelled high quality."""
    scored = score_quality(
        read_documents(spark, data_dir), train_default_quality_model(spark, data_dir)
    )
    prediction_sql = f"int(score >= {MIN_QUALITY}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{QUALITY_HOLDOUT_FILTER} AS held_out", "score", prediction_sql
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted probability of being labelled toxic.

    ``predicted`` uses a global threshold, while ``flagged`` uses a per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    labels = (
        read_labels(spark, data_dir)
        .where(f"NOT {TOXICITY_HOLDOUT_FILTER}")
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = flag_toxic(
        docs, train_toxicity_model(docs, labels), labels, default=MIN_TOXICITY
    )
    prediction_sql = f"int(score >= {MIN_TOXICITY}D) AS predicted"
    return scored.selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT_FILTER} AS held_out",
        "score",
        prediction_sql,
        "threshold",
        "flagged",
    )
