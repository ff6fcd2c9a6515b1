from __future__ import annotations

import random

import pyarrow.parquet
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
    make_documents,
    generate_text,
)
from tests.support import rows_of
from wattshed.llm.corpus import read_labels
from wattshed.llm.host_rules import fit_beta_prior, score_hosts
from wattshed.llm.queries import host_quality
from wattshed.session import create_literal_df

GOOD = generate_text(random.Random(0), 200)
JUNK = "buy now " * 100


def test_report_matches_sql_and_keeps_high_quality_documents(spark, medium_data):
    report = host_quality(spark, medium_data)
    assert_matches_sql(report, medium_data, "text_measures")
    assert report.where("base_failed AND kept").count() == 0
    high_quality_df = report.join(read_labels(spark, medium_data), "doc_id").where(
        "quality = 1 AND NOT base_failed"
    )
    assert high_quality_df.where("kept").count() >= 0.99 * high_quality_df.count()


def test_metrics_match_sql_for_edge_case_and_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c d",
        "a b c A B C",
        "x\n \n \nx\nx \n<#>",
    ]
    texts.append(generate_text(random.Random(1), 150_000))
    pyarrow.parquet.write_table(
        make_corpus(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        host_quality(spark, str(tmp_path)), str(tmp_path), "text_measures"
    )


def test_blocks_host_only_with_sufficient_evidence(spark, without_broadcasts):
    pages = [(f"site{i}", [JUNK] * (i % 5) + [GOOD] * 20) for i in range(60)]
    pages += [
        ("https://WWW.Spam.example/a", [JUNK] * 80),
        ("http://spam.example/b?c", [GOOD] * 10),
    ]
    pages += [("new", [JUNK] * 2 + [GOOD]), (None, [JUNK] * 50 + [GOOD])]
    rows = [(text, "en", source) for source, texts in pages for text in texts]
    scored_df = score_hosts(
        make_documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert len(collect_by_id(scored_df)) == len(rows)
    assert rows_of(scored_df.where("host_blocked").select("host").distinct()) == [
        ("spam.example",)
    ]
    assert scored_df.where("kept").count() == 60 * 20 + 2


def test_fitted_prior_recovers_beta_parameters(spark):
    rng, hosts = random.Random(0), []
    for count in rng.choices([1, 5, 40], k=6000):
        failure_rate = rng.betavariate(2, 8)
        hosts.append((count, sum(rng.random() < failure_rate for _ in range(count))))
    assert fit_beta_prior(
        create_literal_df(spark, hosts, "count long, failed long")
    ) == pytest.approx((2, 8), rel=0.25)


def test_scores_every_edge_case_row(spark):
    docs = make_edge_case_corpus(spark, EDGE_CASE_TEXTS, ["one", None, ""])
    assert rows_of(score_hosts(docs), "kept") == [(False,)] * docs.count()
    assert score_hosts(make_corpus(spark, [])).collect() == []
