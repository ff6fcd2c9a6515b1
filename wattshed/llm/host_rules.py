"""Document quality rules and host-level filtering.

A host that serves mostly low-quality documents is dropped entirely, including pages that pass the rules. Its failure
rate is first shrunk towards the mean across hosts, so a host with little data isn't blocked over a few bad pages.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, size

from wattshed.functions.sql import let, literal
from wattshed.llm.corpus import LINES, TEXT, WORD, WORDS
from wattshed.llm.steps import checkpoint
from wattshed.operators.joins import lookup_join

# SQL failure conditions over a document's text metrics, keyed by rule name.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 70 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

SYMBOL = "[#*$%&|<>]"

# Bounds on the prior strength, in documents. The maximum applies to uniform hosts, the minimum to widely varying ones.
_MAX_PRIOR_STRENGTH = 1000.0
_MIN_PRIOR_STRENGTH = 2.0


class BetaPrior(NamedTuple):
    """A beta prior on a host's failure rate, as pseudo-counts of failed and passed documents."""

    failed: float
    passed: float


def domain_of(column: str) -> str:
    """Build SQL that extracts a URL's lowercase host without 'www.'. Non-URL values are used as the host name."""
    return rf"coalesce(regexp_replace(lower(try_parse_url({column}, 'HOST')), '^www\\.', ''), {column})"


def score_hosts(
    docs: DataFrame,
    *,
    host: str = domain_of("source"),
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's :func:`text_measures` columns, ``failed_rules``, host status and ``kept`` flag.

    ``host_failure_rate`` is the posterior mean of the fraction of the host's documents that fail a rule, and
    ``host_blocked`` is true if it exceeds ``max_failure_rate``. A document is kept if it passes every rule and its
    host isn't blocked.

    Every row is counted and scored, including those with a null or duplicate id. Null text is treated as empty. Rows
    with a null host are unrelated, so they get a null rate and are filtered by the rules alone. Empty input returns
    no rows. Texts are never truncated, and other columns are ignored regardless of their names.
    """
    failures_sql = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    failed_rules = expr(f"CAST(array_compact(array({failures_sql})) AS array<string>)")
    metrics = checkpoint(
        text_measures(docs, f"{host} AS host").withColumn("failed_rules", failed_rules)
    )
    count_aggs = count("*").alias("count"), expr(
        "count_if(size(failed_rules) > 0) AS failed"
    )
    host_counts = checkpoint(
        metrics.where("host IS NOT NULL").groupBy("host").agg(*count_aggs)
    )

    prior = fit_beta_prior(host_counts)
    rate = (col("failed") + prior.failed) / (col("count") + prior.failed + prior.passed)
    host_rates = host_counts.select("host", rate.alias("host_failure_rate"))
    with_rates = lookup_join(metrics, host_rates, ["host"], sizes=host_counts)
    rows = with_rates.unionByName(
        metrics.where("host IS NULL"), allowMissingColumns=True
    )
    is_blocked = coalesce(col("host_failure_rate") > max_failure_rate, lit(False))
    is_kept = ~is_blocked & (size("failed_rules") == 0)
    return rows.select(
        *metrics.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        is_kept.alias("kept"),
    )


def text_measures(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return ``doc_id``, the SQL expressions in ``extra_exprs``, and the text metrics used by the rules.

    ``word_chars`` counts code points in words, and ``n_symbols`` those matching :data:`SYMBOL`. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text.
    """
    lines = f"filter({LINES}, line -> line RLIKE {literal(WORD)})"
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({TEXT}, {literal(SYMBOL)})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("words"),
    }
    fields = ", ".join(f"bigint({value}) AS {name}" for name, value in metrics.items())
    row = let("words", WORDS, let("lines", lines, f"struct({fields})"))
    return docs.selectExpr("doc_id", *extra_exprs, f"inline(array({row}))")


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the failure rates of ``hosts``, using their ``count`` and ``failed`` document totals.

    Uses the method of moments, corrected for sampling variance. Hosts are weighted equally, so a very large one
    doesn't dominate the prior.
    """
    rate = "CAST(failed / count AS decimal(18,12))"
    moments = hosts.selectExpr(
        *(f"double(avg({term}))" for term in (rate, f"{rate} * {rate}", "1BD / count"))
    ).first()
    mean, second_moment, sampling_noise = (moment or 0.0 for moment in moments)
    bernoulli_variance = mean * (1 - mean)
    if bernoulli_variance <= 0 or sampling_noise >= 1:
        strength = _MIN_PRIOR_STRENGTH
    else:
        correlation = (
            (second_moment - mean**2) / bernoulli_variance - sampling_noise
        ) / (1 - sampling_noise)
        strength = max(
            _MIN_PRIOR_STRENGTH, 1 / max(correlation, 1 / (_MAX_PRIOR_STRENGTH + 1)) - 1
        )
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _repeated_word_count_sql(words: str) -> str:
    """Build SQL that counts the words covered by repeated trigrams, sorting them so that duplicates are adjacent."""
    trigram = f"struct(concat_ws(' ', {words}[at], {words}[at + 1], {words}[at + 2]) AS phrase, at AS start)"
    sorted_trigrams = (
        f"sort_array(transform(sequence(0, size({words}) - 3), at -> {trigram}))"
    )
    repeated = "filter(windows, (one, at) -> one.phrase IN (get(windows, at - 1).phrase, get(windows, at + 1).phrase))"
    n_covered = f"size(array_distinct(flatten(transform({repeated}, one -> sequence(one.start, one.start + 2)))))"
    return f"IF(size({words}) < 4, 0, {let('windows', sorted_trigrams, n_covered)})"
