"""Detect credentials in text using known patterns and a randomness score.

Two first-order character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is reported if it is much more likely under the random model, which catches keys
in formats that no pattern covers.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wattshed.functions.sql import let, literal
from wattshed.llm.corpus import TEXT
from wattshed.llm.steps import constant_sql, sample_by_id

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Known secret formats by kind: a regex, and a SQL predicate that ``match`` must satisfy to be reported.
PATTERNS = {
    "assign": (
        _ASSIGNMENT,
        f"length(regexp_extract(match, {literal(_ASSIGNMENT)}, 2)) >= 6",
    ),
    "access": ("AKIA[A-Z0-9]{16,}", "true"),
    "hex": ("[0-9a-f]{24,}", "true"),
}

# Characters allowed in scored tokens: the standard and URL-safe base64 alphabets.
ALPHABET = ascii_letters + digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# SQL expressions that format three words in common identifier styles, and a digest in common key encodings.
_IDENTIFIER_STYLES = (
    "concat(words[0], initcap(words[1]), initcap(words[2]))",
    "array_join(words, '_')",
    "upper(array_join(words, '_'))",
    "array_join(words, '-')",
    "array_join(words, '/')",
)
_KEY_STYLES = (
    "digest",
    "upper(digest)",
    "base64(unhex(digest))",
    "translate(base64(unhex(digest)), '+/', '-_')",
    "upper(translate(base64(unhex(digest)), '+/', ''))",
    "lower(translate(base64(unhex(digest)), '+/', ''))",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of character transitions, indexed by the previous and next ASCII code."""

    log_ratios: list[list[float]]

    def score(self, token_sql: str) -> str:
        """Build SQL for a token's mean log-likelihood ratio per bigram, in nats. Positive means likely random."""
        total_sql = "aggregate(steps, 0D, (total, step) -> total + coalesce(get(get(ratios, step.before), step.after), 0))"
        mean_sql = let(
            "steps",
            _char_bigrams_sql(token_sql),
            f"{total_sql} / greatest(size(steps), 1)",
        )
        return let(
            "ratios", constant_sql(self.log_ratios, "array<array<double>>"), mean_sql
        )


def train_randomness_model(
    samples: DataFrame, *, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit both Markov models from the bigram counts in ``samples``, which has ``token`` and ``is_secret`` columns.

    Rows containing nulls are ignored. If either class has no samples, the model detects nothing.
    """
    bigrams = samples.selectExpr(
        "is_secret", f"inline({_char_bigrams_sql('token')})"
    ).where("greatest(before, after) < 128")
    counts = Counter(
        {
            tuple(key): n
            for *key, n in bigrams.dropna().groupBy(*bigrams.columns).count().collect()
        }
    )
    codes = [ord(character) for character in ALPHABET]

    def compute_log_probs(is_secret: bool, prev_code: int) -> list[float]:
        smoothed_counts = [
            counts[is_secret, prev_code, next_code] + smoothing for next_code in codes
        ]
        total = sum(smoothed_counts)
        return [math.log(count / total) for count in smoothed_counts]

    log_ratios = [[0.0] * 128 for _ in range(128)]
    if {is_secret for is_secret, _, _ in counts} == {True, False}:
        for prev_code in codes:
            class_log_probs = compute_log_probs(True, prev_code), compute_log_probs(
                False, prev_code
            )
            for next_code, secret_log_prob, identifier_log_prob in zip(
                codes, *class_log_probs
            ):
                log_ratios[prev_code][next_code] = round(
                    secret_log_prob - identifier_log_prob, 3
                )
    return RandomnessModel(log_ratios)


def build_training_samples(docs: DataFrame, *, max_documents: int = 300) -> DataFrame:
    """Generate synthetic labelled samples for an unlabelled corpus from at most ``max_documents`` random documents.

    Negative samples are identifiers built from three consecutive words or numbers, so they reflect the corpus's
    languages. Each is paired with a positive sample: a cryptographic digest in a common key encoding.
    """
    sampled_ids = sample_by_id(docs.select("doc_id"), max_documents)
    texts = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    word_regex = r"\b(?:[a-z]+|[0-9]+)\b"
    phrases_sql = f"regexp_extract_all(lower(text), {literal(rf'{word_regex}[ ,.]+{word_regex}[ ,.]+{word_regex}')}, 0)"
    phrases = texts.selectExpr(f"explode({phrases_sql}) AS phrase").selectExpr(
        "split(phrase, '[ ,.]+') AS words",
        "sha1(phrase) AS digest",
        "hash(phrase) AS style",
    )

    def build_sample_sql(styles: tuple[str, ...], is_secret: bool) -> str:
        return f"struct(elt(pmod(style, {len(styles)}) + 1, {', '.join(styles)}) AS token, {is_secret} AS is_secret)"

    return phrases.selectExpr(
        f"inline(array({build_sample_sql(_IDENTIFIER_STYLES, False)}, {build_sample_sql(_KEY_STYLES, True)}))"
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_token_chars: int = 20,
    min_score: float = 0.75,
) -> DataFrame:
    """Scan each full text for secrets and return ``doc_id`` and ``spans``, each with ``kind``, ``start`` and ``end``.

    ``kind`` is a key of :data:`PATTERNS`, or 'random' for a token of at least ``min_token_chars`` characters scoring
    at least ``min_score``. Matches are leftmost and non-overlapping within a kind, but different kinds may overlap.
    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by kind in listed order.

    Returns one row per input row, including rows with null or duplicate ids. A null text has no spans, and empty
    input returns no rows. Other columns are ignored regardless of their names. No shuffle is required.
    """
    random_rule = (
        f"{_TOKEN_CHARACTER}{{{min_token_chars},}}",
        f"{model.score('match')} >= {min_score}D",
    )
    rules = {**PATTERNS, "random": random_rule}
    matches_sql = ", ".join(
        _match_spans_sql(pattern, condition, rank)
        for rank, (pattern, condition) in enumerate(rules.values())
    )
    span_sql = f"struct({constant_sql(list(rules), 'array<string>')}[hit.rank] AS kind, hit.start AS start, hit.end AS end)"
    return docs.selectExpr(
        "doc_id",
        f"transform(sort_array(concat({matches_sql})), hit -> {span_sql}) AS spans",
    )


def _match_spans_sql(pattern: str, condition: str, rank: int) -> str:
    """Build SQL for the spans that match ``pattern`` and satisfy ``condition``.

    Spark doesn't return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """
    gaps_sql = f"slice(split({TEXT}, {literal(pattern)}, -1), 1, size(matches))"
    end_offsets_sql = _prefix_sums_sql(
        f"zip_with({gaps_sql}, matches, (gap, match) -> length(gap) + length(match))",
        "size(matches)",
    )
    span_sql = f"IF({condition}, struct(stop - length(match) AS start, {rank} AS rank, stop AS end), NULL)"
    spans_sql = f"IF(size(matches) = 0, array(), array_compact(zip_with(matches, {end_offsets_sql}, (match, stop) -> {span_sql})))"
    return let(
        "matches", f"regexp_extract_all({TEXT}, {literal(pattern)}, 0)", spans_sql
    )


def _prefix_sums_sql(array_sql: str, length_sql: str) -> str:
    """Build SQL for an array's prefix sums using recursive doubling, since appending per element would be quadratic."""
    doubling_step_sql = "transform(sums, (total, at) -> total + coalesce(get(sums, at - shiftleft(1, round)), 0))"
    return f"aggregate(sequence(0, int(log2({length_sql}))), {array_sql}, (sums, round) -> {doubling_step_sql})"


def _char_bigrams_sql(token_sql: str) -> str:
    """Build SQL for a token's character bigrams, as pairs of character codes."""
    bigrams_sql = "transform(slice(codes, 2, size(codes)), (code, at) -> struct(codes[at] AS before, code AS after))"
    return let(
        "codes",
        f"transform(split({token_sql}, ''), letter -> ascii(letter))",
        bigrams_sql,
    )
