"""Language-agnostic text quality features for distinguishing prose from low-quality text."""

from __future__ import annotations

import numpy as np

from wattshed.llm import arrays, tokens

FEATURES = (
    "log_characters",
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "exclamations",
    "spaces",
    "line_feeds",
    "repeated_words",
    "doubled_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
)

_PHRASE_WORDS = 3


def extract_text_features(texts: arrays.TextBuffer) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text, computed on the full text. Ratios with a zero denominator are 0."""
    words = tokens.tokenize(texts)
    characters, offsets = words.characters
    n_characters = np.diff(offsets)
    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    bin_ids = (
        np.repeat(np.arange(len(n_words)) * tokens.N_CHAR_CLASSES, n_characters)
        + words.kinds
    )
    class_counts = (
        np.bincount(bin_ids, minlength=len(n_words) * tokens.N_CHAR_CLASSES)
        .reshape(-1, tokens.N_CHAR_CLASSES)
        .T
    )

    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.offsets] = False
    n_duplicate_words, max_word_frequency = _count_duplicates(words.hashes, n_words)

    n_phrases = np.maximum(n_words - _PHRASE_WORDS + 1, 0)
    phrase_hashes = arrays.hash_windows(words.hashes, _PHRASE_WORDS)[
        arrays.concat_ranges(words.offsets[:-1], n_phrases)
    ]
    line_starts, line_ends = arrays.find_true_spans(
        words.kinds != tokens.LINE_FEED, offsets
    )
    line_hashes = arrays.hash_spans(
        characters.view(np.uint8), 2 * line_starts, 2 * line_ends
    )
    n_lines = np.diff(np.searchsorted(line_starts, offsets))

    features = {
        "log_characters": np.log1p(n_characters),
        "log_words": np.log1p(n_words),
        "word_length": _safe_ratio(
            arrays.segment_sums(lengths, words.offsets), n_words
        ),
        "short_words": _safe_ratio(
            arrays.segment_sums(lengths <= 3, words.offsets), n_words
        ),
        "long_words": _safe_ratio(
            arrays.segment_sums(lengths >= 15, words.offsets), n_words
        ),
        "capitals": _safe_ratio(
            class_counts[tokens.CAPITAL],
            class_counts[tokens.CAPITAL] + class_counts[tokens.LETTER],
        ),
        "digits": _safe_ratio(class_counts[tokens.DIGIT], n_characters),
        "symbols": _safe_ratio(class_counts[tokens.SYMBOL], n_characters),
        "punctuation": _safe_ratio(class_counts[tokens.PUNCTUATION], n_characters),
        "exclamations": _safe_ratio(class_counts[tokens.EXCLAMATION], n_characters),
        "spaces": _safe_ratio(class_counts[tokens.SPACE], n_characters),
        "line_feeds": _safe_ratio(class_counts[tokens.LINE_FEED], n_characters),
        "repeated_words": _safe_ratio(n_duplicate_words, n_words),
        "doubled_words": _safe_ratio(
            arrays.segment_sums(repeats_previous[:-1], words.offsets), n_words
        ),
        "commonest_word": _safe_ratio(max_word_frequency, n_words),
        "repeated_phrases": _safe_ratio(
            _count_duplicates(phrase_hashes, n_phrases)[0], n_phrases
        ),
        "repeated_lines": _safe_ratio(
            _count_duplicates(line_hashes, n_lines)[0], n_lines
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_duplicates(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate count and highest hash frequency. ``counts`` is the number of hashes per text."""
    id_bits = len(counts).bit_length() + 1
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts, sizes = arrays.find_equal_runs(
        np.sort(
            text_ids << (64 - id_bits) | (hashes >> np.uint64(id_bits)).view(np.int64)
        )
    )
    distinct_offsets = np.searchsorted(starts, arrays.counts_to_offsets(counts))
    max_frequency = np.maximum.reduceat(np.append(sizes, 0), distinct_offsets[:-1]) * (
        counts > 0
    )
    return counts - np.diff(distinct_offsets), max_frequency
