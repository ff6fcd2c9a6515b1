"""Tokenize text in any script into alphanumeric words with case-insensitive hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattshed.llm import arrays

# Character classes. DIGIT and above are word characters.
(
    SPACE,
    LINE_FEED,
    PUNCTUATION,
    EXCLAMATION,
    SYMBOL,
    DIGIT,
    LETTER,
    CAPITAL,
    IDEOGRAPH,
) = range(9)
N_CHAR_CLASSES = 9


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return LINE_FEED if character == "\n" else SPACE
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return CAPITAL if character.istitle() else LETTER
    if category[0] == "N":
        return DIGIT
    if character in "!?":
        return EXCLAMATION
    return PUNCTUATION if category[0] == "P" and character not in "#%&*@\\_" else SYMBOL


# Indexed by UTF-16 code unit. Characters outside the Basic Multilingual Plane, mostly emoji, count as symbols.
_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(unit)) for unit in range(2**16)], np.uint8
)
_LOWERCASE_TABLE = np.array([ord(chr(unit).lower()[0]) for unit in range(2**16)], "<u2")


class Tokens(NamedTuple):
    """Flattened characters and tokens for a batch of texts, each with per-text offsets."""

    characters: arrays.TextBuffer
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def tokenize(texts: arrays.TextBuffer) -> Tokens:
    """Tokenize UTF-8 ``texts``. Numbers keep their internal periods and commas, and each ideograph is one token."""
    data = texts.data.tobytes()
    decoded = (
        data[start:end].decode(errors="replace")
        for start, end in pairwise(texts.offsets.tolist())
    )
    # Case-fold sharp s and final sigma, which don't round-trip through uppercase.
    encoded = [
        text.replace("ß", "ss").replace("ς", "σ").encode("utf-16-le")
        for text in decoded
    ]
    code_units = np.frombuffer(b"".join(encoded), "<u2")
    offsets = arrays.counts_to_offsets(
        np.array([len(text) // 2 for text in encoded], np.int64)
    )
    lookup_indices = code_units.astype(np.intp)
    char_classes = _CHAR_CLASS_TABLE[lookup_indices]
    lowered = _LOWERCASE_TABLE[lookup_indices]

    in_token = char_classes >= DIGIT
    is_digit = char_classes == DIGIT
    in_token[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((code_units[1:-1] == ord(".")) | (code_units[1:-1] == ord(",")))
    )
    ideographs = np.flatnonzero(char_classes == IDEOGRAPH)
    starts, ends = arrays.find_true_spans(
        in_token, np.concatenate([offsets, ideographs, ideographs + 1])
    )
    hashes = arrays.hash_spans(lowered.view(np.uint8), 2 * starts, 2 * ends)
    return Tokens(
        arrays.TextBuffer(lowered, offsets),
        char_classes,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, offsets),
    )


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the hashes that :func:`tokenize` produces for ``words``."""
    return tokenize(arrays.to_text_buffer(pa.array([" ".join(words)]))).hashes
