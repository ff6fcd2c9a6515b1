"""Text templates: token sequences in which numbers, names and units are replaced by typed placeholders."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattshed.llm import arrays
from wattshed.llm.tokens import (
    CAPITAL,
    DIGIT,
    LETTER,
    LINE_FEED,
    SPACE,
    Tokens,
    tokenize,
    hash_words,
)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units commonly used in questions: length, mass, volume, time, currency, energy and others.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches foot feet ft yard yards mile miles mph
    mg kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    watt watts kw mw kwh mwh volt volts amp amps joule joules calorie calories
    percent degree degrees acre acres hectare hectares byte bytes kb mb gb
""".split()

# Common sentence-initial words, which must not be classified as names when capitalized.
SENTENCE_OPENERS = """
    the an this that these those there it he she they we you his her their its our
    if when while then after before because since so and but or in on at for from to of with by as
    how what which who why where each every all some no is are was were do does did can will
    find calculate compute determine solve suppose given let write
""".split()

WORD, NUMBER, NAME, UNIT = range(4)


class Lexicon:
    """Token type lookup for a language's ``numbers``, ``units`` and sentence ``openers`` (never treated as names)."""

    def __init__(
        self,
        numbers: Iterable[str] = (),
        units: Iterable[str] = (),
        openers: Iterable[str] = (),
    ):
        word_lists = (numbers, NUMBER), (units, UNIT), (openers, WORD)
        type_by_hash = {
            int(word_hash): word_type
            for words, word_type in word_lists
            for word_hash in hash_words(words)
        }
        # The last entry is a sentinel that keeps the binary search in bounds for larger hashes.
        self._hashes, self._types = np.array(
            [*sorted(type_by_hash.items()), (2**64 - 1, WORD)], np.uint64
        ).T.copy()

    def types_of(self, tokens: Tokens) -> np.ndarray:
        """Classify each token by lexicon lookup, falling back to its word shape.

        A token outside the lexicon is a number if it starts with a digit, or a name if it starts with an uppercase
        letter followed by a lowercase one.
        """
        first = tokens.kinds[tokens.starts]
        second = tokens.kinds[np.minimum(tokens.starts + 1, tokens.ends - 1)]
        shape_types = NUMBER * (first == DIGIT) + NAME * (
            (first == CAPITAL) & (second == LETTER)
        )
        indices = np.searchsorted(self._hashes, tokens.hashes)
        return np.where(
            self._hashes[indices] == tokens.hashes,
            self._types[indices],
            shape_types.astype(np.uint64),
        )


ENGLISH = Lexicon(NUMBER_WORDS, UNITS, SENTENCE_OPENERS)


class Templates(NamedTuple):
    """Flattened term hashes and types for a batch of texts.

    Term n spans the words from ``word_offsets[n]`` (inclusive) to ``word_offsets[n + 1]`` (exclusive).
    """

    values: np.ndarray
    types: np.ndarray
    offsets: np.ndarray
    word_offsets: np.ndarray

    def window_keys(self, width: int) -> np.ndarray:
        """Return the template hash of each sliding window of ``width`` terms, even across text boundaries."""
        terms = np.where(
            self.types != WORD, self.types * arrays.GOLDEN_GAMMA, self.values
        )
        return arrays.hash_windows(terms, width).view(np.int64)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and value hashes of windows that contain only placeholders."""
        literals_before = arrays.counts_to_offsets(self.types == WORD)
        starts = np.flatnonzero(literals_before[width:] == literals_before[:-width])
        return starts, arrays.hash_windows(self.values, width)[starts].view(np.int64)

    def literal_places(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the relative positions of the literal (non-placeholder) terms in each window at ``starts``."""
        is_literal = self.types[starts[:, None] + np.arange(width)] == WORD
        return arrays.to_list_array(
            np.flatnonzero(is_literal) % width,
            arrays.counts_to_offsets(is_literal.sum(axis=1)),
        )

    def slot_values(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the hashed placeholder values of each window at ``starts``, in order."""
        positions = starts[:, None] + np.arange(width)
        is_slot = self.types[positions] != WORD
        values = self.values[positions[is_slot]].view(np.int64)
        return arrays.to_list_array(
            values, arrays.counts_to_offsets(is_slot.sum(axis=1))
        )


def build_templates(
    texts: arrays.TextBuffer, lexicon: Lexicon
) -> tuple[Templates, Templates]:
    """Build two templates: one with a term per word, and one that merges each multi-word value into a single term.

    The first is independent of a passage's surrounding text. The second is unchanged when 'Bob' is replaced by
    'Mary Ann Lee', or '7' by 'twenty-five'.
    """
    tokens = tokenize(texts)
    types = lexicon.types_of(tokens)
    bounds = arrays.run_offsets(~_continuation_mask(tokens, types), len(types))
    positions_in_term = arrays.concat_ranges(0, np.diff(bounds)).view(np.uint64)
    term_hashes = arrays.segment_sums(
        arrays.mix64(tokens.hashes + positions_in_term), bounds
    )
    return (
        Templates(tokens.hashes, types, tokens.offsets, np.arange(len(types) + 1)),
        Templates(
            term_hashes,
            types[bounds[:-1]],
            np.searchsorted(bounds, tokens.offsets),
            bounds,
        ),
    )


def _continuation_mask(tokens: Tokens, types: np.ndarray) -> np.ndarray:
    """Return whether each token after the first continues the previous token's value.

    Tokens within a value are separated by exactly one character. Space-separated digits are separate numbers.
    """
    separator = tokens.kinds[tokens.ends[:-1]]
    is_numeric = tokens.kinds[tokens.starts] == DIGIT
    is_adjacent = (tokens.starts[1:] == tokens.ends[:-1] + 1) & (separator != LINE_FEED)
    is_number_list = is_numeric[1:] & is_numeric[:-1] & (separator == SPACE)
    is_same_text = np.diff(arrays.offsets_to_segment_ids(tokens.offsets)) == 0
    return (
        (types[1:] == types[:-1])
        & (types[1:] != WORD)
        & is_adjacent
        & ~is_number_list
        & is_same_text
    )
