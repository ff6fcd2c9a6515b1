"""Strict parsing of strings into typed values.

Spark's casts trim whitespace and accept partial dates, so each conversion validates the format
first. Malformed strings and invalid values return null.
"""

from __future__ import annotations

from wattshed.functions.sql import literal, full_match
from wattshed.functions.times import EPOCH

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_OF_DAY = rf"{_HOURS_MINUTES}:[0-5][0-9]"
_ISO_TIME = rf"{_DATE}[T ]{_TIME_OF_DAY}(?:\.[0-9]+)?(?:Z|[+-]{_HOURS_MINUTES})?"
_EPOCH_SECONDS = r"[0-9]{10}"

# The only accepted string format for each Spark type.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": rf"{_DATE} {_TIME_OF_DAY}",
}


def strict_cast(text: str, type_name: str) -> str:
    """Build SQL to cast ``text`` to ``type_name``; null unless it matches that type's accepted format."""
    if type_name == "string":
        return text
    return f"IF({full_match(text, TYPE_PATTERNS[type_name])}, try_cast({text} AS {type_name}), NULL)"


def parse_message_time(text: str) -> str:
    """Build SQL to parse a producer's timestamp string into a UTC timestamp with second precision.

    Accepts ten-digit epoch seconds, or ISO timestamps with a 'T' or space separator, optional fractional
    seconds (truncated) and an optional 'Z' or UTC offset.
    """
    local_timestamp = f"try_cast(left({text}, 19) AS TIMESTAMP_NTZ)"
    utc_offset = (
        f"IF(substring({text}, -6, 1) IN ('+', '-'),"
        f" try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE), INTERVAL '0:0' HOUR TO MINUTE)"
    )
    since_epoch = f"try_cast(left({text}, 10) AS BIGINT) * INTERVAL 1 SECOND"
    return (
        f"CASE WHEN {full_match(text, _ISO_TIME)} THEN {local_timestamp} - {utc_offset}"
        f" WHEN {full_match(text, _EPOCH_SECONDS)} THEN {literal(EPOCH)} + {since_epoch} END"
    )
