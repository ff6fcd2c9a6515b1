"""Strict JSON parsing on top of ``from_json``.

``from_json`` rejects non-numeric values for numeric fields, but coerces any value for string fields. Fields that
need stricter type checks are parsed as variants, which also distinguish a missing field from an explicit null.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from wattshed.functions.sql import let, literal, full_match, quote

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"

# Generated randomly per process so that input data can't spoof it.
_END_SENTINEL = secrets.token_hex(8)

# Fast path for the typical gateway payload, a flat object of unescaped strings. A regex is far cheaper than parsing.
_SIMPLE_MEMBER_PATTERN = r'"[^"\\\x00-\x1f]*+": ?"[^"\\\x00-\x1f]*+"'
_SIMPLE_OBJECT_PATTERN = (
    rf"\{{{_SIMPLE_MEMBER_PATTERN}(?:, ?{_SIMPLE_MEMBER_PATTERN})*+\}}"
)

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_json_object(text: str, fields: Mapping[str, str] | None = None) -> str:
    """Build SQL to parse ``text`` into a struct of ``fields``; null unless it is one JSON object with matching types.

    ``from_json`` stops after the first value and ignores trailing content. To detect such content, the input is
    parsed as the first element of an array whose second and last element must be a sentinel.
    """
    fields_ddl = "".join(
        f"{quote(name)}: {type_name}, " for name, type_name in (fields or {}).items()
    )
    schema = f"items array<struct<{fields_ddl}_end_mark: string>>, error string"
    wrapped_json = (
        f"""concat('{{"items":[', {text}, ',{{"_end_mark":"{_END_SENTINEL}"}}]}}')"""
    )
    is_valid = f"parsed.error IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1)._end_mark = '{_END_SENTINEL}'"
    parsed = f"from_json({wrapped_json}, {literal(schema)}, {_OPTIONS})"
    return let("parsed", parsed, f"IF({is_valid}, get(parsed.items, 0), NULL)")


def parse_json_array(text: str, array_field: str, fields: Mapping[str, str]) -> str:
    """Build SQL that applies :func:`parse_json_object` to each element of ``array_field`` in ``text`` independently.

    Elements are read as strings, so an object is indistinguishable from a string containing a serialised object.
    To tell them apart, a second copy is parsed with every JSON string prefixed by an underscore.
    """
    prefixed_json = f"""regexp_replace({text}, {literal(_STRING_PATTERN)}, '"_$1"')"""
    elements, prefixed_elements = (
        f"{parse_json_object(payload, {name: 'array<string>'})}.{quote(name)}"
        for payload, name in [(text, array_field), (prefixed_json, f"_{array_field}")]
    )
    parsed = (
        f"IF(startswith(marked, '{{'), {parse_json_object('element', fields)}, NULL)"
    )
    return f"zip_with({elements}, {prefixed_elements}, (element, marked) -> {parsed})"


def is_json_object(text: str) -> str:
    """Build a predicate that checks whether ``text`` is a single well-formed JSON object; null for null input."""
    return f"({full_match(text, _SIMPLE_OBJECT_PATTERN)} OR {parse_json_object(text)} IS NOT NULL)"


def json_text(variant: str) -> str:
    """Build SQL to extract a JSON string from a variant; other types give null, as only strings cast to binary."""
    return f"string(try_cast({variant} AS BINARY))"
