"""Helpers for building SQL strings, the format in which rules are configured."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps output column names to SQL strings or Column expressions.
Expressions = Mapping[str, str | Column]


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | datetime) -> str:
    """Format a Python value as a SQL literal. Floats become DOUBLE and datetimes become TIMESTAMP_NTZ in UTC."""
    if isinstance(value, datetime):
        if value.tzinfo:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}D" if isinstance(value, float) else str(value)


def is_in(column: str, values: Iterable[str]) -> str:
    """Build a predicate that checks whether ``column`` is in ``values``."""
    return f"{column} IN ({', '.join(map(literal, values))})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with AND; true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def all_not_null(*columns: str) -> str:
    """Build a predicate that checks whether all ``columns`` are non-null."""
    return all_of(f"{quote(column)} IS NOT NULL" for column in columns)


def full_match(text: str, pattern: str) -> str:
    """Build a predicate that checks whether all of ``text``, including any trailing newline, matches ``pattern``."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def let(name: str, value: str, expression: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``expression``, so an expensive value is evaluated once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def case_when_sql(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first key of ``cases`` whose condition is true, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def case_when(cases: Mapping[str, str], otherwise: str | None = None) -> Column:
    """Return :func:`case_when_sql` as a column."""
    return expr(case_when_sql(cases, otherwise))


def aliased_columns(expressions: Expressions) -> list[Column]:
    """Convert a name-to-expression mapping into aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        (
            expr(f"{expression} AS {quote(name)}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]
