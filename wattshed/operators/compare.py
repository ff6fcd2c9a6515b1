"""Table comparison by checksum, by exact row-level diff, or by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from wattshed.functions.sql import case_when, literal, quote


class Fingerprint(NamedTuple):
    """A table's schema and checksums. Ignores row order but is sensitive to duplicate rows.

    ``sections`` maps each section, such as a month, to its row count and checksum.
    """

    columns: list[tuple[str, str]]
    sections: dict[int | None, tuple[int, int]]

    @property
    def rows(self) -> int:
        return sum(count for count, _ in self.sections.values())

    def differing_sections(self, other: Fingerprint) -> set[int | None]:
        return {
            section for section, _ in self.sections.items() ^ other.sections.items()
        }


class RowDifference(NamedTuple):
    """Counts of missing and extra rows in the actual table relative to the expected one, including duplicates."""

    missing: int
    extra: int


def row_hash_sql(columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of ``columns``. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    return (
        "xxhash64("
        + ", ".join(f"{quote(name)} IS NULL, {quote(name)}" for name in columns)
        + ")"
    )


def fingerprint(rows: DataFrame, section: Column | None = None) -> Fingerprint:
    """Compute a table's fingerprint in one scan without shuffling its rows. ``section`` must have low cardinality."""
    checksum = expr(f"sum(CAST({row_hash_sql(rows.columns)} AS DECIMAL(28, 0)))")
    checksums_df = rows.groupBy(lit(None) if section is None else section).agg(
        F.count("*"), checksum
    )
    return Fingerprint(
        rows.dtypes,
        {key: (count, int(total)) for key, count, total in checksums_df.collect()},
    )


def diff_rows(expected_df: DataFrame, actual_df: DataFrame) -> RowDifference:
    """Count missing and extra rows using exact, null-safe comparison. If the schemas differ, no rows match."""
    if expected_df.dtypes != actual_df.dtypes:
        return RowDifference(expected_df.count(), actual_df.count())
    signed_df = expected_df.selectExpr("*", "1 AS _sign").union(
        actual_df.selectExpr("*", "-1 AS _sign")
    )
    diff_df = signed_df.groupBy(*map(quote, expected_df.columns)).agg(
        F.sum("_sign").alias("_balance")
    )
    totals_df = diff_df.selectExpr(
        "coalesce(sum(greatest(_balance, 0)), 0)",
        "coalesce(sum(greatest(-_balance, 0)), 0)",
    )
    return RowDifference(*totals_df.first())


def diff_by_key(
    saved_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Full outer join two tables that are unique on ``keys`` and classify the change for each key.

    Returns the keys, each side's ``columns`` as the structs ``saved`` and ``current``, ``change_type``
    ('added', 'removed', 'changed' or 'unchanged') and, for changed keys, ``changed_columns``.
    """
    sides = [
        df.select(*keys, struct(*map(quote, columns)).alias(side))
        for side, df in (("saved", saved_df), ("current", current_df))
    ]
    changed_names_sql = ", ".join(
        f"IF(saved.{quote(name)} <=> current.{quote(name)}, NULL, {literal(name)})"
        for name in columns
    )
    change_conditions = {
        "added": "saved IS NULL",
        "removed": "current IS NULL",
        "unchanged": "saved <=> current",
    }
    return (
        sides[0]
        .join(sides[1], list(keys), "full")
        .withColumn("change_type", case_when(change_conditions, "changed"))
        .withColumn(
            "changed_columns",
            expr(
                f"IF(change_type = 'changed', concat_ws(',', {changed_names_sql}), NULL)"
            ),
        )
    )
