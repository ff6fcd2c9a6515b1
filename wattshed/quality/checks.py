"""Data quality checks that count a table's rows as valid, invalid or unknown.

All row-level checks on a table share one scan. Unique key and foreign key checks pre-aggregate the
table to one row per key, so key skew adds no cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha1

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattshed.functions.numbers import percent, check_tolerance
from wattshed.functions.sql import literal, full_match, all_not_null, quote
from wattshed.functions.text import strict_cast
from wattshed.operators.dedup import count_rows_per_key
from wattshed.operators.shaping import aggregate_to_rows, union_by_name
from wattshed.quality.specification import read_specification

# Default percentage of failing rows that a check tolerates.
DEFAULT_TOLERANCE_PCT = 5

_TOTAL_ROWS_SQL = "coalesce(sum(copies), 0)"


@dataclass(frozen=True)
class Check:
    """Base class for checks. Only subclasses are runnable; a direct instance produces an 'ERROR' row."""

    table: str
    column: str
    check_type: str = "unknown"
    tolerance_pct: float = 0

    def subject(self) -> tuple:
        """Return the batching key. Checks with the same key are aggregated over one :meth:`prepare` result."""
        return ()

    def prepare(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the input DataFrame for the :meth:`counts` aggregates."""
        return spark.range(0)

    def derived_columns(self) -> dict[str, str]:
        """Return the expressions that :meth:`counts` reuses, so they are computed once per input row."""
        return {}

    def counts(self) -> dict[str, str]:
        """Return SQL aggregates for the result's count columns. Omitted counts default to 0."""
        return {"total_rows": "count(*)"}


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """Validates each row against a SQL ``rule``. If ``strict``, rows where it evaluates to null also fail."""

    rule: str
    strict: bool = False

    def subject(self) -> tuple:
        return (self.table,)

    def prepare(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        return tables[self.table]

    def derived_columns(self) -> dict[str, str]:
        return {f"_meets_{sha1(self.rule.encode()).hexdigest()}": f"({self.rule})"}

    def counts(self) -> dict[str, str]:
        (rule_column,) = self.derived_columns()
        valid_count = f"count_if({rule_column})"
        non_null_count = f"count({rule_column})"
        return {
            "total_rows": "count(*)",
            "valid_rows": valid_count,
            "invalid_rows": f"{non_null_count} - {valid_count}",
            "failing_rows": f"{'count(*)' if self.strict else non_null_count} - {valid_count}",
        }


@dataclass(frozen=True, kw_only=True)
class UniqueKeyCheck(Check):
    """Validates that ``key`` is unique. Unless ``null_is_value`` is set, every null key counts as a duplicate."""

    key: tuple[str, ...]
    null_is_value: bool

    def subject(self) -> tuple:
        return (self.table, self.key)

    def prepare(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        return count_rows_per_key(tables[self.table], self.key)

    def counts(self) -> dict[str, str]:
        distinct_count = (
            "count(*)" if self.null_is_value else f"count_if({all_not_null(*self.key)})"
        )
        return {
            "total_rows": _TOTAL_ROWS_SQL,
            "valid_rows": distinct_count,
            "invalid_rows": f"{_TOTAL_ROWS_SQL} - {distinct_count}",
            "failing_rows": f"{_TOTAL_ROWS_SQL} - {distinct_count}",
            "failing_keys": "count_if(copies > 1)",
            "max_copies": "coalesce(max(copies), 0)",
        }


@dataclass(frozen=True, kw_only=True)
class ForeignKeyCheck(Check):
    """Validates that each value exists in a parent table. Orphans are invalid; nulls also count as failing rows."""

    parent_table: str
    parent_column: str

    def subject(self) -> tuple:
        return (self.table, self.column, self.parent_table, self.parent_column)

    def prepare(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        child_keys_df = count_rows_per_key(
            tables[self.table].selectExpr(f"{quote(self.column)} AS value"), ["value"]
        )
        parent_keys_df = (
            tables[self.parent_table]
            .selectExpr(f"{quote(self.parent_column)} AS parent")
            .distinct()
        )
        return child_keys_df.join(parent_keys_df, col("value") == col("parent"), "left")

    def counts(self) -> dict[str, str]:
        is_orphan = "value IS NOT NULL AND parent IS NULL"
        return {
            "total_rows": _TOTAL_ROWS_SQL,
            "valid_rows": "coalesce(sum(IF(parent IS NULL, 0, copies)), 0)",
            "invalid_rows": f"coalesce(sum(IF({is_orphan}, copies, 0)), 0)",
            "failing_rows": "coalesce(sum(IF(parent IS NULL, copies, 0)), 0)",
            "failing_keys": f"count_if({is_orphan})",
        }


def completeness(
    table: str, column: str, tolerance_pct: float = DEFAULT_TOLERANCE_PCT
) -> Check:
    """Check that the column is not null."""
    return RowCheck(
        table, column, "completeness", tolerance_pct, rule=all_not_null(column)
    )


def range_check(
    table: str,
    column: str,
    minimum: float,
    maximum: float,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
) -> Check:
    """Check that values are within inclusive bounds. Nulls count as out of range."""
    rule = (
        f"({quote(column)} BETWEEN {literal(minimum)} AND {literal(maximum)}) IS TRUE"
    )
    return RowCheck(table, column, "range_check", tolerance_pct, rule=rule)


def format_check(
    table: str,
    column: str,
    rule: str | None = None,
    pattern: str | None = None,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
) -> Check:
    """Check that strings satisfy a SQL ``rule`` or fully match a regex ``pattern``."""
    if (rule is None) == (pattern is None):
        raise ValueError(
            f"The format check of {table}.{column} needs either a rule or a pattern."
        )
    return RowCheck(
        table,
        column,
        "format_check",
        tolerance_pct,
        rule=rule or full_match(quote(column), pattern),
    )


def date_format(table: str, column: str) -> Check:
    """Check that every row contains a valid date in YYYY-MM-DD format."""
    rule = f"IF({quote(column)} IS NULL, NULL, {strict_cast(quote(column), 'date')} IS NOT NULL)"
    return RowCheck(table, column, "date_format", rule=rule, strict=True)


def business_rule(
    table: str, column: str, rule: str, tolerance_pct: float = DEFAULT_TOLERANCE_PCT
) -> Check:
    """Check that violations of ``rule`` stay within tolerance. Rows where it evaluates to null do not fail."""
    return RowCheck(table, column, "business_rule", tolerance_pct, rule=rule)


def consistency(table: str, column: str, rule: str) -> Check:
    """Check that ``rule`` is true for every row."""
    return RowCheck(table, column, "consistency", rule=rule, strict=True)


def uniqueness(table: str, column: str, tolerance_pct: float = 0) -> Check:
    """Check that the column is unique and not null."""
    return UniqueKeyCheck(
        table, column, "uniqueness", tolerance_pct, key=(column,), null_is_value=False
    )


def no_duplicates(table: str, key: Sequence[str]) -> Check:
    """Check that rows are unique on the ``key`` columns, treating nulls as equal."""
    return UniqueKeyCheck(
        table, ",".join(key), "no_duplicates", key=tuple(key), null_is_value=True
    )


def referential_integrity(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str | None = None,
    tolerance_pct: float = 1,
) -> Check:
    """Check that the column references a row in ``parent_table``. ``parent_column`` defaults to ``column``."""
    return ForeignKeyCheck(
        table,
        column,
        "referential_integrity",
        tolerance_pct,
        parent_table=parent_table,
        parent_column=parent_column or column,
    )


CHECK_TYPES: dict[str, Callable[..., Check]] = {
    "completeness": completeness,
    "range_check": range_check,
    "format_check": format_check,
    "date_format": date_format,
    "business_rule": business_rule,
    "consistency": consistency,
    "uniqueness": uniqueness,
    "no_duplicates": no_duplicates,
    "referential_integrity": referential_integrity,
}


def parse_checks(configuration: Mapping[str, Sequence[Mapping]]) -> list[Check]:
    """Parse checks from a configuration keyed by source name, or by 'layer.name' for stored tables and views.

    Each entry has a ``type``, the ``columns`` it applies to, and that type's options. In a ``rule``,
    ``{column}`` is a placeholder for the checked column.
    """
    checks = []
    for table, entries in configuration.items():
        if isinstance(entries, Mapping):
            # TOML parses an unquoted 'layer.name' as a nested table.
            checks += parse_checks(
                {
                    f"{table}.{name}": nested_entries
                    for name, nested_entries in entries.items()
                }
            )
            continue
        for entry in entries:
            options = {
                name: value
                for name, value in entry.items()
                if name not in ("type", "columns")
            }
            factory = CHECK_TYPES.get(entry["type"])
            if factory is None:
                checks += [
                    Check(table, column) for column in entry.get("columns", ["*"])
                ]
            elif "columns" not in entry:
                checks.append(factory(table, **options))
            else:
                checks += [
                    factory(table, column, **_substitute_column(options, column))
                    for column in entry["columns"]
                ]
    return checks


def _substitute_column(options: dict, column: str) -> dict:
    if "rule" not in options:
        return options
    return {**options, "rule": options["rule"].replace("{column}", quote(column))}


def load_checks(path: str | None = None) -> list[Check]:
    """Load checks from a TOML file, defaulting to the standard suite.

    A custom file can include the standard suite by setting ``with_standard_suite = true``.
    """
    configuration = read_specification(path, default="suite.toml")
    return (
        load_checks() if configuration.pop("with_standard_suite", False) else []
    ) + parse_checks(configuration)


def get_required_tables(checks: Sequence[Check]) -> list[str]:
    """Return the names of the tables that ``checks`` read."""
    parent_tables = [
        check.parent_table for check in checks if isinstance(check, ForeignKeyCheck)
    ]
    return list(dict.fromkeys([check.table for check in checks] + parent_tables))


def run_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run ``checks`` and return one result row per check.

    ``valid_rows``, ``invalid_rows`` and ``unknown_rows`` sum to ``total_rows``, and ``error_pct`` is the
    percentage of invalid rows. ``result`` compares ``failing_rows`` against ``tolerance_pct``; an empty table
    fails. Key checks also report ``failing_keys``, and unique key checks report ``max_copies``, the highest row
    count per key. A check with an unknown type, table, column or rule reports 'ERROR' without stopping the others.
    """
    checks_by_subject: dict[tuple, list[Check]] = {}
    for check in checks:
        checks_by_subject.setdefault(check.subject(), []).append(check)
    counts_df = union_by_name(
        _count_with_fallback(spark, tables, batch)
        for batch in checks_by_subject.values()
    )
    result_expr = check_tolerance("failing_rows", "total_rows", "tolerance_pct")
    return counts_df.withColumns(
        {
            "check_id": F.expr(
                "sha2(concat_ws('|', table_name, column_name, check_type), 256)"
            ),
            "unknown_rows": F.expr("total_rows - valid_rows - invalid_rows"),
            "error_pct": when(
                col("was_run"), percent("invalid_rows", "total_rows")
            ).otherwise(0.0),
            "result": when(col("was_run"), result_expr).otherwise("ERROR"),
        }
    ).drop("was_run")


def _count_with_fallback(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Call :func:`_count_in_single_pass`. If planning fails, try each check separately to isolate the invalid ones."""

    def try_build_plan(batch: Sequence[Check]) -> DataFrame | None:
        try:
            return _count_in_single_pass(spark, tables, batch)
        except (AnalysisException, KeyError):
            return None

    if (counts_df := try_build_plan(checks)) is not None:
        return counts_df
    runnable = [check for check in checks if try_build_plan([check]) is not None]
    unrunnable = [
        Check(check.table, check.column, check.check_type, check.tolerance_pct)
        for check in checks
        if check not in runnable
    ]
    return union_by_name(
        _count_in_single_pass(spark, tables, batch)
        for batch in (runnable, unrunnable)
        if batch
    )


def _count_in_single_pass(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    derived_columns = {
        name: expr for check in checks for name, expr in check.derived_columns().items()
    }
    df = (
        checks[0]
        .prepare(spark, tables)
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in derived_columns.items())
        )
    )
    return aggregate_to_rows(df, [_result_columns(check) for check in checks])


def _result_columns(check: Check) -> dict[str, str]:
    count_columns = (
        "total_rows",
        "valid_rows",
        "invalid_rows",
        "failing_rows",
        "failing_keys",
        "max_copies",
    )
    return {
        "table_name": literal(check.table),
        "column_name": literal(check.column),
        "check_type": literal(check.check_type),
        "tolerance_pct": literal(float(check.tolerance_pct)),
        "was_run": str(type(check) is not Check),
        **dict.fromkeys(count_columns, "0L"),
        **check.counts(),
    }
