"""Declarative table tests. A test passes if it finds no failing rows; failing rows can be stored.

Unlike checks, tests have zero tolerance, and their failures only produce warnings.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.sql import case_when, literal, all_not_null, quote
from wattshed.operators.dedup import repeated_keys
from wattshed.operators.shaping import union_by_name
from wattshed.quality.specification import read_specification
from wattshed.session import create_literal_df
from wattshed.storage import Warehouse

log = logging.getLogger(__name__)

STATUSES = ("PASS", "WARN", "ERROR")

_TEST_ID_SCHEMA = "test_no int, model string, column_name string, test string"


@dataclass(frozen=True)
class Assertion:
    """A test that reports rows matching ``condition`` or, if ``key`` is set, duplicate keys among those rows.

    ``condition`` is None for an unknown test type.
    """

    model: str
    column: str
    test: str
    condition: str | None = None
    key: tuple[str, ...] = ()


def not_null(model: str, column: str) -> Assertion:
    return Assertion(model, column, "not_null", f"{quote(column)} IS NULL")


def not_empty_string(model: str, column: str) -> Assertion:
    """Require strings to be non-empty after trimming spaces. Nulls pass."""
    return Assertion(model, column, "not_empty_string", f"trim({quote(column)}) = ''")


def accepted_range(
    model: str, column: str, minimum: float | None = None, maximum: float | None = None
) -> Assertion:
    """Require values to be within the given inclusive bounds. Nulls pass."""
    bounds = {"<": minimum, ">": maximum}
    out_of_range = [
        f"{quote(column)} {op} {literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    return Assertion(
        model, column, "accepted_range", " OR ".join(out_of_range) or "false"
    )


def no_rows_where(model: str, column: str, condition: str) -> Assertion:
    """Require that no row matches the SQL ``condition``."""
    return Assertion(model, column, "no_rows_where", condition)


def unique(model: str, column: str) -> Assertion:
    """Require non-null values to be unique."""
    return Assertion(model, column, "unique", all_not_null(column), (column,))


def no_duplicates(model: str, column: str, key: Sequence[str]) -> Assertion:
    """Require rows to be unique on the ``key`` columns."""
    return Assertion(model, column, "no_duplicates", "true", tuple(key))


TESTS: dict[str, Callable[..., Assertion]] = {
    "not_null": not_null,
    "not_empty_string": not_empty_string,
    "accepted_range": accepted_range,
    "no_rows_where": no_rows_where,
    "unique": unique,
    "no_duplicates": no_duplicates,
}


def parse_assertion(model: str, column: str, entry: Mapping) -> Assertion:
    """Build a column's assertion from a config entry containing a ``test`` name and its options."""
    options = {
        name: value for name, value in entry.items() if name not in ("test", "columns")
    }
    factory = TESTS.get(entry["test"])
    return (
        factory(model, column, **options)
        if factory
        else Assertion(model, column, entry["test"])
    )


def load_assertions(path: str | None = None) -> list[Assertion]:
    """Load tests from a TOML file keyed by model, defaulting to the standard model tests."""
    return [
        parse_assertion(model, column, entry)
        for model, entries in read_specification(
            path, default="model_tests.toml"
        ).items()
        for entry in entries
        for column in entry.get("columns", ["*"])
    ]


class AssertionRun:
    """Runs tests against their tables. Tests with an unknown type, model or column are skipped as 'ERROR'."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        tests: Sequence[Assertion],
    ):
        self._spark = spark
        self._tables = tables
        self._tests = dict(enumerate(tests, 1))
        self._runnable = {
            test_no: test
            for test_no, test in self._tests.items()
            if self._can_run(test)
        }

    def failures(self) -> DataFrame:
        """Return one row per test and failing row or duplicate key, serialized as JSON in ``failing_row``."""
        failure_dfs = [
            create_literal_df(self._spark, [], f"{_TEST_ID_SCHEMA}, failing_row string")
        ]
        row_tests: dict[str, dict[int, Assertion]] = {}
        for test_no, test in self._runnable.items():
            if test.key:
                duplicate_keys_df = repeated_keys(
                    self._tables[test.model].where(test.condition), test.key
                )
                failure_dfs.append(
                    _format_failures(
                        duplicate_keys_df, f"array({_test_id_sql(test_no, test)})"
                    )
                )
            else:
                row_tests.setdefault(test.model, {})[test_no] = test
        for model, tests in row_tests.items():
            failing_df = self._tables[model].where(
                " OR ".join(f"({test.condition})" for test in tests.values())
            )
            test_ids_sql = ", ".join(
                f"IF({test.condition}, {_test_id_sql(test_no, test)}, NULL)"
                for test_no, test in tests.items()
            )
            failure_dfs.append(
                _format_failures(failing_df, f"array_compact(array({test_ids_sql}))")
            )
        return union_by_name(failure_dfs)

    def results(self, failures_df: DataFrame) -> DataFrame:
        """Return one row per test with its ``failures`` count and ``status``."""
        tests_df = create_literal_df(
            self._spark,
            [
                (test_no, test.model, test.column, test.test, test_no in self._runnable)
                for test_no, test in self._tests.items()
            ],
            f"{_TEST_ID_SCHEMA}, was_run boolean",
        )
        status = case_when({"ERROR": "NOT was_run", "WARN": "failures > 0"}, "PASS")
        return (
            tests_df.join(failures_df.groupBy("test_no").count(), "test_no", "left")
            .selectExpr("*", "coalesce(count, 0) AS failures")
            .select("model", "column_name", "test", "failures", status.alias("status"))
        )

    def _can_run(self, test: Assertion) -> bool:
        if test.condition is None or test.model not in self._tables:
            return False
        try:
            self._tables[test.model].selectExpr(
                f"NOT ({test.condition})", *map(quote, test.key)
            )
        except AnalysisException:
            return False
        return True


def _test_id_sql(test_no: int, test: Assertion) -> str:
    return (
        f"named_struct('test_no', {test_no}, 'model', {literal(test.model)},"
        f" 'column_name', {literal(test.column)}, 'test', {literal(test.test)})"
    )


def _format_failures(failing_df: DataFrame, failed_tests_sql: str) -> DataFrame:
    serialized_df = failing_df.selectExpr(
        f"{failed_tests_sql} AS failed_tests", "to_json(struct(*)) AS failing_row"
    )
    return serialized_df.selectExpr("inline(failed_tests)", "failing_row")


def count_by_status(results_df: DataFrame) -> dict[str, int]:
    """Return the number of tests with each status."""
    status_counts = Counter(row.status for row in results_df.select("status").collect())
    return {status: status_counts[status] for status in STATUSES}


def run_and_store(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    tests: Sequence[Assertion],
    name: str = "model_test",
) -> DataFrame:
    """Run ``tests``, overwrite ``dq_checks.<name>_failures`` and ``<name>_results``, and return the results."""
    run = AssertionRun(warehouse.spark, tables, tests)
    failures_table = warehouse.table("dq_checks", f"{name}_failures").replace(
        run.failures()
    )
    results_df = (
        warehouse.table("dq_checks", f"{name}_results")
        .replace(run.results(failures_table.read()))
        .read()
    )
    status_counts = count_by_status(results_df)
    level = logging.INFO if status_counts["PASS"] == len(tests) else logging.WARNING
    log.log(
        level, "Tests done: %s; failing rows are in %s", status_counts, failures_table
    )
    return results_df
