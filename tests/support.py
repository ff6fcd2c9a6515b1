"""Test helpers for building small source tables, comparing results against DuckDB, and simulating job crashes."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed import trials
from wattshed.expected import expected_sql
from wattshed.functions.sql import aliased_columns
from wattshed.jobs import JOBS
from wattshed.session import create_literal_df
from wattshed.sources import tables
from wattshed.sources.tables import SCHEMAS, get_source_path
from wattshed.storage.files import VersionedDocument

# Jobs to compare against their reference SQL. If a job has a trial, the SQL describes the trial instead.
SQL_COMPARABLE_JOBS = {name: getattr(trials, name, job) for name, job in JOBS.items()}

NOON = datetime(2025, 3, 14, 12)

# A typical row for each source table. Tests specify only the values they override.
DEFAULT_ROWS = {
    tables.READINGS: (1, 1, NOON, 50.0, 220.0, 10.0, 0.9, 20.0, 50.0, "{}", NOON),
    tables.DEVICES: (
        1,
        "Meter",
        "battery",
        1,
        "Maker",
        "M1",
        date(2023, 1, 1),
        date(2025, 1, 1),
        "active",
        "{}",
    ),
    tables.LOCATIONS: (
        1,
        "Site",
        "North",
        "Town",
        "Street 1",
        55.0,
        37.0,
        "Europe/Moscow",
        "Russia",
        "{}",
    ),
    tables.WEATHER: ("WX-000000001", 1, NOON, 5.0, 60.0, 3.0, 0.0, NOON),
    tables.RIVER_FLOW: (NOON, "River", "Plant", 110.0, 2000.0, 900.0, NOON),
    tables.MARKET_DATA: (NOON, "Zone", 40.0, 500.0, NOON),
    tables.MESSAGES: ("energy_data_1min", 0, 0, NOON, None),
    tables.PRICE_RESPONSES: (1, "Zone", "intraday", "2025-03-14", NOON, None),
    tables.CSV_LINES: ("devices_0.csv", 2, ""),
    tables.DEVICE_UPDATES: (
        1,
        "Meter",
        1,
        1,
        date(2023, 1, 1),
        5000,
        230,
        "Maker",
        "M1",
        "0000000001",
        "active",
        date(2025, 1, 1),
        date(2025, 7, 1),
        datetime(2023, 1, 1),
        NOON,
        NOON,
    ),
    tables.QUALITY_LOG: (
        "t",
        NOON.date(),
        NOON,
        "table",
        "column",
        "completeness",
        "",
        "",
        "PASS",
        "info",
        "",
    ),
    tables.JOB_RUNS: (1, "job", "scheduled", "success", NOON, NOON, NOON),
}


def make_arrow_table(source: str, rows: Iterable[Mapping]) -> pyarrow.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[source]))
    defaults = dict(zip(schema.names, DEFAULT_ROWS[source], strict=True))
    rows = list(rows)
    assert all(row.keys() <= defaults.keys() for row in rows)
    return pyarrow.Table.from_pylist([{**defaults, **row} for row in rows], schema)


def make_source_df(spark: SparkSession, source: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the source table's schema, using defaults for omitted columns."""
    return spark.createDataFrame(make_arrow_table(source, rows), SCHEMAS[source])


def write_sources(data_dir: Path, **rows_by_source: Sequence[Mapping]) -> str:
    """Write every source table to ``data_dir``. Tables with no rows provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in SCHEMAS:
        pyarrow.parquet.write_table(
            make_arrow_table(source, rows_by_source.get(source, ())),
            get_source_path(str(data_dir), source),
        )
    return str(data_dir)


def append_source_file(data_dir: Path, source: str, *rows: Mapping) -> None:
    """Add a Parquet file to a source directory atomically, since a streaming query may be reading it."""
    source_dir = Path(get_source_path(str(data_dir), source))
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pyarrow.parquet.write_table(
        make_arrow_table(source, rows), source_dir / ".arriving"
    )
    (source_dir / ".arriving").rename(source_dir / f"{file_index:05d}.parquet")


def query_duckdb(
    data_dir: str, query: str, *dependencies: str
) -> duckdb.DuckDBPyRelation:
    """Run ``query`` against views of the sources in ``data_dir`` and the reference queries in ``dependencies``."""
    connection = duckdb.connect()
    for source in SCHEMAS:
        path = Path(get_source_path(data_dir, source))
        if path.exists():
            connection.sql(
                f"CREATE VIEW {source} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    for name in dependencies:
        connection.sql(f"CREATE VIEW {name} AS {expected_sql(name)}")
    return connection.sql(query)


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(df, column)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row}\ninstead of\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``df`` has the same columns and rows as the named reference query."""
    expected = query_duckdb(data_dir, expected_sql(query_name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate(
    spark: SparkSession, expression: str | Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate ``expression`` for each input, given as a tuple or scalar matching ``schema``."""
    df = create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [
        row[0] for row in df.select(*aliased_columns({"value": expression})).collect()
    ]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_publication(table: str, number: int = 1) -> Iterator[None]:
    """Inject and expect a crash after the ``number``-th change to ``table`` is written but before it is committed."""
    original_save = VersionedDocument.save
    attempts = count(1)

    def save_or_crash(document: VersionedDocument, *args, **kwargs) -> None:
        if (
            f"/{table.replace('.', '/')}/" in document.folder
            and next(attempts) == number
        ):
            raise SimulatedCrash("stopped by the test")
        original_save(document, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedDocument, "save", save_or_crash)
        yield
