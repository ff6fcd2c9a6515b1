"""Strict line-by-line parsing of uploaded device type, device and location CSV files.

Spark's CSV reader repairs broken quotes, pads short lines and parses numbers and dates leniently. To surface
these errors instead, lines are validated against the grammar below and malformed ones are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, regexp_replace, split
from pyspark.sql.types import StructType

from wattshed.functions.sql import case_when, literal, full_match
from wattshed.functions.text import strict_cast
from wattshed.operators.shaping import union_by_name, with_computed_once
from wattshed.session import map_concurrently
from wattshed.sources.tables import CATALOGUE_COLUMNS, CSV_LINES, read_source
from wattshed.storage import Table, Warehouse

SEED_LAYER = "raw_data"

# Schema of each seed, keyed by file name prefix, with fields in CSV column order.
SEED_SCHEMAS = {
    "device_types": """
        device_type_id bigint, device_type_name string, description string, power_rating_min bigint,
        power_rating_max bigint, voltage_standard bigint, is_active bigint""",
    "devices": CATALOGUE_COLUMNS,
    "locations": """
        location_id bigint, location_name string, region string, city string, timezone string,
        latitude double, longitude double, address string, postal_code string, country string,
        is_active bigint""",
}

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's UTF-8 ``.csv`` files as rows of ``file_name``, ``line_no`` and ``line``.

    Uploads consist of many small files, so each is read whole by a single task, which can then number its lines.
    """
    files_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.csv")
    lines_col = split(regexp_replace("value", r"\A\x{FEFF}|\r?\n\z", ""), r"\r?\n")
    numbered_df = files_df.select(
        "_metadata.file_name", posexplode(lines_col).alias("position", "line")
    )
    file_name_sql = "url_decode(replace(file_name, '+', '%2B'))"
    return numbered_df.selectExpr(
        f"{file_name_sql} AS file_name", "position + 1L AS line_no", "line"
    )


def parse_records(lines_df: DataFrame, seed_name: str) -> DataFrame:
    """Parse one seed's data lines into typed fields, setting ``problem`` on malformed lines."""
    fields = StructType.fromDDL(SEED_SCHEMAS[seed_name]).fields
    unquote_sql = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    split_sql = (
        f"regexp_extract_all(concat(line, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    valid_quoting_sql = full_match(
        "line", f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
    )
    raw_values_sql = f"IF({valid_quoting_sql}, transform({split_sql}, f -> nullif({unquote_sql}, '')), NULL)"

    cast_exprs = [
        f"{strict_cast(f'get(texts, {index})', field.dataType.simpleString())} AS {field.name}"
        for index, field in enumerate(fields)
    ]
    error_conditions = {
        "broken_quoting": "texts IS NULL",
        "wrong_field_count": f"size(texts) <> {len(fields)}",
        "unreadable_value": " OR ".join(
            f"(get(texts, {index}) IS NOT NULL AND record.{field.name} IS NULL)"
            for index, field in enumerate(fields)
        ),
    }
    parsed_df = lines_df.where(
        f"startswith(file_name, {literal(seed_name)}) AND line_no > 1"
    )
    parsed_df = with_computed_once(parsed_df, "texts", raw_values_sql)
    parsed_df = with_computed_once(
        parsed_df, "record", f"struct({', '.join(cast_exprs)})"
    )
    parsed_df = with_computed_once(parsed_df, "problem", case_when(error_conditions))
    return parsed_df.select("file_name", "line_no", "line", "problem", "record.*")


def get_valid_records(lines_df: DataFrame, seed_name: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the typed fields of each valid line."""
    return (
        parse_records(lines_df, seed_name)
        .where("problem IS NULL")
        .drop("line", "problem")
    )


def get_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines of all three seeds, with the rejection reason in ``problem``."""
    return union_by_name(
        parse_records(lines_df, name)
        .where("problem IS NOT NULL")
        .select("file_name", "line_no", "line", "problem")
        for name in SEED_SCHEMAS
    )


def load_seeds(warehouse: Warehouse, lines_df: DataFrame) -> Table:
    """Overwrite the three seed tables and the quarantine table, and return the quarantine table."""
    quarantine_table = warehouse.table("quarantine", "csv_lines")
    dfs_by_table = {
        warehouse.table(SEED_LAYER, name): get_valid_records(lines_df, name)
        for name in SEED_SCHEMAS
    }
    dfs_by_table[quarantine_table] = get_invalid_lines(lines_df)
    map_concurrently(
        warehouse.spark, lambda table: table.replace(dfs_by_table[table]), dfs_by_table
    )
    return quarantine_table


def seed_csv_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the uploaded CSV files into typed device type, device and location tables.

    The files are edited by hand, so a malformed line is quarantined instead of failing its file. Returns the devices.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    load_seeds(warehouse, read_source(spark, data_dir, CSV_LINES))
    return warehouse.table(SEED_LAYER, "devices").read()


def seed_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected CSV lines with their reasons, so that the files can be corrected."""
    return get_invalid_lines(read_source(spark, data_dir, CSV_LINES))
