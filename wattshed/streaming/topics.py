"""Topic schemas, with parsing and validation of their JSON messages."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattshed.functions.json import parse_json_object, json_text
from wattshed.functions.sql import case_when_sql, let, literal, quote
from wattshed.functions.text import parse_message_time, strict_cast
from wattshed.operators.shaping import with_computed_once
from wattshed.sources.tables import LAYERS
from wattshed.storage import Layout
from wattshed.storage.warehouse import validate_name

PARTITIONINGS = {"daily": "day", "monthly": "month", "yearly": "year"}


class FieldType(NamedTuple):
    """The Spark type used to read a JSON field, and a SQL conversion that yields null for invalid values."""

    read_as: str
    convert: Callable[[str], str]

    def has_value(self, field: str) -> str:
        """Return a SQL predicate that checks the field is present and not null."""
        return f"{field} IS NOT NULL" + (
            f" AND NOT is_variant_null({field})" if self.read_as == "variant" else ""
        )


def _make_integer_type(min_value: int, max_value: int) -> FieldType:
    return FieldType(
        "bigint",
        lambda field: f"IF({field} BETWEEN {min_value} AND {max_value}, {field}, NULL)",
    )


# Type names accepted in a run configuration. Spark has no unsigned types, so all integers are bigint.
FIELD_TYPES = {
    "String": FieldType("variant", json_text),
    "Float64": FieldType("double", lambda field: field),
    "UInt8": _make_integer_type(0, 2**8 - 1),
    "UInt32": _make_integer_type(0, 2**32 - 1),
    "Int32": _make_integer_type(-(2**31), 2**31 - 1),
    "Int64": _make_integer_type(-(2**63), 2**63 - 1),
    "Date": FieldType("variant", lambda field: strict_cast(json_text(field), "date")),
    "DateTime": FieldType(
        "variant",
        lambda field: let("text", json_text(field), parse_message_time("text")),
    ),
}


@dataclass(frozen=True)
class TopicSpec:
    """A topic's schema and target table. Validated on construction, before anything is written.

    ``field_types`` maps each JSON field to a key of :data:`FIELD_TYPES`. The 'timestamp' field is
    required; it arrives as a string and is stored as a timestamp.
    """

    topic: str
    table: str
    layer: str
    field_types: Mapping[str, str]
    sort_key: Sequence[str] = ("timestamp",)
    partitioning: str = "monthly"

    def __post_init__(self) -> None:
        for name in (self.table, *self.field_types):
            validate_name(name)
        _validate_allowed_values("layer", [self.layer], LAYERS)
        _validate_allowed_values("partitioning", [self.partitioning], PARTITIONINGS)
        _validate_allowed_values("field type", self.field_types.values(), FIELD_TYPES)
        _validate_allowed_values(
            "type of 'timestamp'",
            [self.field_types.get("timestamp")],
            ("String", "DateTime"),
        )
        _validate_allowed_values("sort column", self.sort_key, self.field_types)
        reserved_columns = {
            "partition_no",
            "message_offset",
            "received_at",
            self.layout.partition_by,
        }
        if conflicts := reserved_columns & {name.lower() for name in self.field_types}:
            raise ValueError(
                f"The table has columns of its own named {sorted(conflicts)}."
            )

    @classmethod
    def from_config(cls, config: Mapping) -> TopicSpec:
        """Build a spec from a run configuration, using the river topic's settings as defaults."""
        _validate_allowed_values(
            "setting", config, [field.name for field in fields(cls)]
        )
        settings = dict(config)
        if isinstance(settings.get("sort_key"), str):
            settings["sort_key"] = [
                column.strip() for column in settings["sort_key"].split(",")
            ]
        return replace(RIVER_TOPIC, **settings)

    @property
    def layout(self) -> Layout:
        """The target table's layout. Writes are rebalanced because each parsing task holds a few rows of every period."""
        return Layout(
            PARTITIONINGS[self.partitioning],
            "timestamp",
            sort_by=tuple(self.sort_key),
            rebalance=True,
        )

    @property
    def stream(self) -> str:
        """The name of the stream that ingests the topic."""
        return f"ingest_{self.layer}_{self.table}"

    def validation(self) -> str:
        """Build SQL for a struct of a payload's typed ``record`` and its rejection ``reason`` (null if valid).

        A valid payload is parsed once. One that doesn't match the schema is parsed again to determine the reason.
        """
        types = {
            name: FIELD_TYPES[type_name]
            for name, type_name in {**self.field_types, "timestamp": "DateTime"}.items()
        }
        fields_sql = ", ".join(
            f"{field_type.convert(f'body.{quote(name)}')} AS {quote(name)}"
            for name, field_type in types.items()
        )
        cast_failures = {
            name: f"(record.{quote(name)} IS NULL AND {field_type.has_value(f'body.{quote(name)}')})"
            for name, field_type in types.items()
        }
        # An unparseable timestamp string is not a type mismatch, so it gets a separate rejection reason.
        timestamp_text = json_text("body.timestamp")
        cast_failures["timestamp"] += f" AND {timestamp_text} IS NULL"
        rejection_rules = {
            "not_json_object": f"body IS NULL AND {parse_json_object('payload')} IS NULL",
            "wrong_type": " OR ".join(["body IS NULL", *cast_failures.values()]),
            "missing_timestamp": f"record.timestamp IS NULL AND coalesce({timestamp_text}, '') = ''",
            "bad_timestamp": "record.timestamp IS NULL",
        }
        result_sql = let(
            "record",
            f"struct({fields_sql})",
            f"struct({case_when_sql(rejection_rules)} AS reason, record AS record)",
        )
        return let(
            "body",
            parse_json_object(
                "payload",
                {name: field_type.read_as for name, field_type in types.items()},
            ),
            result_sql,
        )


def _validate_allowed_values(label: str, values: Iterable, allowed: Collection) -> None:
    if unknown := [value for value in values if value not in allowed]:
        raise ValueError(
            f"Unknown {label} {unknown[0]!r}; choose from {tuple(allowed)}."
        )


RIVER_TOPIC = TopicSpec(
    topic="energy_data_1min",
    table="river_flow",
    layer="raw",
    field_types={
        "timestamp": "String",
        "river_name": "String",
        "ges_name": "String",
        "water_level_m": "Float64",
        "flow_rate_m3_s": "Float64",
        "power_output_mw": "Float64",
    },
)

MARKET_TOPIC = TopicSpec(
    topic="energy_data_5min",
    table="market_data",
    layer="ods",
    field_types={
        "timestamp": "String",
        "trading_zone": "String",
        "price_eur_mwh": "Float64",
        "volume_mwh": "Float64",
    },
    sort_key=("timestamp", "trading_zone"),
)

# Topics need no custom code: this run configuration fully defines the climate sensor topic.
SENSOR_CONFIG = {
    "topic": "sensor_data",
    "table": "sensor_readings",
    "layer": "dds",
    "field_types": {
        "timestamp": "String",
        "sensor_id": "String",
        "temperature": "Float64",
        "humidity": "Float64",
        "pressure": "Float64",
        "location": "String",
    },
    "sort_key": "timestamp, sensor_id",
}

KNOWN_TOPICS = (RIVER_TOPIC, MARKET_TOPIC, TopicSpec.from_config(SENSOR_CONFIG))


def parse_messages(messages_df: DataFrame, spec: TopicSpec) -> DataFrame:
    """Parse one topic's messages, adding the typed ``record`` and a rejection ``reason`` (null if valid)."""
    return with_computed_once(messages_df, "validated", spec.validation()).select(
        *messages_df.columns, "validated.*"
    )


def validate_messages(
    messages_df: DataFrame, specs: Sequence[TopicSpec] = KNOWN_TOPICS
) -> DataFrame:
    """Validate messages from any topic, adding a rejection ``reason`` if invalid or ``measured_at`` if valid."""
    outcome_sql = "struct(parsed.reason AS reason, IF(parsed.reason IS NULL, parsed.record.timestamp, NULL) AS measured_at)"
    when_clauses = " ".join(
        f"WHEN {literal(spec.topic)} THEN {let('parsed', spec.validation(), outcome_sql)}"
        for spec in specs
    )
    case_sql = f"CASE topic {when_clauses} ELSE struct('unknown_topic' AS reason, NULL AS measured_at) END"
    return with_computed_once(messages_df, "outcome", case_sql).select(
        *messages_df.columns, "outcome.*"
    )
