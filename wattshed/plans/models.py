"""Model definitions for the scheduled build: inputs, transformation and materialization."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame

from wattshed.incremental.refresh import (
    PartitionStates,
    compute_partition_checksums,
    filter_to_partitions,
    refresh,
)
from wattshed.plans import cdm, ods, raw
from wattshed.plans.detail import Detail, StoredDetail
from wattshed.plans.feeds import FEEDS
from wattshed.sources.tables import DEVICES, LOCATIONS, READINGS
from wattshed.storage import Layout, Partition, Table, Warehouse

# Supported materializations, each mapped to the layer used when a model does not specify one.
DEFAULT_LAYERS = {
    "table": "marts",
    "view": "staging",
    "incremental": "intermediate",
    "ephemeral": "intermediate",
}


@dataclass(frozen=True)
class Model:
    """A node in the build DAG.

    Attributes:
        inputs: Names of the upstream sources and models.
        definition: A function of the input DataFrames or, for a view, SQL with ``{input}`` placeholders.
        materialization: A 'table' is overwritten, and an 'incremental' model is written using its ``strategy``.
            A 'view' stores its SQL. An 'ephemeral' model is not persisted and is inlined into downstream plans.
        strategy: A function that writes a DataFrame to the table; see :mod:`wattshed.incremental.strategies`.
        monthly: Whether each monthly partition of a 'table' needs only the same month of its first input.
        revision: Anything a 'table' depends on besides its inputs. The table is rebuilt when either changes.
    """

    name: str
    inputs: tuple[str, ...]
    definition: Callable[..., DataFrame] | str
    custom_layer: str | None = None
    layout: Layout = field(default_factory=Layout)
    materialization: str = "table"
    strategy: Callable[[Table, DataFrame], object] = Table.append
    tags: tuple[str, ...] = ()
    monthly: bool = False
    revision: object = None

    def __post_init__(self) -> None:
        if self.materialization not in DEFAULT_LAYERS:
            raise ValueError(
                f"Unknown materialization {self.materialization!r} of model {self.name}."
            )

    @property
    def layer(self) -> str:
        return self.custom_layer or DEFAULT_LAYERS[self.materialization]

    @property
    def selectors(self) -> set[str]:
        """Selectors that match this model in a run: its name, layer and tags."""
        return {self.name, self.layer, *self.tags}

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name, self.layout)


@dataclass(frozen=True)
class Project:
    """A set of models with their target warehouse and source reader."""

    warehouse: Warehouse
    models: Mapping[str, Model]
    read_source: Callable[[str], DataFrame]
    full_refresh: bool = False

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a model or source."""
        model = self.models.get(name)
        if model is None:
            return self.read_source(name)
        if model.materialization == "ephemeral":
            return self._compute(model)
        if model.materialization == "view":
            return self.warehouse.view(model.layer, name)
        return model.table(self.warehouse).read()

    def store(self, model: Model) -> None:
        """Update a model from its inputs according to its materialization."""
        target = model.table(self.warehouse)
        if model.materialization == "table":
            self._refresh(model)
        elif model.materialization == "view":
            tables = {
                name: self.models[name].table(self.warehouse) for name in model.inputs
            }
            self.warehouse.create_view(
                model.layer, model.name, model.definition, **tables
            )
        elif model.materialization == "incremental":
            model.strategy(target, self._compute(model))

    def _refresh(self, model: Model) -> None:
        primary_input, *other_inputs = model.inputs
        dependency_states = [
            model.revision,
            *(self._states(name, Layout()) for name in other_inputs),
        ]
        states = (
            self._states(primary_input, model.layout)
            if model.monthly
            else {None: self._states(primary_input, Layout())}
        )
        if dependency_states != [None]:
            states = {
                partition: (state, dependency_states)
                for partition, state in states.items()
            }

        def compute_partitions(months: Collection[Partition] | None) -> DataFrame:
            if months is None or not model.monthly:
                return self._compute(model)
            input_table = self._stored(primary_input)
            df = (
                input_table.read(months)
                if input_table
                else filter_to_partitions(
                    self.read(primary_input), model.layout, months
                )
            )
            return model.definition(df, *map(self.read, other_inputs))

        target = model.table(self.warehouse)
        refresh(
            target,
            model.layout,
            states,
            compute_partitions,
            by_partition=model.monthly,
            full=self.full_refresh,
        )

    def _states(self, name: str, layout: Layout) -> PartitionStates:
        """Return change detection state from a table's partition directories, or by checksumming any other input."""
        table = self._stored(name)
        return (
            table.partitions()
            if table
            else compute_partition_checksums(self.read(name), layout)
        )

    def _stored(self, name: str) -> Table | None:
        model = self.models.get(name)
        return (
            model.table(self.warehouse)
            if model and model.materialization in ("table", "incremental")
            else None
        )

    def _compute(self, model: Model) -> DataFrame:
        return model.definition(*map(self.read, model.inputs))


def get_standard_models(as_of: datetime) -> dict[str, Model]:
    """Return the models for the warehouse's eleven tables and two views, keyed by name."""
    add_audit_columns = partial(raw.stamp, as_of=as_of)
    models = [
        Model(
            "raw_energy_consumption",
            (READINGS,),
            add_audit_columns,
            "raw",
            raw.READINGS_LAYOUT,
            monthly=True,
        ),
        Model("raw_devices", (DEVICES,), add_audit_columns, "raw", raw.DEVICES_LAYOUT),
        Model(
            "raw_locations",
            (LOCATIONS,),
            add_audit_columns,
            "raw",
            raw.LOCATIONS_LAYOUT,
        ),
        Model(
            "ods_energy_consumption",
            ("raw_energy_consumption",),
            ods.valid_readings,
            "ods",
            raw.READINGS_LAYOUT,
            monthly=True,
        ),
        Model(
            "ods_devices",
            ("raw_devices",),
            partial(ods.valid_devices, as_of=as_of),
            "ods",
            raw.DEVICES_LAYOUT,
            # Maintenance status changes just after midnight, so the date alone is not enough.
            revision=(as_of.date(), as_of.time() > time.min),
        ),
        Model(
            "ods_locations",
            ("raw_locations",),
            ods.valid_locations,
            "ods",
            raw.LOCATIONS_LAYOUT,
        ),
        Model(
            "dds_energy_consumption",
            ("ods_energy_consumption", "ods_devices", "ods_locations"),
            lambda readings, devices, locations: Detail(
                readings, devices, locations
            ).rows_to_store(),
            "dds",
            raw.READINGS_LAYOUT,
            monthly=True,
        ),
        Model(
            "cdm_energy_consumption_daily",
            ("dds_energy_consumption",),
            lambda detail: cdm.build_daily_consumption(StoredDetail(detail)),
            "cdm",
            cdm.DAILY_LAYOUT,
            monthly=True,
        ),
        Model(
            "cdm_device_performance",
            ("dds_energy_consumption",),
            lambda detail: cdm.build_device_performance(StoredDetail(detail)),
            "cdm",
            cdm.PERFORMANCE_LAYOUT,
        ),
    ]
    for feed in FEEDS:
        clean_feed = partial(feed.clean, as_of=as_of)
        models += [
            Model(
                feed.clean_name,
                (feed.name,),
                clean_feed,
                "dds",
                feed.clean_layout,
                tags=(feed.name, "clean"),
                monthly=True,
            ),
            Model(
                feed.view_name,
                (feed.clean_name,),
                feed.view_query,
                "dds",
                materialization="view",
                tags=(feed.name, "view"),
            ),
        ]
    return {model.name: model for model in models}
