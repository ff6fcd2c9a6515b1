"""Detail (DDS) layer: valid readings joined to their active device and their location.

A dimension table may contain duplicate ids, and each duplicate fans out that id's readings in the join.
Aggregations avoid the fan-out: they group each dimension by the attributes they use and carry the
join multiplicity as a weight in the ``copies`` column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hour

from wattshed.defaults import AS_OF
from wattshed.functions.sql import Expressions, case_when, aliased_columns
from wattshed.functions.times import bucket_start, iso_weekday, month_start
from wattshed.operators.joins import lookup_join, estimate_group_sizes
from wattshed.plans.ods import (
    load_valid_devices,
    load_valid_locations,
    load_valid_readings,
)
from wattshed.plans.raw import READINGS_LAYOUT
from wattshed.session import (
    MAX_TASK_INPUT_BYTES,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from wattshed.storage import Warehouse
from wattshed.storage.scans import ensure_splittable
from wattshed.storage.scratch import materialize, scratch_scope

# Fixed thresholds for flagging a valid reading as an anomaly.
HIGH_CONSUMPTION_KWH = 200
LOW_CONSUMPTION_KWH = 10
HIGH_CONSUMPTION = f"energy_kwh > {HIGH_CONSUMPTION_KWH}"
LOW_CONSUMPTION = f"energy_kwh < {LOW_CONSUMPTION_KWH}"
VOLTAGE_ANOMALY = "voltage NOT BETWEEN 200 AND 240"

# Larger values pass validation but indicate a counter overflow, so models of normal load exclude them.
NO_COUNTER_OVERFLOW = "energy_kwh < 10000"

# Time grains for aggregating the detail rows.
BY_HOUR = {"hour_start": "hour_start"}
BY_DATE = {"date": "CAST(timestamp AS DATE)"}
BY_MONTH = {"month_start": "month_start"}

_JOIN_KEYS = ("device_id", "location_id")
_STANDARD_SUMS = {"readings": "1L", "sum_kwh": "energy_kwh"}

DEVICE_ATTRIBUTES = (
    "device_name",
    "device_type",
    "device_category",
    "manufacturer",
    "model",
    "device_status",
    "device_maintenance_status",
)
LOCATION_ATTRIBUTES = (
    "location_name",
    "region",
    "city",
    "country",
    "location_type",
    "region_category",
    "timezone_offset_hours",
)
DETAIL_COLUMNS = (
    "device_id",
    "location_id",
    "timestamp",
    "energy_kwh",
    "energy_wh",
    "voltage",
    "current_amp",
    "power_factor",
    "actual_power_factor",
    "apparent_power_va",
    "calculated_power_w",
    "temperature",
    "humidity",
    "temperature_status",
    "humidity_status",
    "consumption_anomaly",
    "voltage_anomaly",
    *DEVICE_ATTRIBUTES,
    *LOCATION_ATTRIBUTES,
    "hour_start",
    "day_start",
    "month_start",
    "day_of_week",
    "hour_of_day",
    "inserted_at",
    "source",
)


def with_measures_and_flags(readings: DataFrame) -> DataFrame:
    """Add derived electrical measures, anomaly flags and time keys to valid readings."""
    return readings.withColumns(
        {
            "energy_wh": F.expr("energy_kwh * 1000"),
            "apparent_power_va": F.expr("voltage * current_amp"),
            "actual_power_factor": F.expr(
                "try_divide(calculated_power_w, voltage * current_amp)"
            ),
            "consumption_anomaly": case_when(
                {
                    "high_consumption": HIGH_CONSUMPTION,
                    "low_consumption": LOW_CONSUMPTION,
                },
                "normal_consumption",
            ),
            "voltage_anomaly": case_when(
                {"voltage_anomaly": VOLTAGE_ANOMALY}, "normal_voltage"
            ),
            "hour_start": bucket_start("timestamp", "hour"),
            "day_start": bucket_start("timestamp", "day"),
            "month_start": month_start("timestamp"),
            "day_of_week": iso_weekday("timestamp"),
            "hour_of_day": hour("timestamp"),
        }
    )


def join_dimensions(
    facts: DataFrame,
    devices: DataFrame,
    locations: DataFrame,
    how: str = "inner",
    *,
    aggregated: bool = False,
) -> DataFrame:
    """Join facts to the device and location dimensions.

    If neither dimension can be broadcast, joining directly would shuffle all readings twice. Instead, the dimensions
    are joined to the distinct (device, location) key pairs, and the readings are shuffled at most once to join that
    result. ``aggregated`` facts are small, so they are joined directly, materialized if needed to avoid recomputation.
    """

    def join_device_and_location(df: DataFrame) -> DataFrame:
        with_device = lookup_join(df, devices, ["device_id"], how)
        return lookup_join(
            with_device,
            locations,
            ["location_id"],
            how,
            sizes=estimate_group_sizes(df, ["location_id"]),
        )

    if aggregated:
        return join_device_and_location(
            facts if fits_broadcast(devices, locations) else materialize(facts)
        )
    if fits_broadcast(devices) or fits_broadcast(locations):
        return join_device_and_location(facts)
    key_counts = materialize(facts.groupBy(*_JOIN_KEYS).count())
    return lookup_join(
        facts,
        materialize(join_device_and_location(key_counts.drop("count"))),
        _JOIN_KEYS,
        how,
        sizes=key_counts,
    )


@dataclass(frozen=True)
class Detail:
    """Builds detail rows and their aggregates from the ODS readings, devices and locations."""

    readings: DataFrame
    devices: DataFrame
    locations: DataFrame

    @classmethod
    def from_sources(
        cls, spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
    ) -> Detail:
        return cls(
            load_valid_readings(spark, data_dir, as_of),
            load_valid_devices(spark, data_dir, as_of),
            load_valid_locations(spark, data_dir, as_of),
        )

    def where(self, condition: str) -> Detail:
        """Return a copy with the readings filtered by ``condition``."""
        return replace(self, readings=self.readings.where(condition))

    def rows(self) -> DataFrame:
        """Return one row per matching combination of reading, active device row and location row."""
        return with_measures_and_flags(
            join_dimensions(self.readings, *self._registers())
        ).selectExpr(*DETAIL_COLUMNS)

    def rows_to_store(self) -> DataFrame:
        """Return :meth:`rows`, partitioned so that each task writes to only a few monthly partitions.

        A shuffle join with a large dimension spreads each month over all tasks, so the result is range-repartitioned.
        Each task sorts a full range of wide rows, so file-backed readings get more partitions once they are too large
        for the shuffle partition count. Large row groups are split before the join widens the rows, which also lets
        the join spread a skewed device key across tasks.
        """
        df = replace(self, readings=ensure_splittable(self.readings)).rows()
        if fits_broadcast(*self._registers()):
            return df
        range_columns = ("month_start", *READINGS_LAYOUT.sort_by)
        num_partitions = math.ceil(
            estimate_size_bytes(self.readings) / MAX_TASK_INPUT_BYTES
        )
        if (
            num_partitions > get_shuffle_partitions(df.sparkSession)
            and self.readings.inputFiles()
        ):
            return df.repartitionByRange(num_partitions, *range_columns)
        return df.repartitionByRange(*range_columns)

    def weighted(
        self, attributes: Sequence[str], columns: Sequence[str], *, reused: bool = False
    ) -> DataFrame:
        """Return ``columns`` per reading and distinct ``attributes``, with the detail row count in ``copies``.

        Set ``reused`` if several actions consume the result; it is then materialized if the join needs a shuffle.
        """
        dimensions = self._counted_registers(attributes)
        df = with_measures_and_flags(
            _with_join_multiplicity(self.readings, *dimensions)
        ).select(*attributes, *columns, "copies")
        return materialize(df) if reused and not fits_broadcast(*dimensions) else df

    def summarise(
        self, by: Expressions, attributes: Sequence[str], measures: Expressions
    ) -> DataFrame:
        """Aggregate ``measures`` per device, location, ``by`` and ``attributes``, counting each reading once.

        Readings are aggregated before the dimension joins to keep the join input small. Averages, minima and
        maxima match those of the detail rows; counts and sums match once multiplied by ``copies``.
        """
        grouped = with_measures_and_flags(self.readings).groupBy(
            *_JOIN_KEYS, *aliased_columns(by)
        )
        return _with_join_multiplicity(
            grouped.agg(*aliased_columns(measures)),
            *self._counted_registers(attributes),
            aggregated=True,
        )

    def subtotals(
        self,
        by: Expressions,
        attributes: Sequence[str],
        sums: Mapping[str, str] | None = None,
        extremes: Mapping[str, tuple[str, str]] | None = None,
    ) -> DataFrame:
        """Return partial aggregates (``readings``, ``sum_kwh``, ``peak_kwh`` and extra ``sums``) to roll up further.

        Each row belongs to one group of device, location, ``by`` and ``attributes``. It covers a single reading if the
        dimensions can be broadcast, and the whole group otherwise, so the join never shuffles individual readings.
        ``extremes`` maps extra output names to ('min' or 'max', column) pairs.
        """
        sums, extremes = {**_STANDARD_SUMS, **(sums or {})}, {
            "peak_kwh": ("max", "energy_kwh"),
            **(extremes or {}),
        }
        dimensions = self._counted_registers(attributes)
        if fits_broadcast(*dimensions):
            row_exprs = {**sums, **{name: expr for name, (_, expr) in extremes.items()}}
            partial_aggs = _with_join_multiplicity(
                _select_unaggregated_readings(
                    with_measures_and_flags(self.readings), by, (), row_exprs
                ),
                *dimensions,
            )
        else:
            sum_exprs = {name: f"sum({expr})" for name, expr in sums.items()}
            min_max_exprs = {
                name: f"{agg_func}({expr})"
                for name, (agg_func, expr) in extremes.items()
            }
            partial_aggs = self.summarise(by, attributes, sum_exprs | min_max_exprs)
        return partial_aggs.withColumns(
            {name: F.expr(f"{name} * copies") for name in sums}
        ).drop("copies")

    def _active_devices(self) -> DataFrame:
        return self.devices.where("status = 'active'").withColumnsRenamed(
            {
                "status": "device_status",
                "maintenance_status": "device_maintenance_status",
            }
        )

    def _registers(self) -> tuple[DataFrame, DataFrame]:
        devices = self._active_devices().select("device_id", *DEVICE_ATTRIBUTES)
        return devices, self.locations.select("location_id", *LOCATION_ATTRIBUTES)

    def _counted_registers(
        self, attributes: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the active devices and the locations, each grouped by id and ``attributes`` with a row count."""

        def count_by_key(
            dimension: DataFrame, key: str, count_column: str
        ) -> DataFrame:
            group_columns = [
                attribute for attribute in attributes if attribute in dimension.columns
            ]
            return dimension.groupBy(key, *group_columns).agg(
                count("*").alias(count_column)
            )

        return (
            count_by_key(self._active_devices(), "device_id", "device_rows"),
            count_by_key(self.locations, "location_id", "location_rows"),
        )


@dataclass(frozen=True)
class StoredDetail:
    """Pre-joined detail rows. Gives marts the aggregation methods of :class:`Detail` without a join."""

    stored: DataFrame

    def weighted(
        self, attributes: Sequence[str], columns: Sequence[str], *, reused: bool = False
    ) -> DataFrame:
        return self.stored.selectExpr(*attributes, *columns, "1L AS copies")

    def summarise(
        self, by: Expressions, attributes: Sequence[str], measures: Expressions
    ) -> DataFrame:
        return self.stored.groupBy(*_JOIN_KEYS, *aliased_columns(by), *attributes).agg(
            *aliased_columns({**measures, "copies": "1L"})
        )

    def subtotals(
        self,
        by: Expressions,
        attributes: Sequence[str],
        sums: Mapping[str, str] | None = None,
    ) -> DataFrame:
        return _select_unaggregated_readings(
            self.stored, by, attributes, {**_STANDARD_SUMS, **(sums or {})}
        )


def _with_join_multiplicity(
    facts: DataFrame, devices: DataFrame, locations: DataFrame, aggregated: bool = False
) -> DataFrame:
    joined = join_dimensions(facts, devices, locations, aggregated=aggregated)
    return joined.selectExpr(
        "* EXCEPT (device_rows, location_rows)", "device_rows * location_rows AS copies"
    )


def _select_unaggregated_readings(
    df: DataFrame, by: Expressions, attributes: Sequence[str], sums: Expressions
) -> DataFrame:
    return df.select(
        *_JOIN_KEYS,
        *attributes,
        *aliased_columns({**by, **sums, "peak_kwh": "energy_kwh"}),
    )


def dds_energy_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the denormalised readings table with device and location attributes, anomaly flags and time keys.

    Only readings with an active device and a known location are included.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(
        "dds", "dds_energy_consumption", READINGS_LAYOUT
    )
    with scratch_scope():
        return table.replace(
            Detail.from_sources(spark, data_dir, as_of).rows_to_store()
        ).read()
