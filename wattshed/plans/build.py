"""Scheduled warehouse build: validate the sources, materialize the models in dependency order, then test them."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattshed.defaults import AS_OF
from wattshed.functions.sql import literal
from wattshed.operators.shaping import union_by_name
from wattshed.plans.models import Model, Project, get_standard_models
from wattshed.quality.assertions import load_assertions, run_and_store
from wattshed.quality.checks import load_checks, run_checks
from wattshed.quality.log import append_to_log
from wattshed.session import action_pool, map_concurrently, create_literal_df
from wattshed.sources.tables import read_source, find_schema_mismatches
from wattshed.storage import Warehouse

log = logging.getLogger(__name__)

# Names of the energy column in the different layers. Their totals are used for reconciliation between layers.
_ENERGY_COLUMNS = ("energy_kwh", "total_energy_kwh", "total_energy_consumed_kwh")


class BuildError(RuntimeError):
    """Raised when models fail, after all unaffected models are built and the results are recorded."""


class ModelResult(NamedTuple):
    """Result of one model run, with status 'success', 'error' or 'skipped'."""

    model: str
    status: str
    duration_seconds: float = 0.0
    message: str | None = None


def select_models(models: Mapping[str, Model], selectors: Sequence[str]) -> list[Model]:
    """Return the models whose name, layer or tag is in ``selectors``, or all models if ``selectors`` is empty."""
    unknown = set(selectors).difference(*(model.selectors for model in models.values()))
    if unknown:
        raise ValueError(f"No model has the name, layer or tag {sorted(unknown)}.")
    return [
        model
        for model in models.values()
        if not selectors or model.selectors & set(selectors)
    ]


def check_sources(
    warehouse: Warehouse, data_dir: str, names: Sequence[str], as_of: datetime
) -> list[ModelResult]:
    """Run and log data quality checks on the named sources, and return an error for each invalid schema."""
    spark = warehouse.spark

    def get_schema_error(name: str) -> str:
        try:
            return "; ".join(find_schema_mismatches(spark, data_dir, name))
        except AnalysisException as error:
            return str(error)

    schema_errors = dict(zip(names, map_concurrently(spark, get_schema_error, names)))
    valid_sources = {
        name: read_source(spark, data_dir, name)
        for name in names
        if not schema_errors[name]
    }
    if checks := [check for check in load_checks() if check.table in valid_sources]:
        append_to_log(warehouse, run_checks(spark, valid_sources, checks), as_of)
    return [
        ModelResult(name, "error", message=message)
        for name, message in schema_errors.items()
        if message
    ]


def run_models(
    project: Project,
    models: Sequence[Model],
    failed_sources: Sequence[ModelResult] = (),
) -> list[ModelResult]:
    """Materialize each model as soon as its inputs are ready, skipping those downstream of a failure."""
    failed_source_names = {result.model for result in failed_sources}
    futures: dict[str, Future[ModelResult]] = {}

    def is_available(name: str) -> bool:
        return (
            futures[name].result().status == "success"
            if name in futures
            else name not in failed_source_names
        )

    def run_model(model: Model) -> ModelResult:
        if unavailable_inputs := [
            name for name in model.inputs if not is_available(name)
        ]:
            return ModelResult(
                model.name, "skipped", message=f"needs {', '.join(unavailable_inputs)}"
            )
        start_time = time.monotonic()
        try:
            project.store(model)
        except Exception as error:
            log.exception("Model %s failed", model.name)
            return ModelResult(
                model.name, "error", time.monotonic() - start_time, str(error)
            )
        return ModelResult(model.name, "success", time.monotonic() - start_time)

    selected = {model.name: model for model in models}
    sorter = TopologicalSorter(
        {name: selected.keys() & model.inputs for name, model in selected.items()}
    )
    with action_pool(project.warehouse.spark) as submit:
        for name in sorter.static_order():
            futures[name] = submit(run_model, selected[name])
    return [*failed_sources, *(future.result() for future in futures.values())]


def record_model_results(
    warehouse: Warehouse, results: Sequence[ModelResult], as_of: datetime
) -> None:
    """Append a run's outcomes to ``audit.model_runs``."""
    df = create_literal_df(
        warehouse.spark,
        results,
        "model string, status string, duration_seconds double, message string",
    )
    warehouse.table("audit", "model_runs").append(
        df.selectExpr(f"{literal(as_of)} AS run_at", "*").coalesce(1)
    )


def describe_models(project: Project, models: Sequence[Model]) -> DataFrame:
    """Return each built model's layer, materialization, row count and total energy."""

    def describe_model(model: Model) -> DataFrame:
        df = project.read(model.name)
        energy_expr = next(
            (name for name in _ENERGY_COLUMNS if name in df.columns),
            "CAST(NULL AS DOUBLE)",
        )
        return df.selectExpr(
            f"{literal(model.name)} AS model",
            f"{literal(model.layer)} AS layer",
            f"{literal(model.materialization)} AS materialization",
            "count(*) AS row_count",
            f"sum({energy_expr}) AS energy_kwh",
        )

    return union_by_name(map(describe_model, models))


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    select: Sequence[str] = (),
    full_refresh: bool = False,
) -> DataFrame:
    """Build and test all models, or those selected by name, layer or tag, and return a summary.

    Tables and monthly partitions with unchanged inputs are not rebuilt unless ``full_refresh`` is set.

    Failed data quality checks and tests only warn. If a model fails, its downstream models are skipped
    and :class:`BuildError` is raised once the rest of the build has finished.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    project = Project(
        warehouse,
        get_standard_models(as_of),
        partial(read_source, spark, data_dir),
        full_refresh,
    )
    models = select_models(project.models, select)

    sources = sorted(
        {name for model in models for name in model.inputs} - project.models.keys()
    )
    results = run_models(
        project, models, check_sources(warehouse, data_dir, sources, as_of)
    )
    record_model_results(warehouse, results, as_of)

    built_models = {result.model for result in results if result.status == "success"}
    if tests := [test for test in load_assertions() if test.model in built_models]:
        run_and_store(
            warehouse,
            {name: project.read(name) for name in {test.model for test in tests}},
            tests,
        )

    if errors := [
        f"{result.model}: {result.message}"
        for result in results
        if result.status == "error"
    ]:
        raise BuildError("\n".join(errors))
    return describe_models(project, models)
