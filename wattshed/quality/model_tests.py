"""Run the data tests declared for the standard models, independently of a build."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattshed.defaults import AS_OF
from wattshed.plans.models import Project, get_standard_models
from wattshed.quality.assertions import load_assertions, run_and_store
from wattshed.sources.tables import read_source
from wattshed.storage import Warehouse


def warehouse_test_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    specification: str | None = None,
) -> DataFrame:
    """Test the models, store the failing rows and return 'PASS', 'WARN' or 'ERROR' per test.

    ``specification`` is the path to a TOML file of tests. Materialized models are read from the warehouse;
    models that have not been materialized yet are computed from their inputs.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    models = get_standard_models(as_of)
    for name, model in models.items():
        if model.materialization == "table" and not model.table(warehouse).exists():
            models[name] = replace(model, materialization="ephemeral")
    project = Project(warehouse, models, partial(read_source, spark, data_dir))
    tests = load_assertions(specification)
    tested_models = {test.model for test in tests} & models.keys()
    return run_and_store(
        warehouse, {name: project.read(name) for name in tested_models}, tests
    )
