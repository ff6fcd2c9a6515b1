"""Audit stored models against the minimum quality score for their layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wattshed.defaults import AS_OF
from wattshed.functions.sql import literal, aliased_columns, quote
from wattshed.plans.feeds import FEEDS
from wattshed.quality.checks import (
    Check,
    UniqueKeyCheck,
    business_rule,
    completeness,
    format_check,
    load_checks,
    run_checks,
    get_required_tables,
)
from wattshed.quality.gates import LAYER_MIN_SCORES
from wattshed.quality.log import append_to_log
from wattshed.quality.suite import CHECK_CATEGORIES, compute_weighted_scores
from wattshed.sources.tables import read_available_tables
from wattshed.storage import Table, Warehouse

log = logging.getLogger(__name__)

# Models audited by default, mapped to their expected unique key.
MODEL_KEYS = {
    "ods.ods_energy_consumption": ("device_id", "timestamp"),
    "ods.ods_devices": ("device_id",),
    "ods.ods_locations": ("location_id",),
    "dds.dds_energy_consumption": ("device_id", "timestamp"),
    **{f"dds.{feed.clean_name}": feed.key for feed in FEEDS},
    "cdm.cdm_energy_consumption_daily": ("date", "device_id", "location_id"),
    "cdm.cdm_device_performance": ("device_id", "location_id"),
}

# Suffixes of energy and power columns, whose values should be positive.
POSITIVE_UNITS = ("_kwh", "_mw", "_mwh")

_MIN_SCORES = {**LAYER_MIN_SCORES, "cdm": LAYER_MIN_SCORES["marts"]}


def derive_standard_checks(table: Table, key: Sequence[str]) -> list[Check]:
    """Derive checks from a model's unique key, column names and data types."""
    table_name = str(table)
    checks = [
        UniqueKeyCheck(
            table_name, ",".join(key), "uniqueness", key=tuple(key), null_is_value=True
        )
    ]
    for name, data_type in table.read([]).dtypes if table.exists() else ():
        checks.append(completeness(table_name, name))
        if data_type == "string":
            checks.append(
                format_check(
                    table_name,
                    name,
                    f"{quote(name)} <> '' AND {quote(name)} = trim({quote(name)})",
                )
            )
        if name.endswith(POSITIVE_UNITS):
            checks.append(business_rule(table_name, name, f"{quote(name)} > 0"))
    return checks


def compute_model_scores(results_df: DataFrame) -> DataFrame:
    """Return each checked table's counts and weighted scores, and whether it meets its layer's minimum score."""
    count_aggs = {
        "row_count": "max(total_rows)",
        "total_checks": "count(*)",
        "passed_checks": "count_if(result = 'PASS')",
        "invalid_total": "sum(invalid_rows)",
    }
    min_score_cases = " ".join(
        f"WHEN {literal(layer)} THEN {literal(score)}"
        for layer, score in _MIN_SCORES.items()
    )
    scores_df = (
        results_df.groupBy("table_name")
        .agg(*aliased_columns(count_aggs))
        .join(compute_weighted_scores(results_df), "table_name", "left")
    )
    return scores_df.fillna({"dq_score": 0.0}).selectExpr(
        "substring_index(table_name, '.', -1) AS model",
        "substring_index(table_name, '.', 1) AS layer",
        *count_aggs,
        *CHECK_CATEGORIES,
        "dq_score",
        f"CASE layer {min_score_cases} ELSE 0D END AS min_score",
        "dq_score >= min_score AS meets_minimum",
    )


def audit(
    warehouse: Warehouse, *, as_of: datetime = AS_OF, configuration: str | None = None
) -> DataFrame:
    """Score the built models, or the tables and views listed as 'layer.name' in a TOML ``configuration``.

    All check results are appended to the quality log. Models below their layer's minimum score are logged as
    warnings and written to ``dq_checks.model_alerts``.
    """
    if configuration:
        checks = load_checks(configuration)
    else:
        checks = [
            check
            for name, key in MODEL_KEYS.items()
            for check in derive_standard_checks(warehouse.find(name), key)
        ]
    tables = read_available_tables(
        warehouse, warehouse.root, get_required_tables(checks)
    )
    results_df = (
        warehouse.table("dq_checks", "model_results")
        .replace(run_checks(warehouse.spark, tables, checks))
        .read()
    )
    append_to_log(warehouse, results_df, as_of)
    scores_df = compute_model_scores(results_df)
    alerts_df = (
        warehouse.table("dq_checks", "model_alerts")
        .replace(scores_df.where("NOT meets_minimum"))
        .read()
    )
    for alert in alerts_df.select("layer", "model", "dq_score", "min_score").collect():
        log.warning("%s.%s scores %s, below its layer's minimum of %s", *alert)
    return scores_df
