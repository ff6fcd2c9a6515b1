"""Parse saved responses from the power exchange's price API into market data rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.json import parse_json_object, parse_json_array, json_text
from wattshed.functions.sql import case_when, let, literal
from wattshed.functions.text import strict_cast
from wattshed.operators.shaping import repartition_small_input, with_computed_once
from wattshed.session import cached
from wattshed.sources.tables import PRICE_RESPONSES, read_source
from wattshed.storage import Layout, Warehouse

log = logging.getLogger(__name__)

# Value of the ``source`` column for market data from the price API.
PRICE_SOURCE = "nordpool_api"

_BODY_SCHEMA = {"data": "array<variant>"}
_ELEMENT_FIELDS = {"price": "variant", "volume": "variant"}
_ELEMENT_SCHEMA = "struct<price: variant, volume: variant>"


def _parse_amount_sql(field: str) -> str:
    """Build SQL that parses a number or plain numeric string, yielding 0 if the field is missing or null if invalid."""
    number_sql = f"IF(text IS NULL, try_cast(string({field}) AS DOUBLE), {strict_cast('text', 'double')})"
    return f"IF({field} IS NULL, 0D, {let('text', json_text(field), number_sql)})"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response body with ``quotes``: the elements of 'data' before the first invalid one.

    ``elements`` is the full array length; both it and ``quotes`` are null if the body has no such array. Variants
    reject duplicate keys at any depth, so a body that can't be parsed whole falls back to per-element parsing.
    """
    whole_body_sql = f"transform({parse_json_object('body', _BODY_SCHEMA)}.data, e -> try_cast(e AS {_ELEMENT_SCHEMA}))"
    quote_sql = f"named_struct('price', {_parse_amount_sql('e.price')}, 'volume', {_parse_amount_sql('e.volume')})"
    parse_exprs = (whole_body_sql, parse_json_array("body", "data", _ELEMENT_FIELDS))
    items_sql = ", ".join(
        f"transform({expr}, e -> IF(e IS NULL, NULL, {quote_sql}))"
        for expr in parse_exprs
    )
    parsed_df = with_computed_once(
        repartition_small_input(responses_df), "items", f"coalesce({items_sql})"
    )
    valid_flags_sql = (
        "transform(items, item -> item.price IS NOT NULL AND item.volume IS NOT NULL)"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (body, items)",
        "array_size(items) AS elements",
        f"slice(items, 1, int(array_position(array_append({valid_flags_sql}, false), false)) - 1) AS quotes",
    )


def build_market_data(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_responses` into one row per quote, timestamped with the fetch time."""
    return parsed_df.selectExpr(
        "*", "posexplode(quotes) AS (position, quote)"
    ).selectExpr(
        "response_id",
        "position + 1 AS item_no",
        "fetched_at AS timestamp",
        "area AS trading_zone",
        "quote.price AS price_eur_mwh",
        "quote.volume AS volume_mwh",
        f"{literal(PRICE_SOURCE)} AS source",
    )


def get_incomplete_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the incomplete responses from :func:`parse_responses`, flagged as 'unreadable' or 'ended_early'."""
    problem_expr = case_when(
        {"unreadable": "elements IS NULL", "ended_early": "accepted < elements"}
    )
    return (
        parsed_df.selectExpr(
            "* EXCEPT (quotes)", "coalesce(array_size(quotes), 0) AS accepted"
        )
        .withColumn("problem", problem_expr)
        .where("problem IS NOT NULL")
    )


def market_api_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one market data row per quote in the saved price responses.

    Quotes are accepted up to a response's first invalid element. Unparseable and partially loaded responses are
    written to ``quarantine.price_responses``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    quotes_table = warehouse.table(
        "ods", "market_api_quotes", Layout(sort_by=("timestamp", "trading_zone"))
    )
    quarantine_table = warehouse.table("quarantine", "price_responses")
    with cached(
        parse_responses(read_source(spark, data_dir, PRICE_RESPONSES))
    ) as parsed_df:
        quotes_table.replace(build_market_data(parsed_df))
        quarantine_table.replace(get_incomplete_responses(parsed_df))
    if incomplete_count := quarantine_table.read().count():
        log.warning(
            "%d price responses were unreadable or ended early; see %s",
            incomplete_count,
            quarantine_table,
        )
    return quotes_table.read()


def market_api_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparseable or partially parsed price responses, so that they can be fetched again."""
    return get_incomplete_responses(
        parse_responses(read_source(spark, data_dir, PRICE_RESPONSES))
    )
