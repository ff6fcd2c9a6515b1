"""Tests for reading sources, CSV uploads and price API responses. All malformed inputs are synthetic."""

from __future__ import annotations

import pytest

from tests import synthetic
from tests.support import make_source_df, rows_of, collect_column, write_sources
from wattshed.sources.csv_files import (
    SEED_LAYER,
    get_invalid_lines,
    get_valid_records,
    load_seeds,
    read_csv_lines,
)
from wattshed.sources.history import store_history
from wattshed.sources.price_responses import market_api_load, parse_responses
from wattshed.sources.tables import (
    CSV_LINES,
    MESSAGES,
    PRICE_RESPONSES,
    RIVER_FLOW,
    read_source,
    find_schema_mismatches,
    list_sources,
)
from wattshed.streaming.topics import validate_messages


def device_type_lines(spark, *lines: str):
    rows = (
        {"file_name": "device_types.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 2)
    )
    return make_source_df(spark, CSV_LINES, *rows)


def test_csv_fields_are_unquoted_and_content_is_preserved(spark):
    lines_df = device_type_lines(
        spark, '007, Счётчик ,"say ""hi"", twice",-1,,"220",""'
    )
    assert rows_of(get_valid_records(lines_df, "device_types")) == [
        ("device_types.csv", 2, 7, " Счётчик ", 'say "hi", twice', -1, None, 220, None)
    ]


def test_invalid_csv_lines_report_rejection_reason(spark):
    expected_reasons = {
        '1,"open,b,0,1,220,1': "broken_quoting",
        '1,a"b,b,0,1,220,1': "broken_quoting",
        "": "wrong_field_count",
        "1,a,b,0,1,220,1,": "wrong_field_count",
        "1,a,b, 0,1,220,1": "unreadable_value",
    }
    assert (
        dict(
            rows_of(
                get_invalid_lines(device_type_lines(spark, *expected_reasons)),
                "line",
                "problem",
            )
        )
        == expected_reasons
    )


def test_long_csv_field_is_not_truncated(spark):
    lines_df = device_type_lines(spark, '1,a,"' + 'x"",' * 50_000 + '",0,1,220,1')
    assert collect_column(
        get_valid_records(lines_df, "device_types"), "description"
    ) == ['x",' * 50_000]


def test_csv_uploads_overwrite_seed_tables(spark, warehouse, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "device_types 1+2.csv").write_bytes(
        "\ufeffheader\r\n1,Счётчик,b,0,1,220,1\r\n2,short\r\n".encode()
    )
    (upload_dir / "device_types.txt").write_text("header\n3,a,b,0,1,220,1\n")
    for _ in range(2):
        quarantine = load_seeds(warehouse, read_csv_lines(spark, str(upload_dir)))
    loaded_df = warehouse.table(SEED_LAYER, "device_types").read()
    assert rows_of(loaded_df, "device_type_name", "is_active") == [("Счётчик", 1)]
    assert rows_of(quarantine.read()) == [
        ("device_types 1+2.csv", 3, "2,short", "wrong_field_count")
    ]


def test_response_parsing_stops_at_first_invalid_element(spark, warehouse, tmp_path):
    bodies = [
        '{"data": [{"price": 1.5}, {"price": "-2", "volume": 1e2}, {"price": null}, {"price": 3}]}',
        '{"data": [{"price": 1.5}',
        '{"data": []}',
    ]
    responses = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies, 1)
    ]
    data_dir = write_sources(tmp_path / "data", price_api_responses=responses)
    quotes_df = market_api_load(spark, data_dir, warehouse=warehouse)
    assert rows_of(
        quotes_df, "response_id", "item_no", "price_eur_mwh", "volume_mwh"
    ) == [(1, 1, 1.5, 0), (1, 2, -2, 100)]
    quarantine_df = warehouse.table("quarantine", "price_responses").read()
    assert rows_of(quarantine_df, "response_id", "accepted", "problem") == [
        (1, 2, "ended_early"),
        (2, 0, "unreadable"),
    ]


def test_landing_tables_are_readable_as_sources(spark, warehouse, small_data):
    original_df = read_source(spark, small_data, RIVER_FLOW)
    for data_dir in (small_data, small_data, f"file:{warehouse.root}/"):
        store_history(warehouse, data_dir, RIVER_FLOW)
    assert list_sources(spark, warehouse.root) == [RIVER_FLOW]
    assert rows_of(read_source(spark, warehouse.root, RIVER_FLOW)) == rows_of(
        original_df
    )


def test_schema_mismatches_are_reported(spark, small_data, tmp_path):
    mismatched_df = read_source(spark, small_data, RIVER_FLOW).selectExpr(
        "* EXCEPT (timestamp, ges_name)", "1 AS ges_name"
    )
    mismatched_df.write.parquet(f"{tmp_path}/river_flow.parquet")
    assert find_schema_mismatches(spark, str(tmp_path), RIVER_FLOW) == [
        "timestamp should be timestamp_ntz but is missing",
        "ges_name should be string but is int",
    ]


def test_generated_sources_are_valid_and_do_not_overwrite_existing_data(
    spark, tmp_path
):
    data_dir = str(tmp_path)
    counts = dict(
        rows_of(synthetic.generate_sources(spark, data_dir, reading_count=800))
    )
    assert (counts[RIVER_FLOW], counts[MESSAGES]) == (100, 180)
    assert not any(find_schema_mismatches(spark, data_dir, name) for name in counts)
    assert (
        validate_messages(read_source(spark, data_dir, MESSAGES))
        .where("reason IS NOT NULL")
        .isEmpty()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        synthetic.generate_sources(spark, data_dir, reading_count=800)


def test_fallback_quotes_are_deterministic_and_tagged_with_source(spark):
    quotes_df = synthetic.market_data(spark, 70, fallback=True)
    assert rows_of(quotes_df) == rows_of(
        synthetic.market_data(spark, 70, fallback=True)
    )
    assert (
        set(collect_column(quotes_df, "trading_zone"))
        == synthetic.FALLBACK_ZONES.keys()
    )
    assert set(collect_column(quotes_df, "source")) == {"fallback_generator"}
    assert all(
        30 <= price <= 90 for price in collect_column(quotes_df, "price_eur_mwh")
    )


def test_duplicate_json_key_in_ignored_field_does_not_drop_quotes(spark):
    # Every synthetic response except the first ends with an invalid element.
    elements = '{"price":1,"volume":2},{"price":"3","volume":4,"n":1,"n":2}'
    suffixes = [
        "",
        ',"{\\"price\\":5}"',
        ',{"price":null}',
        ',{"price":{"n":1,"n":2}}',
        ",[{}]",
    ]
    responses_df = make_source_df(
        spark,
        PRICE_RESPONSES,
        *({"body": f'{{"data":[{elements}{suffix}]}}'} for suffix in suffixes),
    )
    assert rows_of(parse_responses(responses_df), "elements", "quotes") == [
        (n, [(1, 2), (3, 4)]) for n in (2, 3, 3, 3, 3)
    ]
