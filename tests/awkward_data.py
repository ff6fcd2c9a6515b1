"""Small synthetic test sources dominated by nulls, ties, duplicates and boundary values.

Every column is sampled from a small pool to force key collisions. Malformed strings are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

# Load and report window boundaries, US daylight saving transitions, and extreme clock skew.
_BASE_TIMESTAMPS = [
    datetime(2024, 10, 1),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 2, 15),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 13),
    datetime(2025, 3, 19),
    datetime(2025, 3, 20),
    datetime(2020, 1, 1),
    datetime(1970, 1, 1),
    datetime(2024, 11, 3, 1, 30),
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -0.000001, 0.5, 3600, -3600, 7200.000001)
]

TIMES = [
    timestamp + offset for timestamp in _BASE_TIMESTAMPS for offset in _TIME_OFFSETS
]
DATES = [
    None,
    date(2024, 3, 19),
    date(2024, 3, 20),
    date(2024, 9, 19),
    date(2024, 9, 20),
    date(2026, 1, 1),
]
IDS = [None, -1, 0, 1, 1, 1, 2, 3, 2**40]
NAMES = [
    None,
    "",
    " ",
    "a",
    "a",
    "A",
    "a ",
    "й",
    "и\u0306",
    "\uffff",
    "\U0001f30a",
    "it's",
    "x\n",
]
STATUSES = [
    None,
    "active",
    "active",
    "active",
    "active",
    "Active",
    "inactive",
    "error",
    "unknown",
]
AMOUNTS = [None, -1.5, 0.0, 0.1, 0.1, 250.0, 1000.0, 10000.0, 10000.5, 100000.0]

_TIMESTAMP_STRINGS = [
    "2025-03-09T02:30:00.999999",
    "2025-03-09 02:30:00",
    "2025-03-01T00:00:00Z",
    "1741487400",
    "2025-03-01T01:00:00.5+03:00",
    "2025-02-28T22:00:00-05:30",
    "2025-03-01T00:10:00-00:30",
    "2025-02-30T00:00:00",
    "2025-03-01",
    " 2025-03-01T00:00:00",
    "174148740",
    "",
    None,
    1741487400,
]
_JSON_NUMBERS = [1, -2.5, 1e3, 0.1, 110.25, 110.25, 7, 8, 9, None, "3", True, [1]]


def _sample_rows(rng: random.Random, count: int, **columns: list) -> list[dict]:
    rows = [
        {name: rng.choice(values) for name, values in columns.items()}
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 5)


def _weighted_pool(common_values: list, edge_cases: list) -> list:
    return common_values * (6 * len(edge_cases) // len(common_values) + 1) + edge_cases


def _random_payload(rng: random.Random) -> str | None:
    fields = {
        "timestamp": _TIMESTAMP_STRINGS,
        **dict.fromkeys(
            ("river_name", "ges_name", "trading_zone", "sensor_id", "location"),
            [*NAMES, 5],
        ),
        **dict.fromkeys(
            ("water_level_m", "power_output_mw", "price_eur_mwh", "pressure"),
            _JSON_NUMBERS,
        ),
        "Flow_Rate_M3_S": ["ignored"],
    }
    text = json.dumps(
        {
            name: rng.choice(values)
            for name, values in fields.items()
            if rng.random() < 0.95
        },
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        _weighted_pool(
            [text, f" {text}\n"],
            [None, "", text[:-1], text + "x", text * 2, f"[{text}]", "1"],
        )
    )


def _random_response_body(rng: random.Random) -> str | None:
    amounts = _weighted_pool(
        [1, -2.5, 1e-7, "3.50", "-4"], [None, "1e3", " 5", "", True, {}]
    )
    quotes = [
        {
            name: rng.choice(amounts)
            for name in ("price", "volume", "Price")
            if rng.random() < 0.8
        }
        for _ in range(8)
    ]
    text = json.dumps(
        {
            "data": rng.choices(
                _weighted_pool(quotes, [None, 1, "{}", []]), k=rng.randrange(6)
            )
        }
    )
    return rng.choice(
        _weighted_pool(
            [text], [None, text[:-1], text + "]", '{"data": null}', '{"data": 1}', "[]"]
        )
    )


def _random_csv_lines(
    rng: random.Random, file_name: str, type_codes: str
) -> list[dict]:
    values_by_type = {
        "i": (["1", "2", "03", "-4", "0", "", '"5"'], ["+1", "1.0", " 1", "9" * 20]),
        "f": (["1.5", "-0.25", "7", ""], [".5", "1e3", "NaN"]),
        "t": (
            ["a", " a ", "", '""', '"a,b"', '"say ""hi"""', "Russia", "  ", "й", "007"],
            ['a"b', '"a', '"a"b'],
        ),
        "d": (["2024-02-29", ""], ["2023-02-29", "2024-1-1"]),
        "s": (
            ["2025-03-09 02:30:00", ""],
            ["2025-03-09T02:30:00", "2025-03-09 24:00:00"],
        ),
    }
    lines = ["header"]
    for _ in range(60):
        line = ",".join(
            rng.choice(values_by_type[code][rng.random() < 0.03]) for code in type_codes
        )
        lines.append(
            rng.choice(_weighted_pool([line], ["", line + ",", line.partition(",")[2]]))
        )
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def generate_edge_case_sources(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    nullable_times = [None, *TIMES]
    weighted_names = _weighted_pool(["a", "b"], NAMES)
    sampled_times = [None, *rng.sample(TIMES, 12)]
    log_times = rng.choices(TIMES, k=400)
    return {
        "energy_consumption_raw": _sample_rows(
            rng,
            1500,
            device_id=[*IDS, 77],
            location_id=[*IDS, 77],
            timestamp=nullable_times,
            energy_kwh=_weighted_pool(
                [9.99, 10.0, 91.14, 91.14, 200.0, 200.01], [None, 0.0, -3.0, 1e4, 4e6]
            ),
            voltage=_weighted_pool(
                [180.0, 199.9, 200.0, 240.0, 240.1, 250.0], [None, 179.9, 250.1]
            ),
            current_amp=_weighted_pool([0.01, 12.0], [None, 0.0]),
            power_factor=_weighted_pool(
                [0.5, 0.85, 0.9, 0.95, 1.0], [None, 0.49, 50.0, 100.0]
            ),
            temperature=_weighted_pool(
                [-50.0, -0.1, 0.0, 80.0, 80.1, 100.0], [None, 100.1]
            ),
            humidity=_weighted_pool(
                [0.0, 19.9, 20.0, 80.0, 80.9, 100.0], [None, -128.9, 127.9, 128.0]
            ),
            raw_data=[None, "", "{}", ' {"a": [1]} ', "{} x", "[]", '{"a"', "null"],
            received_at=TIMES,
        ),
        "devices_raw": _sample_rows(
            rng,
            24,
            device_id=IDS,
            device_name=weighted_names,
            device_type=[None, "battery", "battery", "solar_panel", "Battery", ""],
            location_id=IDS,
            manufacturer=weighted_names,
            model=weighted_names,
            installation_date=DATES,
            last_maintenance_date=DATES,
            status=STATUSES,
        ),
        "locations_raw": _sample_rows(
            rng,
            14,
            location_id=IDS,
            region=_weighted_pool(["North", "north", ""], [None]),
            city=weighted_names,
            address=NAMES,
            latitude=_weighted_pool([-90.0, 90.0], [None, 90.1]),
            longitude=_weighted_pool([-180.0, 180.0], [-180.1]),
            timezone=[
                "Europe/Moscow",
                "Asia/Vladivostok",
                "Europe/Kaliningrad",
                "UTC",
                "UTC\n",
                "A/B",
                "a/B",
            ],
            country=["Russia", "Russia ", ""],
        ),
        "raw_weather": _sample_rows(
            rng,
            200,
            weather_id=[
                None,
                "",
                "WX-1",
                "WX-000000001\n",
                *(f"WX-{i:09d}" for i in range(50)),
            ],
            location_id=IDS,
            timestamp=nullable_times,
            temperature_c=[None, -50.0, 60.0, 60.1, 3.3],
            wind_speed_mps=AMOUNTS,
            precipitation_mm=AMOUNTS,
            received_at=sampled_times[1:],
        ),
        "river_flow": _sample_rows(
            rng,
            500,
            timestamp=sampled_times,
            river_name=weighted_names,
            ges_name=weighted_names,
            water_level_m=AMOUNTS,
            flow_rate_m3_s=AMOUNTS,
            power_output_mw=AMOUNTS,
            received_at=TIMES,
        ),
        "market_data": _sample_rows(
            rng,
            400,
            timestamp=sampled_times,
            trading_zone=NAMES,
            price_eur_mwh=AMOUNTS,
            volume_mwh=AMOUNTS,
            received_at=TIMES,
        ),
        "topic_messages": [
            {
                "topic": rng.choice(
                    _weighted_pool(
                        ["energy_data_1min", "energy_data_5min", "sensor_data"],
                        ["other"],
                    )
                ),
                "partition_no": offset % 2,
                "message_offset": offset,
                "received_at": rng.choice(sampled_times[1:]),
                "payload": _random_payload(rng),
            }
            for offset in range(600)
        ],
        "price_api_responses": [
            {
                "response_id": response_id,
                "request_date": rng.choice(
                    ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 ", "", None]
                ),
                "fetched_at": rng.choice(TIMES),
                "body": _random_response_body(rng),
            }
            for response_id in range(120)
        ],
        "csv_file_lines": [
            *_random_csv_lines(rng, "device_types.csv", "ittiiii"),
            *_random_csv_lines(rng, "devices_0.csv", "itiidiittttddss"),
            *_random_csv_lines(rng, "locations_10.csv", "ittttffttti"),
            *_random_csv_lines(rng, "locations_9.csv", "ittttffttti"),
            *_random_csv_lines(rng, "notes.csv", "tt"),
        ],
        "device_updates": _sample_rows(
            rng,
            120,
            device_id=[*IDS[:-2], *range(10, 25)],
            device_name=weighted_names,
            location_id=IDS,
            power_rating_max=[None, 1, 2],
            serial_number=[None, "0123456789", "123456789", "０123456789"],
            status=STATUSES,
            last_maintenance_date=DATES,
            next_maintenance_date=DATES,
            created_at=sampled_times,
            updated_at=sampled_times,
            received_at=TIMES,
        ),
        "dq_test_summary": [
            {
                "test_date": timestamp.date(),
                "test_time": timestamp,
                "table_name": rng.choice(["a", "A", ""]),
                "column_name": rng.choice(["", "c"]),
                "test_type": rng.choice(["a", "\uffff", "\U0001f30a"]),
                "result": rng.choice(["PASS", "PASS", "FAIL", "FAIL", "pass", "ERROR"]),
            }
            for timestamp in log_times
        ],
        "job_runs": [
            {
                "run_id": run_id,
                "dag_id": rng.choice([*NAMES[1:], "all"]),
                "state": rng.choice(
                    [None, "success", "failed", "failed", "Failed", "running", "queued"]
                ),
                "start_date": rng.choice(nullable_times),
                "end_date": rng.choice(sampled_times),
            }
            for run_id in range(300)
        ],
    }
