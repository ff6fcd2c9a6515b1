"""Date and time expressions for UTC timestamps stored as TIMESTAMP_NTZ.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from wattshed.functions.sql import case_when, literal

EPOCH = datetime(1970, 1, 1)

_BUCKET_STARTS = {
    "hour": "CAST(CAST({t} AS DATE) AS TIMESTAMP_NTZ) + hour({t}) * INTERVAL 1 HOUR",
    "day": "CAST(CAST({t} AS DATE) AS TIMESTAMP_NTZ)",
    "month": "CAST(trunc(CAST({t} AS DATE), 'month') AS TIMESTAMP_NTZ)",
}

_PERIOD_KEYS = {
    "hour": "year({t}) * 1000000L + month({t}) * 10000 + day({t}) * 100 + hour({t})",
    "day": "year({t}) * 10000 + month({t}) * 100 + day({t})",
    "month": "year({t}) * 100 + month({t})",
    "year": "year({t})",
    # Alias for tables in which 'month' means the month of the year.
    "year_month": "year({t}) * 100 + month({t})",
}

BUCKET_UNITS = tuple(_BUCKET_STARTS)
PERIODS = tuple(_PERIOD_KEYS)

# Maximum number of ranges in a date filter; above this, ranges are merged across the smallest gaps.
_MAX_DAY_RANGES = 64


def bucket_start(moment: str, unit: str) -> Column:
    """Truncate ``moment`` to the start of its hour, day or month."""
    if unit not in _BUCKET_STARTS:
        raise ValueError(f"Unknown time unit {unit!r}; choose from {BUCKET_UNITS}.")
    return expr(_BUCKET_STARTS[unit].format(t=moment))


def period_key(moment: str, period: str = "month") -> Column:
    """Return the integer period key for ``moment``: YYYY, YYYYMM, YYYYMMDD or YYYYMMDDhh."""
    if period not in _PERIOD_KEYS:
        raise ValueError(f"Unknown period {period!r}; choose from {PERIODS}.")
    return expr(_PERIOD_KEYS[period].format(t=moment))


def month_or_zero(moment: str) -> Column:
    """Return the YYYYMM key for ``moment``, or 0 if it is null."""
    return coalesce(period_key(moment), lit(0))


def to_calendar_date(moment: str) -> Column:
    """Return the calendar date of ``moment``."""
    return expr(f"CAST({moment} AS DATE)")


def month_start(moment: str) -> Column:
    """Return the first day of the month containing ``moment``."""
    return expr(f"trunc(CAST({moment} AS DATE), 'month')")


def iso_weekday(moment: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return expr(f"weekday({moment}) + 1")


def day_category(moment: str) -> Column:
    """Return 'weekend' for Saturday and Sunday, otherwise 'weekday'."""
    return case_when({"weekend": f"weekday({moment}) >= 5"}, "weekday")


def season(moment: str) -> Column:
    """Return the meteorological season in the northern hemisphere."""
    return case_when(
        {
            "winter": f"month({moment}) IN (12, 1, 2)",
            "spring": f"month({moment}) IN (3, 4, 5)",
            "summer": f"month({moment}) IN (6, 7, 8)",
        },
        "autumn",
    )


def whole_seconds(interval: str) -> Column:
    """Convert ``interval`` to whole seconds, rounding towards negative infinity."""
    return expr(f"CAST(floor(CAST({interval} AS DECIMAL(20, 6))) AS BIGINT)")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in :func:`whole_seconds`."""
    return whole_seconds(f"({end}) - ({start})")


def time_bucket_index(moment: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``moment``."""
    return expr(
        f"({moment} - {literal(datetime.min)}) DIV INTERVAL {bucket_seconds} SECONDS"
    )


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``; comparing a timestamp column to it allows Parquet predicate pushdown."""
    return datetime.combine(day, time.min)


def within_last_days(moment: str, today: date, lookback_days: int) -> str:
    """Build a predicate that checks whether ``moment`` is on or after ``today`` minus ``lookback_days``."""
    return f"{moment} >= {literal(start_of_day(today - timedelta(days=lookback_days)))}"


def day_ranges_predicate(moment: str, days: Iterable[date]) -> str:
    """Build a predicate on ``moment`` covering all ``days``, using ranges so Parquet statistics can skip data."""
    days = sorted(set(days))
    gaps = {i: (days[i] - days[i - 1]).days for i in range(1, len(days))}
    split_indices = sorted(
        i
        for i in sorted(gaps, key=gaps.get, reverse=True)[: _MAX_DAY_RANGES - 1]
        if gaps[i] > 1
    )
    ranges = (
        f"{moment} BETWEEN {literal(start_of_day(days[start]))} AND {literal(datetime.combine(days[end - 1], time.max))}"
        for start, end in zip([0, *split_indices], [*split_indices, len(days)])
    )
    return " OR ".join(ranges) if days else "false"
