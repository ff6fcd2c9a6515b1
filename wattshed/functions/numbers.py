"""Percentages, pass/fail checks, threshold-based ratings and weighted statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wattshed.functions.sql import case_when, case_when_sql, literal

_SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def percent_sql(part: str, total: str) -> str:
    """Build SQL for ``part`` as a percentage of ``total``, rounded half-even to 2 decimals; null if ``total`` is 0."""
    return f"bround(try_divide(100D * ({part}), {total}), 2)"


def percent(part: str, total: str) -> Column:
    """Return :func:`percent_sql` as a column."""
    return expr(percent_sql(part, total))


def pass_or_fail(condition: str) -> Column:
    """Return 'PASS' if ``condition`` is true, or 'FAIL' if it is false or null."""
    return case_when({"PASS": condition}, "FAIL")


def check_tolerance_sql(
    invalid_count: str, total: str, tolerance_pct: str | int
) -> str:
    """Build SQL that returns 'PASS' if at most ``tolerance_pct`` percent of rows are invalid. Empty tables fail."""
    return case_when_sql(
        {
            "PASS": f"{total} > 0 AND 100 * ({invalid_count}) <= {tolerance_pct} * {total}"
        },
        "FAIL",
    )


def check_tolerance(invalid_count: str, total: str, tolerance_pct: str | int) -> Column:
    """Return :func:`check_tolerance_sql` as a column."""
    return expr(check_tolerance_sql(invalid_count, total, tolerance_pct))


def rate_by_lower_bound(
    value: str, bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first rating whose lower bound ``value`` meets or exceeds.

    The value is rounded to nine decimal places so that floating-point summation order can't change a mean's rating.
    """
    return case_when(
        {
            rating: f"round({value}, 9) >= {literal(bound)}"
            for rating, bound in bounds.items()
        },
        otherwise,
    )


def rate_by_upper_bound(
    value: str, bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first rating whose upper bound ``value`` doesn't exceed."""
    return case_when(
        {rating: f"{value} <= {literal(bound)}" for rating, bound in bounds.items()},
        otherwise,
    )


def weighted_mean(value: str, weight: str) -> Column:
    """Return an aggregate for the frequency-weighted mean of ``value``, which must be non-null."""
    return expr(f"sum(({value}) * {weight}) / sum({weight})")


def weighted_stddev(value: str, weight: str) -> Column:
    """Return an aggregate for the frequency-weighted sample standard deviation; null for a single observation.

    With m the weighted mean, sum(w * (x - m)^2) = n * (cov(w * x, x) - m * cov(w, x)). Spark computes covariances
    from centred values, so constant input gives exactly 0, whereas a raw sum of squares would leave rounding error.
    """
    mean = f"sum({value} * {weight}) / sum({weight})"
    sum_of_squares = f"count(*) * (covar_pop({weight} * {value}, {value}) - {mean} * covar_pop({weight}, {value}))"
    return expr(f"sqrt(try_divide(greatest({sum_of_squares}, 0D), sum({weight}) - 1))")


def format_bytes(num_bytes: str) -> Column:
    """Format a byte count in the largest binary unit that gives a value of at least 1, such as '1.50 MiB'."""
    branches = " ".join(
        f"WHEN {num_bytes} >= {1024**power} THEN concat(CAST({num_bytes} / {1024**power} AS DECIMAL(12, 2)), ' {unit}')"
        for power, unit in reversed(list(enumerate(_SIZE_UNITS[1:], 1)))
    )
    return expr(f"CASE {branches} ELSE concat({num_bytes}, ' {_SIZE_UNITS[0]}') END")
