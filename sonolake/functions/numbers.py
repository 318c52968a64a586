"""Numeric expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A theta sketch keeps the 2^14 smallest hashes: exact up to that count, 0.8% mean error above it.
SKETCH_LOG_SIZE = 14

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def normalize_double(column: str) -> Column:
    """Normalize -0.0 to 0.0 and canonicalize NaNs, for use where Spark compares doubles bitwise."""
    return F.expr(f"nanvl({column} + 0D, double('nan'))")


def format_plain_decimal(value: Column | str) -> Column:
    """Format a double in plain decimal notation (4.0, 0.0005), or return null if not finite."""
    return F.when(is_finite(value), _format_number(value, _PLAIN_DECIMAL_FORMAT))


def accuracy_percent(n_errors: Column | str, total: Column | str) -> Column:
    """Compute accuracy as a percentage to two decimal places, or null if ``total`` is 0.

    Rounds half to even on the double's exact value. ``bround`` uses the decimal representation
    instead, so it would round 2.675, which is stored just below the midpoint, to 2.68.
    """
    return _format_number(100 - F.try_divide(n_errors, total) * 100, "0.00").cast(
        "double"
    )


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles in element order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def approx_quantiles(expression: str, probabilities: Iterable[float]) -> Column:
    """Estimate a group's quantiles with a bounded-size sketch. Each is a value from the group."""
    probabilities_sql = ", ".join(f"{p}D" for p in probabilities)
    return F.expr(
        f"percentile_approx({expression}, array({probabilities_sql}), {QUANTILE_ACCURACY})"
    )


def approx_count_distinct(*cols: Column | str) -> Column:
    """Estimate a group's number of distinct value combinations with a bounded-size sketch."""
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64(*cols), SKETCH_LOG_SIZE)
    )


def _format_number(value: Column | str, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))
