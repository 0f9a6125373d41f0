"""Vectors kept as ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.functions.values import is_finite


def is_complete(vector: Column | str, size: int) -> Column:
    """Check that the vector has exactly ``size`` elements, all finite."""
    return (F.size(vector) == size) & F.forall(vector, is_finite)


def max_abs(vector: Column | str) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def _safe_divide(vector: Column | str, divisor: Column) -> Column:
    # Zipping evaluates the divisor once per row; inside the lambda it would be evaluated once per element.
    divisors = F.array_repeat(divisor, F.size(vector))
    return F.zip_with(
        vector,
        divisors,
        lambda value, denom: F.when(denom > 0, value / denom).otherwise(0.0),
    )


def unit_length(vector: Column | str) -> Column:
    """L2-normalise the vector, using ``hypot`` to avoid overflow and underflow. A zero vector is returned unchanged."""
    return _safe_divide(
        vector,
        F.aggregate(vector, F.lit(0.0), lambda norm, value: F.hypot(norm, value)),
    )


def fingerprint(*values: Column | str) -> Column:
    """Compute a 128-bit hash of long values for use as a compact join or grouping key."""
    return F.concat_ws(
        "-", *[F.hex(F.xxhash64(F.lit(seed), *values)) for seed in (1, 2)]
    )


def round_score(score: Column | str) -> Column:
    """Round a similarity or distance to four decimal places for display."""
    return F.round(score, 4)
