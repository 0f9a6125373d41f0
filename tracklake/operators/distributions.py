"""Exact quartiles and histograms, computed from value counts so that duplicate values take only one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tracklake.functions.text import as_column
from tracklake.functions.values import integer_divide
from tracklake.operators.keyed import allow_skew_join
from tracklake.operators.ordering import with_running_aggregates, sum_before
from tracklake.session import materialize, create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    weight_col: str | None = None,
) -> DataFrame:
    """Count each non-null ``value`` per group as ``weight``. The result is materialised because it is reused."""
    non_null = df.withColumn("value", as_column(value)).filter(
        F.col("value").isNotNull()
    )
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    return materialize(non_null.groupBy(*keys, "value").agg(frequency.alias("weight")))


def quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and the linearly interpolated ``q1``, ``median`` and ``q3`` per group of ``value_counts``.

    Uses a cumulative count because Spark's exact percentile collects all of a group's values in a single task.
    """
    totals = allow_skew_join(
        counts.groupBy(*keys).agg(F.sum("weight").alias("value_count")), keys
    )
    cumulative = with_running_aggregates(
        counts, keys, ["value"], {"_below": sum_before("weight")}
    ).join(totals, list(keys))

    def quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        low, high = (
            F.max(F.when(F.col("_below") <= index, F.col("value"))).cast("double")
            for index in (F.floor(position), F.ceil(position))
        )
        return low + (high - low) * (position - F.floor(position))

    return cumulative.groupBy(*keys, "value_count").agg(
        *[quantile(p).alias(name) for name, p in QUARTILES.items()]
    )


def overall_quartiles(
    df: DataFrame, value_col: str, weight_col: str | None = None
) -> Row | None:
    """Return ``quartiles`` over the whole DataFrame as a single row, or None if there are no values."""
    counts = value_counts(
        df.withColumn("measure", F.lit(value_col)), ["measure"], value_col, weight_col
    )
    return quartiles(counts, ["measure"]).first()


def within_fences(value: Column, q1: Column | float, q3: Column | float) -> Column:
    """Return whether ``value`` is within Tukey's outlier fences: at most 1.5 IQR below ``q1`` or above ``q3``."""
    fence_offset = (q3 - q1) * IQR_MULTIPLIER
    return value.between(q1 - fence_offset, q3 + fence_offset)


def histogram(df: DataFrame, value: Column, bins: int, margin: float) -> DataFrame:
    """Count integer values in equal-width bins from the minimum to the maximum. The last bin includes the maximum.

    Returns ``bin`` (1-based), ``weight``, the edges ``low`` and ``high``, and the overall ``mean``. Empty bins are
    included, but the result is empty if there are no values. If all values are equal, the range extends by ``margin``
    on each side.
    """
    schema = "bin bigint, weight bigint, low double, high double, mean double"
    counts = value_counts(df, [], value.cast("decimal(25,0)"))
    weighted_sum = F.sum(F.col("value").cast("double") * F.col("weight"))
    min_value, max_value, total, row_count = counts.agg(
        F.min("value"), F.max("value"), weighted_sum, F.sum("weight")
    ).first()
    if row_count is None:
        return create_local_df(df.sparkSession, [], schema)
    if min_value == max_value:
        start, span, weights = (
            float(min_value) - margin,
            2 * margin,
            {1 + bins // 2: row_count},
        )
    else:
        start, span = float(min_value), float(max_value - min_value)
        bin_number = 1 + integer_divide(
            (F.col("value") - F.lit(min_value)) * bins, F.lit(max_value - min_value)
        )
        weights = dict(
            counts.groupBy(F.least(bin_number, F.lit(bins)))
            .agg(F.sum("weight"))
            .collect()
        )
    edges = [start + span * index / bins for index in range(bins + 1)]
    rows = [
        (n, weights.get(n, 0), edges[n - 1], edges[n], total / row_count)
        for n in range(1, bins + 1)
    ]
    return create_local_df(df.sparkSession, rows, schema)
