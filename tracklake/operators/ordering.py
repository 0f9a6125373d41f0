"""Skew-tolerant ranking and running aggregates.

A window function processes each group in a single task, so these operators check group sizes first. If every group is
within ``spark.tracklake.maxGroupRows``, they use a plain window. Otherwise rows are range-partitioned by group and sort
keys into *slices*, which spreads a skewed group across many tasks. The window then runs within each slice, and its
result is combined with the totals of the group's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracklake.functions.text import as_column
from tracklake.session import (
    MAX_GROUP_ROWS,
    materialize,
    get_parallelism,
    create_local_df,
)

Order = Sequence[Column | str]

# Spark applies a rank limit up to this value inside each map task, before the shuffle.
_MAP_SIDE_RANK_LIMIT = 1000
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows in a group, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Build a running sum over preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Build a running minimum over preceding non-null values, which is null if there are none."""
    return RunningAggregate(as_column(value), F.min, F.least)


def max_before(value: Column | str) -> RunningAggregate:
    """Build a running maximum over preceding non-null values, which is null if there are none."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def has_skewed_group(
    df: DataFrame, keys: Sequence[str], rows: int | None = None
) -> bool:
    """Return whether any group is too large to sort in one task. No job runs if the total ``rows`` is within the limit."""
    limit = MAX_GROUP_ROWS.of(df.sparkSession)
    if rows is not None and rows <= limit:
        return False
    return (
        not df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > limit)
        .isEmpty()
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
    hot: bool | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the group's preceding rows in ``order``.

    Pass ``hot`` if the result of ``has_skewed_group`` is already known or is cheaper to compute on another DataFrame.
    """
    if has_skewed_group(df, keys) if hot is None else hot:
        return _running_in_slices(
            _range_partition(df, keys, order), keys, order, aggregates
        )
    preceding_rows = _earlier_rows(keys, order)
    return df.withColumns(
        {
            name: agg.combine(
                agg.aggregate(agg.value).over(preceding_rows), F.lit(None)
            )
            for name, agg in aggregates.items()
        }
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str = "place",
    total: str | None = None,
    hot: bool | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group in ``order``. If ``total`` is given, add the group size under that name."""
    if not (has_skewed_group(df, keys) if hot is None else hot):
        window = Window.partitionBy(*keys)
        numbered = df.withColumn(
            output_col, F.row_number().over(window.orderBy(*order)).cast("bigint")
        )
        return (
            numbered.withColumn(total, F.count("*").over(window)) if total else numbered
        )
    sliced = _range_partition(df, keys, order)
    numbered = _running_in_slices(
        sliced, keys, order, {output_col: sum_before(F.lit(1))}
    ).withColumn(output_col, F.col(output_col) + 1)
    return (
        _null_safe_left_join(
            numbered, sliced.groupBy(*keys).agg(F.count("*").alias(total)), keys
        )
        if total
        else numbered
    )


def serial_numbers(
    df: DataFrame, order: Order, output_col: str, start: int = 1, as_table: bool = False
) -> DataFrame:
    """Assign consecutive ids in ``order``, beginning at ``start``. Only one row per partition is collected."""
    id_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order).withColumns(id_columns), as_table)
    slice_stats = sorted(
        ordered.groupBy(_SLICE_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    start_ids = accumulate((num_rows for _, _, num_rows in slice_stats), initial=start)
    offsets = [
        (slice_id, start_id - min_id)
        for (slice_id, min_id, _), start_id in zip(slice_stats, start_ids)
    ]
    return (
        ordered.join(
            F.broadcast(
                create_local_df(
                    df.sparkSession, offsets, f"{_SLICE_COLUMN} int, _shift bigint"
                )
            ),
            _SLICE_COLUMN,
        )
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(_SLICE_COLUMN, "_shift")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Small limits are also applied map-side."""
    is_skewed = False if limit <= _MAP_SIDE_RANK_LIMIT else has_skewed_group(df, keys)
    if is_skewed:
        return number_rows(df, keys, order, output_col, hot=True).filter(
            F.col(output_col) <= limit
        )
    ranked = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )


def top_with_total(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, weight: Column
) -> DataFrame:
    """Compute ``top_per_group`` and each group's ``total`` weight in a single pass over ``df``. Keys must be non-null.

    Each task sorts its partition, then emits only the first ``limit`` rows and the summed weight of each run of equal
    keys.
    """
    weighted = df.withColumn("total", weight.cast("bigint"))
    schema = weighted.schema
    key_indices = [df.columns.index(key) for key in keys]

    def truncate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = [
                np.asarray(pc.not_equal(batch[i][1:], batch[i][:-1]))
                for i in key_indices
            ]
            is_run_start = np.append(True, np.any(key_changes, axis=0))
            run_starts = np.flatnonzero(is_run_start)
            totals = np.zeros(len(batch), np.int64)
            totals[run_starts] = np.add.reduceat(batch["total"].to_numpy(), run_starts)
            within_limit = (
                np.arange(len(batch)) - run_starts[np.cumsum(is_run_start) - 1] < limit
            )
            yield pa.record_batch(
                [*batch.columns[:-1], totals], schema=batch.schema
            ).filter(within_limit)

    truncated = materialize(
        weighted.sortWithinPartitions(*keys, *order).mapInArrow(truncate_runs, schema)
    )
    totals = truncated.groupBy(*keys).agg(F.sum("total").alias("total"))
    return top_per_group(truncated.drop("total"), keys, order, limit).join(
        totals, list(keys)
    )


def lowest_values(
    df: DataFrame, keys: Sequence[str], column: str, limit: int
) -> DataFrame:
    """Keep rows whose ``column`` is among their group's lowest ``limit`` distinct values. Also applied map-side."""
    ranked = df.withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy(column))
    )
    return ranked.filter(F.col("_rank") <= limit).drop("_rank")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return first_per_group(df, keys, descending(order))


def descending(order: Sequence[str]) -> list[Column]:
    return [F.desc(name) for name in order]


def _earlier_rows(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    # Range boundaries come from sampling, so materialize the result to ensure every reader sees the same slices.
    partitioned = df.repartitionByRange(get_parallelism(df.sparkSession), *keys, *order)
    return materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def _running_in_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    slice_keys = [*keys, _SLICE_COLUMN]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_slices = _earlier_rows(keys, [_SLICE_COLUMN])
    prefix_totals = slice_totals.select(
        *slice_keys,
        F.count("*").over(preceding_slices).alias("_slices_before"),
        *[
            agg.aggregate(F.col(name)).over(preceding_slices).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
    # Safe to broadcast: at most one group crosses each slice boundary, so there are fewer rows than partitions.
    prefix_totals = F.broadcast(
        prefix_totals.filter(F.col("_slices_before") > 0).drop("_slices_before")
    )
    preceding_rows = _earlier_rows(slice_keys, order)
    output_columns = {
        name: agg.combine(
            agg.aggregate(agg.value).over(preceding_rows), F.col(f"_carried_{name}")
        )
        for name, agg in aggregates.items()
    }
    partitioned = sliced.repartitionById(
        get_parallelism(sliced.sparkSession), _SLICE_COLUMN
    )
    temp_columns = [_SLICE_COLUMN, *[f"_carried_{name}" for name in aggregates]]
    return (
        _null_safe_left_join(partitioned, prefix_totals, slice_keys)
        .withColumns(output_columns)
        .drop(*temp_columns)
    )


def _null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join that treats null keys as equal, consistent with window partitioning."""
    key_aliases = {key: f"_of_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())
