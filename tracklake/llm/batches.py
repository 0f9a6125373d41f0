"""Arrow batch helpers for running NumPy code on size-bounded slices, to compute columns or sum arrays."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tracklake.llm.arrays import RaggedArray

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * SLICE_BYTES
_MIN_BYTES_PER_ROW = 1 << 10
_VALUES_PER_BLOCK = 1 << 13
_ADDENDS_PER_TASK = 512


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_per_worker(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object so tasks on the same Python worker share one copy, including its cached state."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def slices(batches: Batches, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Halve batches until each is at most ``size`` bytes or a single row. Each row counts as at least 1 KB."""
    for batch in batches:
        if len(batch) > 1 and max(batch.nbytes, len(batch) * _MIN_BYTES_PER_ROW) > size:
            yield from slices(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], size
            )
        elif len(batch):
            yield batch


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of exactly ``batch_size`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.concat_batches([*buffer, batch[: batch_size - buffered_rows]])
            batch = batch[batch_size - buffered_rows :]
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a small memory footprint, since Python workers are reused across operators.

    Sets a small Arrow batch size limit unless the session already has one, and releases unused memory after each task.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))

    def apply_and_release_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    added_ddl: str,
    drop: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``compute`` to slices of ``source``.

    Existing columns with the same names are replaced. All others are kept, except those in ``drop``. Does not shuffle.
    """
    added_schema = StructType.fromDDL(added_ddl)
    added_types = [to_arrow_type(field.dataType) for field in added_schema]
    input_df = df.withColumn(unique_column_name(df, "_source"), source).drop(
        *added_schema.names, *drop
    )
    positional_df = input_df.toDF(
        *[f"_{position}" for position in range(len(input_df.columns))]
    )
    schema = StructType([*positional_df.schema.fields[:-1], *added_schema.fields])

    def append_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, slice_bytes):
            *passthrough, values = batch.columns
            computed = [
                pa.array(column, dtype)
                for column, dtype in zip(compute(values), added_types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *computed], names=schema.names)

    return map_batches(positional_df, append_columns, schema).toDF(
        *input_df.columns[:-1], *added_schema.names
    )


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    zero_value: np.ndarray,
    num_partitions: int = 1,
) -> np.ndarray:
    """Sum ``aggregate_partition`` over all partitions into an array with the shape and dtype of ``zero_value``.

    Partial results are split into blocks and summed on the executors, so only one array is collected. Callers with
    large arrays should pass ``num_partitions``; a high partition count triggers a two-level tree aggregation.
    """
    dtype = zero_value.dtype
    schema = "start long, addend binary"

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        nonzero_blocks = {
            start: block.tobytes() for start, block in blocks.items() if block.any()
        }
        if nonzero_blocks:
            yield pa.record_batch(
                {"start": list(nonzero_blocks), "addend": list(nonzero_blocks.values())}
            )

    def compute_partial_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        flat = aggregate_partition(batches).astype(dtype, copy=False).ravel()
        return serialize_blocks(
            {
                start: flat[start : start + _VALUES_PER_BLOCK]
                for start in range(0, len(flat), _VALUES_PER_BLOCK)
            }
        )

    def sum_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, addend in zip(batch["start"].to_pylist(), batch["addend"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    addend.as_buffer(), dtype
                )
        return serialize_blocks(sums)

    partials_df = map_batches(df, compute_partial_blocks, schema)
    total = zero_value.flatten()
    if num_partitions > _ADDENDS_PER_TASK:
        partials_df = partials_df.withColumn(
            "lot", F.floor(F.spark_partition_id() / _ADDENDS_PER_TASK)
        )
        partials_df = (
            partials_df.repartition("start", "lot")
            .drop("lot")
            .mapInArrow(sum_blocks, schema)
        )
    for start, addend in (
        partials_df.repartition("start").mapInArrow(sum_blocks, schema).collect()
    ):
        total[start : start + _VALUES_PER_BLOCK] += np.frombuffer(addend, dtype)
    return total.reshape(zero_value.shape)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists without nulls to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()
