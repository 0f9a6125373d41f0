"""A block nested-loop join that compares each row with many others without shuffling a copy per comparison.

Candidates are written once, in serialized blocks of bounded size (*packs*). Each task holds one bounded partition of
the queries (a *chunk*) and streams through one partition of the packs (a *lane*). Shuffle and write volume therefore
grow linearly with the row count, and memory use stays constant. The trade-off is read amplification: every pack is
read once per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.session import (
    MAX_TILE_ROWS,
    get_parallelism,
    new_scratch_dir,
    ship_with_tasks,
)

ship_with_tasks(__name__)

ChunkFunction = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.Table]]

_PACK_SCHEMA = "cells array<int>, rows binary"
_PACKS_PER_TILE = 2
_NUM_LANES = 4
# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def to_bytes(table: pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def from_bytes(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def rows_per_pack(df: DataFrame) -> int:
    return math.ceil(MAX_TILE_ROWS.of(df.sparkSession) / _PACKS_PER_TILE)


def store_packs(candidates: DataFrame, num_packs: int) -> DataFrame:
    """Write the candidates as packs. Each row must have a ``cell`` and one of ``num_packs`` IDs in ``pack``."""

    def serialize_group(table: pa.Table) -> pa.Table:
        return _serialize_pack(
            table["cell"], table.drop_columns("pack").sort_by("cell")
        )

    partitioned = candidates.repartitionById(
        max(1, min(num_packs, get_parallelism(candidates.sparkSession))), "pack"
    )
    return _materialize_packs(
        partitioned.groupBy("pack").applyInArrow(serialize_group, _PACK_SCHEMA)
    )


def write_single_cell_packs(candidates: DataFrame) -> DataFrame:
    """Write the candidates as packs in cell 0. Any rows can share a pack, so no shuffle is needed."""
    pack_size = rows_per_pack(candidates)

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), pack_size):
                yield from _serialize_pack(
                    pa.chunked_array([[0]]), pa.table(batch.slice(start, pack_size))
                ).to_batches()

    return _materialize_packs(candidates.mapInArrow(serialize_batches, _PACK_SCHEMA))


def _materialize_packs(packs: DataFrame) -> DataFrame:
    path = new_scratch_dir(packs.sparkSession, "packs")
    # Spark reads a whole row group at once, so write each pack to its own file.
    packs.write.option("maxRecordsPerFile", 1).parquet(path)
    return packs.sparkSession.read.schema(_PACK_SCHEMA).parquet(path)


def meet_packs(
    chunks: DataFrame, packs: DataFrame, func: ChunkFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each partition of ``chunks`` and the packs containing any of its ``cells``, once per lane.

    Rows within a pack are sorted by cell.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def serialize_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := list(filter(len, batches)):
            chunk = pa.Table.from_batches(non_empty)
            yield from _serialize_pack(
                pc.list_flatten(chunk["cells"]), chunk
            ).to_batches()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_empty = filter(len, batches)
        if (first_batch := next(non_empty, None)) is not None:
            pack_tables = (
                from_bytes(pack)
                for batch in chain([first_batch], non_empty)
                for pack in batch["rows"]
            )
            for result in func(from_bytes(first_batch["chunk"][0]), pack_tables):
                yield from result.cast(arrow_schema).to_batches()

    serialized_chunks = (
        chunks.mapInArrow(serialize_chunk, _PACK_SCHEMA)
        .toDF("asked_cells", "chunk")
        .hint("shuffle_replicate_nl")
    )
    joined = packs.coalesce(_NUM_LANES).join(
        serialized_chunks, F.arrays_overlap("cells", "asked_cells")
    )
    # Each task processes a single chunk, so only its first row needs to include it.
    first_row_chunk = F.when(
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0, F.col("chunk")
    )
    return joined.select("rows", first_row_chunk.alias("chunk")).mapInArrow(
        process_partition, schema
    )


def _serialize_pack(cells: pa.ChunkedArray, table: pa.Table) -> pa.Table:
    unique_cells = pa.array([pc.unique(cells).to_pylist()], pa.list_(pa.int32()))
    return pa.table({"cells": unique_cells, "rows": [to_bytes(table)]})
