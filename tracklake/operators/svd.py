"""Distributed truncated SVD of a sparse matrix with too many rows and too many columns for one machine.

Implements randomised subspace iteration (Halko, Martinsson and Tropp, 2011) with shifts (Feng et al., 2024). A *dense*
DataFrame has one ``vector`` of packed doubles per ``key``. Sparse rows are partitioned into large blocks of bounded
size, and a multiplication sends each block only the vectors of the columns it uses. Larger blocks mean less
replication of frequent columns' vectors; to fit in memory, each task receives only a *strip* (a slice of the vector
dimensions). Only square matrices of the vector width are collected to the driver, so compute scales linearly with the
number of entries while memory stays bounded.

The iterations between the sketch and the final multiplication only refine the subspace, and each corrects the errors
of the previous one. They therefore shuffle vectors in single precision when the vector count is large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.operators.neighbors.packs import from_bytes, to_bytes
from tracklake.operators.neighbors.scoring import as_lists, list_lengths, spans
from tracklake.session import (
    SizeLimit,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    get_parallelism,
    ship_with_tasks,
    repartition_across_cores,
)

ship_with_tasks(__name__)

Batches = Iterable[pa.RecordBatch]
StripFunction = Callable[[Iterator["_Part"], pa.Table], pa.Table]

MAX_BLOCK_ENTRIES = SizeLimit("spark.tracklake.maxBlockEntries", 1 << 23)

_DENSE_SCHEMA = "key string, vector binary"
# One block's partial sum for the slice of a vector that begins at offset ``start``.
_PARTIALS_SCHEMA = "key string, start int, vector binary"
# Blocks are stored and multiplied in parts of this size. Assuming a minimum of entries per row caps a block's rows.
_ENTRIES_PER_PART = 1 << 18
_ENTRIES_PER_ROW = 32
# Split vectors into one strip per ``_KEYS_PER_STRIP`` keys in the widest block, and at least ``_MIN_STRIPS``.
_MIN_STRIPS = 8
_KEYS_PER_STRIP = 1 << 15
_ROUTE_BYTES = 64
_DOUBLE = np.dtype(np.float64)
_SINGLE = np.dtype(np.float32)
# Up to this many vectors per multiplication, iterating in double precision is cheap enough.
_SMALL_VECTOR_COUNT = 1 << 14
# Oversample the requested rank by a third, and by at least this many dimensions.
_OVERSAMPLING = 16
# Singular values below this fraction of the largest are treated as numerical noise.
_NOISE_TOLERANCE = 1e-11
_FACTORS_PER_TASK = 16


@dataclass(frozen=True)
class SvdResult:
    """SVD output. ``axes`` maps each column ``key`` to a ``vector`` with one loading per singular value."""

    singular_values: np.ndarray
    axes: DataFrame


class SparseMatrix:
    """A sparse matrix, materialized once. Each row has a unique ``id``, distinct string ``keys`` and ``weights``."""

    def __init__(self, rows: DataFrame):
        rows_df, metrics = materialize_with_metrics(
            rows, as_table=True, entries=F.sum(F.size("keys"))
        )
        num_entries = metrics["entries"] or 1
        max_entries = MAX_BLOCK_ENTRIES.of(rows.sparkSession)
        self._blocks = num_blocks = math.ceil(
            max(num_entries, metrics["rows"] * _ENTRIES_PER_ROW) / max_entries
        )
        num_parts = num_blocks * math.ceil(num_entries / num_blocks / _ENTRIES_PER_PART)
        bucketed = rows_df.withColumn(
            "part", F.pmod(F.xxhash64("id"), F.lit(num_parts))
        )
        encoded = (
            repartition_across_cores(bucketed, "part")
            .groupBy("part")
            .applyInArrow(_coded, "part long, entries binary")
        )
        block = (F.col("part") % num_blocks).cast("int").alias("block")
        self._parts = materialize(encoded.select("*", block), as_table=True)
        by_key = bucketed.select(block, F.explode("keys").alias("key")).groupBy("key")
        routes = materialize(
            by_key.agg(F.sort_array(F.collect_set("block")).alias("blocks")),
            as_table=True,
        )
        key_counts = (
            routes.select(F.explode("blocks").alias("block")).groupBy("block").count()
        )
        max_keys, num_routes = key_counts.agg(
            F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
        ).first()
        self._strips = max(_MIN_STRIPS, math.ceil(max_keys / _KEYS_PER_STRIP))
        self.pass_precision = _DOUBLE if num_routes <= _SMALL_VECTOR_COUNT else _SINGLE
        self._keys = routes.select("key")
        self._routes = broadcast_if_small(routes, num_routes * _ROUTE_BYTES)

    def times(self, dense: DataFrame) -> DataFrame:
        """Compute ``A @ dense``, returning one ``vector`` per row ``id``. ``dense`` must contain every key."""

        def multiply(parts: Iterator[_Part], strip: pa.Table) -> pa.Table:
            columns = _columns(strip)
            products = [
                pa.table(
                    {"id": part.ids, "vector": _pack_matrix(part.times(columns).T)}
                )
                for part in parts
            ]
            return pa.concat_tables(products)

        strips = self._by_strips(dense, multiply, "id long, start int, vector binary")
        sorted_strips = F.sort_array(F.collect_list(F.struct("start", "vector")))[
            "vector"
        ]
        full_vector = F.aggregate(
            sorted_strips, F.lit(b""), lambda acc, strip: F.concat(acc, strip)
        )
        return strips.groupBy("id").agg(full_vector.alias("vector"))

    def gram_times(
        self, dense: DataFrame, shift: float = 0.0, precision: np.dtype = _DOUBLE
    ) -> DataFrame:
        """Return per-block partial sums of ``A.T @ A @ dense - shift * dense``."""

        def multiply(parts: Iterator[_Part], strip: pa.Table) -> pa.Table:
            columns = _columns(strip, precision)
            sums = columns * np.where(strip["is_first"].to_numpy(), -shift, 0.0)
            for part in parts:
                part.add_transposed_times(part.times(columns), sums)
            return pa.table(
                {"key": strip["key"], "vector": _pack_matrix(sums.T, precision)}
            )

        return self._by_strips(dense, multiply, _PARTIALS_SCHEMA, precision)

    def sketch(self, width: int) -> DataFrame:
        """Return per-block partial sums of ``A.T @ G``, where each row of the Gaussian ``G`` is seeded by its id."""

        def multiply(parts: Iterator[_Part], strip: pa.Table) -> pa.Table:
            sums = _columns(strip)
            start = strip["start"][0].as_py()
            for part in parts:
                gaussian = np.empty((len(sums), len(part.ids)))
                for row, seed in enumerate(part.ids.to_numpy().view(np.uint64)):
                    gaussian[:, row] = np.random.default_rng(seed).normal(
                        size=start + len(sums)
                    )[start:]
                part.add_transposed_times(gaussian, sums)
            return pa.table({"key": strip["key"], "vector": _pack_matrix(sums.T)})

        zeros = self._keys.withColumn("vector", F.lit(bytes(width * _DOUBLE.itemsize)))
        return self._by_strips(zeros, multiply, _PARTIALS_SCHEMA)

    def _by_strips(
        self,
        dense: DataFrame,
        func: StripFunction,
        schema: str,
        dtype: np.dtype = _DOUBLE,
    ) -> DataFrame:
        """Apply ``func`` to each block's parts and each strip of its vectors, adding the strip's ``start`` offset."""
        num_strips = self._strips
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        num_partitions = min(
            self._blocks * num_strips, get_parallelism(dense.sparkSession)
        )

        def process_strip(parts: pa.Table, strip: pa.Table) -> pa.Table:
            if not len(strip):
                return arrow_schema.empty_table()
            keys = strip["key"].combine_chunks()
            part_order = np.argsort(parts["part"].to_numpy()).tolist()
            product = func(
                (_Part(parts["entries"][i], keys) for i in part_order), strip
            )
            return product.add_column(
                1, "start", pa.repeat(strip["start"][0], len(product))
            )

        def group_by_task(rows: DataFrame, *columns: Column | str) -> GroupedData:
            task = (F.col("block") * num_strips + F.col("strip")).alias("task")
            replicated = rows.withColumn(
                "strip", F.explode(F.sequence(F.lit(0), F.lit(num_strips - 1)))
            )
            return (
                replicated.select(task, *columns)
                .repartitionById(num_partitions, "task")
                .groupBy("task")
            )

        width = F.length("vector") / dtype.itemsize
        start, end = (
            ((F.col("strip") + offset) * width / num_strips).cast("int")
            for offset in (0, 1)
        )
        sliced = F.substring(
            "vector", start * dtype.itemsize + 1, (end - start) * dtype.itemsize
        ).alias("vector")
        routed = dense.join(self._routes, "key").select(
            "key", "vector", F.posexplode("blocks").alias("nth", "block")
        )
        vectors = group_by_task(
            routed,
            "key",
            start.alias("start"),
            sliced,
            (F.col("nth") == 0).alias("is_first"),
        )
        return (
            group_by_task(self._parts, "part", "entries")
            .cogroup(vectors)
            .applyInArrow(process_strip, schema)
        )


def truncated_svd(
    matrix: SparseMatrix, rank: int, tolerance: float = 0.03
) -> SvdResult:
    """Compute the top ``rank`` singular values and right singular vectors, zero-padded beyond the matrix's rank.

    The axes are orthonormal, and each singular value is exactly the norm of the rows' projections onto its axis.
    Iteration stops once no value's relative increase exceeds ``tolerance``, which then approximates the relative error.
    If the initial sketch is wider than the matrix's rank, the decomposition is exact and needs no iterations.
    """
    width = rank + max(rank // 3, _OVERSAMPLING)
    subspace = _sum_partials(matrix.sketch(width), width, _DOUBLE)
    precision = _DOUBLE
    sigma, directions = _principal_directions(subspace, width)
    shift = 0.0
    estimates = np.zeros(rank)
    converged = len(sigma) < width
    while not converged:
        basis = _times(subspace, directions / sigma, precision, matrix.pass_precision)
        precision = matrix.pass_precision
        subspace = _sum_partials(
            matrix.gram_times(basis, shift, precision), len(sigma), precision
        )
        sigma, directions = _principal_directions(subspace, len(sigma), precision)
        previous_estimates = estimates
        estimates = _pad_or_truncate(np.sqrt(sigma + shift), rank)
        converged = (estimates <= previous_estimates * (1 + tolerance)).all()
        # Shifting by up to half the smallest value makes the trailing values decay about twice as fast.
        shift = max(shift, (shift + sigma[-1]) / 2)
    whitening = directions / sigma
    values, rotation = _principal_directions(
        matrix.times(_times(subspace, whitening, precision)), len(sigma)
    )
    return SvdResult(
        _pad_or_truncate(values, rank),
        _times(subspace, _pad_or_truncate(whitening @ rotation, rank), precision),
    )


def pack_vector(vector: Column | str) -> Column:
    """An ``array<double>`` as the bytes that dense frames hold, which Spark moves far faster."""

    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        return _pack_matrix(lists.flatten().to_numpy().reshape(len(lists), -1))

    return pack(vector)


def unpack_vector(vector: Column | str, factor: Column | float = 1.0) -> Column:
    @F.arrow_udf("array<double>")
    def unpack(vectors: pa.Array, factors: pa.Array) -> pa.Array:
        matrix = _unpack_matrix(vectors) * factors.to_numpy()[:, None]
        return as_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel() + 0.0)

    return unpack(vector, F.lit(factor))


def _coded(rows: pa.Table) -> pa.Table:
    """Serialize one part's rows into a single compressed binary value with dictionary-encoded keys."""
    rows = rows.sort_by("id")
    encoded = pc.list_flatten(rows["keys"]).combine_chunks().dictionary_encode()
    arrays = {
        "ids": rows["id"].combine_chunks().cast(pa.int64()),
        "lengths": list_lengths(rows["keys"]),
        "keys": encoded.dictionary,
        "codes": encoded.indices,
        "weights": pc.list_flatten(rows["weights"]).combine_chunks(),
    }
    payload = pa.table(
        {
            name: as_lists(np.array([len(values)]), values)
            for name, values in arrays.items()
        }
    )
    return pa.table({"part": rows["part"][:1], "entries": [to_bytes(payload, "zstd")]})


class _Part:
    """One part's rows, with columns indexed by position in ``keys``. Dense operands have one row per dimension."""

    def __init__(self, entries: pa.BinaryScalar, keys: pa.Array):
        self.ids, lengths, part_keys, codes, weights = (
            column[0].values for column in from_bytes(entries).columns
        )
        self._columns = (
            pc.index_in(part_keys, keys).to_numpy().astype(np.intp)[codes.to_numpy()]
        )
        self._rows = np.repeat(np.arange(len(self.ids)), lengths.to_numpy())
        self._weights = weights.to_numpy()

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((len(dense), len(self.ids)))
        for target, source in zip(product, dense):
            target[:] = np.bincount(
                self._rows, self._weights * source.take(self._columns), len(target)
            )
        return product

    def add_transposed_times(self, dense: np.ndarray, sums: np.ndarray) -> None:
        for target, source in zip(sums, dense):
            target += np.bincount(
                self._columns, self._weights * source.take(self._rows), len(target)
            )


def _columns(strip: pa.Table, precision: np.dtype = _DOUBLE) -> np.ndarray:
    return _unpack_matrix(strip["vector"], precision).T.copy()


def _pack_matrix(matrix: np.ndarray, precision: np.dtype = _DOUBLE) -> pa.Array:
    data = np.ascontiguousarray(matrix, precision)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_matrix(
    vectors: pa.Array | pa.ChunkedArray, precision: np.dtype = _DOUBLE
) -> np.ndarray:
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), precision)
        .astype(_DOUBLE, copy=False)
        .reshape(len(vectors), -1)
    )


def _pad_or_truncate(values: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate the last axis to ``width``."""
    return np.concatenate([values, np.zeros((*values.shape[:-1], width))], axis=-1)[
        ..., :width
    ].copy()


def _times(
    dense: DataFrame, matrix: np.ndarray, given: np.dtype, out_dtype: np.dtype = _DOUBLE
) -> DataFrame:
    def multiply(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = _unpack_matrix(batch["vector"], given) @ matrix
            yield pa.record_batch(
                {"key": batch["key"], "vector": _pack_matrix(product, out_dtype)}
            )

    return dense.mapInArrow(multiply, _DENSE_SCHEMA)


def _sum_partials(partials: DataFrame, width: int, precision: np.dtype) -> DataFrame:
    """Sum each key's partials (at most one per block and strip) in a streaming pass and materialize the result."""

    def sum_by_key(batches: Batches) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            encoded = batch["key"].dictionary_encode()
            vectors = batch["vector"]
            keys = encoded.dictionary
            starts = (
                encoded.indices.to_numpy() * np.int64(width) + batch["start"].to_numpy()
            )
            indices = spans(
                starts, pc.binary_length(vectors).to_numpy() // precision.itemsize
            )
            sums = np.bincount(
                indices,
                np.frombuffer(b"".join(vectors.to_pylist()), precision),
                len(keys) * width,
            )
            arrays = [
                keys,
                np.zeros(len(keys), np.int32),
                _pack_matrix(sums.reshape(-1, width), precision),
            ]
            aggregated = pa.record_batch(arrays, schema=batch.schema)
            carryover = [aggregated[-1:]]
            yield aggregated[:-1]
        yield from carryover

    sums = (
        repartition_across_cores(partials, "key")
        .sortWithinPartitions("key")
        .mapInArrow(sum_by_key, _PARTIALS_SCHEMA)
    )
    return materialize(sums.drop("start"), as_table=True)


def _principal_directions(
    dense: DataFrame, width: int, precision: np.dtype = _DOUBLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values of ``dense`` above the noise tolerance, and their right singular vectors as columns.

    Uses tall-skinny QR (TSQR): each task reduces its rows to an R factor, and the factors are tree-reduced. Unlike
    summing outer products, this does not square the condition number, so low-variance directions stay orthogonal.
    """

    def reduce_qr(
        batches: Batches, given: np.dtype = _DOUBLE
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((0, width))
        for batch in batches:
            rows = _unpack_matrix(batch["vector"], given).reshape(-1, width)
            r_factor = np.linalg.qr(np.vstack([r_factor, rows]), mode="r")
        if len(r_factor):
            yield pa.record_batch({"vector": [r_factor.tobytes()]})

    r_factors = dense.select("vector").mapInArrow(
        partial(reduce_qr, given=precision), "vector binary"
    )
    count = math.inf
    while count > _FACTORS_PER_TASK:
        materialized, metrics = materialize_with_metrics(r_factors, as_table=True)
        count = metrics["rows"]
        r_factors = materialized.repartition(1 + count // _FACTORS_PER_TASK).mapInArrow(
            reduce_qr, "vector binary"
        )
    if not count:
        return np.zeros(0), np.zeros((width, 0))
    rows = np.frombuffer(
        b"".join(materialized.toArrow()["vector"].to_pylist())
    ).reshape(-1, width)
    _, values, directions = np.linalg.svd(
        np.linalg.qr(rows, mode="r"), full_matrices=False
    )
    directions = directions[values > _NOISE_TOLERANCE * values[0]]
    signs = np.sign(
        np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return values[: len(directions)], (directions * signs).T
