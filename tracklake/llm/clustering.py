"""Exact k-means over integer vectors, using dictionary-encoded subvectors.

Dimensions are split into blocks, and vectors are grouped into size-bounded *pages*. For each block, a page stores a
dictionary of distinct subvectors and one code per vector; the encoding is lossless. Each iteration computes the
distance from every dictionary entry to the centroids once, then sums these partial distances over each vector's codes.
Pages are encoded once and materialized. Vectors are never shuffled, and only centroids and their sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.vectors import is_complete
from tracklake.llm.arrays import sizes_to_offsets
from tracklake.llm.batches import (
    Batches,
    as_lists,
    lists_to_matrix,
    rebatch,
    map_batches,
)
from tracklake.session import materialize, create_local_df

# The squared distance between any two vectors within this norm fits in 64 bits.
MAX_VECTOR_NORM = 1 << 30

_CLUSTER_SCHEMA = "cluster int, centroid array<long>, centroid_sha256 string, size long, cluster_inertia long, inertia long"
_PAGE_SCHEMA = "ids array<long>, codes binary, entries binary, firsts array<long>"
# Cap the number of values in a page's vector and distance matrices, and cap its rows so that codes fit in 16 bits.
_VALUES_PER_PAGE = 1 << 21
_PAGE_ROWS = 1 << 16


@dataclass(frozen=True)
class EncodedPage:
    """Dictionary-encoded vectors. For block ``b``, ``codes[b]`` indexes into ``entries[firsts[b]:firsts[b + 1]]``."""

    codes: np.ndarray
    entries: np.ndarray
    firsts: np.ndarray

    @classmethod
    def encode(cls, vectors: np.ndarray, block_width: int) -> EncodedPage:
        dictionaries, codes = zip(
            *map(_dictionary_encode, _blocks(vectors, block_width))
        )
        return cls(
            np.array(codes, np.uint16),
            np.concatenate(dictionaries),
            sizes_to_offsets(list(map(len, dictionaries))),
        )

    def decode(self, dimensions: int) -> np.ndarray:
        return np.hstack([entries[codes] for entries, codes in self._coded_blocks()])[
            :, :dimensions
        ]

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return the squared distance from every vector to every centroid."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for (entries, codes), centroid_block in zip(
            self._coded_blocks(), _blocks(centroids, self.entries.shape[1])
        ):
            block_distances = sum(
                (x[:, None] - y) ** 2 for x, y in zip(entries.T, centroid_block.T)
            )
            total += block_distances[codes]
        return total

    def _coded_blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(np.split(self.entries, self.firsts[1:-1]), self.codes)


@dataclass(frozen=True)
class Clustering:
    """A k-means result. ``assignments`` has ``vec_id``, ``cluster`` and the squared ``distance`` to that centroid."""

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster``, including empty ones, with its ``centroid``, checksum, ``size`` and inertia.

        ``centroid_sha256`` is the hash of the comma-separated components. ``cluster_inertia`` sums the cluster's squared
        distances and ``inertia`` sums them over all clusters; a sum that overflows 64 bits is null.
        """
        totals = (
            self.assignments.groupBy("cluster")
            .agg(F.count("*"), _exact_sum("distance"))
            .collect()
        )
        cluster_stats = {
            cluster: (size, int(inertia)) for cluster, size, inertia in totals
        }
        total_inertia = sum(inertia for _, inertia in cluster_stats.values())
        rows = []
        for cluster, centroid in enumerate(self.centroids.tolist()):
            size, inertia = cluster_stats.get(cluster, (0, 0))
            checksum = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            inertias = [
                total if total < 1 << 63 else None for total in (inertia, total_inertia)
            ]
            rows.append((cluster, centroid, checksum, size, *inertias))
        return create_local_df(self.assignments.sparkSession, rows, _CLUSTER_SCHEMA)


def quantize(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` as floor(``scale`` * x), and return it with its ``vec_id``.

    Drops embeddings that are null, do not have ``dimensions`` components, or contain a null, NaN or infinity. A scaled
    norm above ``MAX_VECTOR_NORM`` raises an error, since distances could not be exact. Other columns are ignored.
    """
    typed_df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    scaled = F.transform("embedding", lambda value: value * scale)
    within_max_norm = (
        F.aggregate(scaled, F.lit(0.0), lambda total, value: total + value * value)
        <= float(MAX_VECTOR_NORM) ** 2
    )
    norm_error = F.raise_error(
        f"An embedding is longer than {MAX_VECTOR_NORM} once scaled; choose a scale below {scale}."
    )
    vector = F.when(
        within_max_norm, F.transform(scaled, lambda value: F.floor(value))
    ).otherwise(norm_error)
    return typed_df.filter(is_complete("embedding", dimensions)).select(
        "vec_id", vector.alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, seed: int = 1, block_width: int = 2
) -> Clustering:
    """Run Lloyd's algorithm on the output of ``quantize``. Integer arithmetic makes it independent of partitioning.

    The initial centroids are the ``k`` vectors (or all, if there are fewer) with the lowest SHA-256 of ``seed:vec_id``;
    duplicate ids are ordered by vector, and null ids sort last. Each iteration assigns every vector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the floor of its mean.
    A final pass assigns all vectors again. Every input row is counted and produces one output row, even if it is a
    duplicate or has a null id. Empty input produces no clusters.
    """
    if min(k, block_width) < 1 or rounds < 0:
        raise ValueError(
            "Clustering needs a cluster and a block width of 1 at least, and no negative rounds."
        )
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        vectors.orderBy(F.asc_nulls_last(sample_key), "vector").select("vector").take(k)
    )
    centroids = np.array([vector for (vector,) in initial_rows], np.int64)
    page_rows = max(1, min(_PAGE_ROWS, _VALUES_PER_PAGE // max(1, *centroids.shape)))
    pages = materialize(_encode_pages(vectors, page_rows, block_width), as_table=True)
    for _ in range(rounds):
        centroids = _update_centroids(pages, centroids)
    return Clustering(
        centroids, materialize(_assign_clusters(pages, centroids), as_table=True)
    )


def _blocks(matrix: np.ndarray, width: int) -> list[np.ndarray]:
    """Split the columns into blocks of ``width``, zero-padding the last block."""
    padded = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % width)])
    return np.hsplit(padded, padded.shape[1] // width)


def _dictionary_encode(subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    data = np.ascontiguousarray(subvectors, np.int64)
    rows = pa.Array.from_buffers(
        pa.binary(data[0].nbytes), len(data), [None, pa.py_buffer(data)]
    )
    codes = rows.dictionary_encode().indices.to_numpy()
    entries = np.empty((codes.max() + 1, data.shape[1]), np.int64)
    entries[codes] = data
    return entries, codes


def _encode_pages(vectors: DataFrame, page_rows: int, block_width: int) -> DataFrame:
    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, page_rows):
            page = EncodedPage.encode(lists_to_matrix(batch["vector"]), block_width)
            ids = pa.ListArray.from_arrays([0, len(batch)], batch["vec_id"])
            serialized = {
                "codes": [page.codes.tobytes()],
                "entries": [page.entries.tobytes()],
            }
            yield pa.record_batch({"ids": ids, **serialized, "firsts": [page.firsts]})

    return map_batches(vectors.select("vec_id", "vector"), encode, _PAGE_SCHEMA)


def _read_pages(batches: Batches) -> Iterator[tuple[pa.Array, EncodedPage]]:
    for batch in batches:
        for ids, codes, entries, firsts in zip(*batch.columns):
            offsets = firsts.values.to_numpy()
            codes = np.frombuffer(codes.as_py(), np.uint16).reshape(
                len(offsets) - 1, -1
            )
            yield ids.values, EncodedPage(
                codes,
                np.frombuffer(entries.as_py(), np.int64).reshape(offsets[-1], -1),
                offsets,
            )


def _exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(28, 0)"))


def _update_centroids(pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration. Each page is pre-aggregated to one row per cluster, so a large cluster is not a hot key."""

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, page in _read_pages(batches):
            nearest = page.distances(centroids).argmin(axis=1)
            clusters, sizes = np.unique(nearest, return_counts=True)
            sums = np.add.reduceat(
                page.decode(centroids.shape[1])[nearest.argsort()],
                sizes_to_offsets(sizes)[:-1],
            )
            yield pa.record_batch(
                {"cluster": clusters, "size": sizes, "sums": as_lists(sums)}
            )

    partials_df = map_batches(
        pages, compute_partial_sums, "cluster long, size long, sums array<long>"
    )
    components = partials_df.select(
        "cluster", "size", F.posexplode("sums").alias("dimension", "sum")
    )
    totals = components.groupBy("cluster", "dimension").agg(
        _exact_sum("sum"), F.sum("size")
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, size in totals.collect():
        new_centroids[cluster, dimension] = int(total) // size
    return new_centroids


def _assign_clusters(pages: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, page in _read_pages(batches):
            distances = page.distances(centroids)
            nearest = distances.argmin(axis=1).astype(np.int32)
            yield pa.record_batch(
                {"vec_id": ids, "cluster": nearest, "distance": distances.min(axis=1)}
            )

    return map_batches(pages, assign, "vec_id long, cluster int, distance long")
