"""Named bitmap sets for counting, sampling and testing membership in intersections without enumerating them.

Items are indexed from 0, and each range of a few thousand indices is a *bucket*. A set is stored as one row of
``name``, ``bucket`` and ``bitmap`` per non-empty bucket. An intersection is identified by an array of set ``names``.
A bucket's bitmaps are shuffled to the tasks whose intersections need them and are combined there.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.functions.values import nested_literal, integer_divide
from tracklake.operators.keyed import allow_skew_join
from tracklake.session import (
    MAX_TILE_ROWS,
    materialize,
    materialize_with_metrics,
    ship_with_tasks,
    repartition_across_cores,
)

ship_with_tasks(__name__)

# Size of the bitmaps produced by Spark's bitmap functions.
BITMAP_BYTES = 4096

_REQUEST_KEYS = ["names", "bucket"]
_RESPONSE_SCHEMA = (
    "names array<string>, bucket long, asked array<long>, answer array<long>"
)


def with_slots(items: DataFrame, index_col: str) -> DataFrame:
    """Replace ``index_col`` with each item's ``bucket`` and its ``bit`` position within that bucket."""
    bucket_size = min(8 * BITMAP_BYTES, 2 * MAX_TILE_ROWS.of(items.sparkSession))
    return items.withColumns(
        {
            "bucket": integer_divide(F.col(index_col), bucket_size),
            "bit": F.col(index_col) % bucket_size,
        }
    ).drop(index_col)


def build_bitmaps(members: DataFrame) -> DataFrame:
    """Aggregate rows of ``name``, ``bucket`` and ``bit`` into one bitmap per set and bucket."""
    return members.groupBy("name", "bucket").agg(
        F.bitmap_construct_agg("bit").alias("bitmap")
    )


def unions(bitmaps: DataFrame, parts: DataFrame) -> DataFrame:
    """For each ``name`` in ``parts``, return the union of the sets listed in its ``part`` column."""
    part_bitmaps = bitmaps.withColumnRenamed("name", "part").join(parts, "part")
    return part_bitmaps.groupBy("name", "bucket").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    )


def unions_of_small_sets(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute ``unions(build_bitmaps(members), parts)`` for a very large number of small sets.

    The sets are shuffled as arrays of bit positions instead of full bitmaps.
    """

    @F.arrow_udf("binary")
    def to_bitmaps(bit_lists: pa.Array) -> pa.Array:
        bit_counts = (
            np.bincount(bits.values.to_numpy(), minlength=8 * BITMAP_BYTES)
            for bits in bit_lists
        )
        return pa.array(
            [
                np.packbits(counts > 0, bitorder="little").tobytes()
                for counts in bit_counts
            ],
            pa.binary(),
        )

    sparse_sets = members.groupBy(F.col("name").alias("part"), "bucket").agg(
        F.collect_set(F.col("bit").cast("short"))
    )
    part_bits = sparse_sets.toDF("part", "bucket", "bits").join(parts, "part")
    merged = part_bits.groupBy("name", "bucket").agg(
        F.flatten(F.collect_set("bits")).alias("bits")
    )
    return merged.select("name", "bucket", to_bitmaps("bits").alias("bitmap"))


class Intersections:
    """Intersections of ``bitmaps``, one per distinct ``names`` array in ``wanted``. Unknown names are empty sets.

    Only the buckets of an intersection's first set are scanned, so list the smallest set first.
    """

    def __init__(self, wanted: DataFrame, bitmaps: DataFrame):
        self._sets = materialize(bitmaps, as_table=True)
        self._wanted, metrics = materialize_with_metrics(
            wanted.select("names").distinct(), as_table=True
        )
        num_chunks = math.ceil(
            4 * max(metrics["rows"], 1) / MAX_TILE_ROWS.of(bitmaps.sparkSession)
        )
        self._chunk = F.pmod(F.xxhash64("names"), F.lit(num_chunks))

    def sizes(self) -> DataFrame:
        """Count each intersection's ``members`` per non-empty ``bucket``."""
        buckets = allow_skew_join(self._sets.select("name", "bucket"), ["name"])
        requests = self._wanted.withColumn("name", F.col("names")[0]).join(
            buckets, "name"
        )
        requests = requests.select(
            *_REQUEST_KEYS, nested_literal([0], "array<bigint>").alias("asked")
        )
        counts = self._answers(
            requests, lambda bitmap, _: [int(np.bitwise_count(bitmap).sum())]
        )
        return counts.filter("answer > 0").select(
            *_REQUEST_KEYS, F.col("answer").alias("members")
        )

    def members_at(self, df: DataFrame) -> DataFrame:
        """Add the ``bit`` position to rows of ``names``, ``bucket`` and ``member`` (1-based rank within the bucket)."""
        return self._looked_up(
            df,
            "member",
            "bit",
            lambda bitmap, ranks: np.flatnonzero(_bits(bitmap))[ranks - 1],
        )

    def holding(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``bucket`` and ``bit`` are in the intersection of their ``names``."""
        flagged = self._looked_up(
            df,
            "bit",
            "_held",
            lambda bitmap, bits: _bits(bitmap)[bits].astype(np.int64),
        )
        return flagged.filter("_held = 1").drop("_held")

    def _looked_up(
        self, df: DataFrame, input_col: str, output_col: str, lookup_fn: Callable
    ) -> DataFrame:
        """Add lookup results as ``output_col``. Inputs are deduplicated, so no request exceeds the bucket size."""
        df = materialize(df, as_table=True)
        results = self._answers(
            df.groupBy(*_REQUEST_KEYS).agg(F.collect_set(input_col).alias("asked")),
            lookup_fn,
        )
        return df.join(
            results.toDF(*_REQUEST_KEYS, input_col, output_col).hint("merge"),
            [*_REQUEST_KEYS, input_col],
        )

    def _answers(
        self,
        requests: DataFrame,
        lookup_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Apply ``lookup_fn`` to each request's intersected bitmap, returning one ``answer`` row per ``asked`` value."""

        def process_tile(tile_requests: pa.Table, tile_bitmaps: pa.Table) -> pa.Table:
            bitmaps = dict(
                zip(
                    tile_bitmaps["name"].to_pylist(), tile_bitmaps["bitmap"].to_pylist()
                )
            )
            results, empty_bitmap = [], bytes(BITMAP_BYTES)
            for names, inputs in zip(
                tile_requests["names"].to_pylist(), tile_requests["asked"].to_numpy()
            ):
                intersection = reduce(
                    np.bitwise_and,
                    [
                        np.frombuffer(bitmaps.get(name, empty_bitmap), "u8")
                        for name in names
                    ],
                )
                results.append(lookup_fn(intersection, inputs))
            return pa.table(
                [
                    tile_requests["names"],
                    tile_requests["bucket"],
                    tile_requests["asked"],
                    results,
                ],
                schema=arrow_schema,
            )

        arrow_schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))
        requests = requests.withColumn("chunk", self._chunk)
        tile_keys = ["bucket", "chunk"]
        required_sets = requests.select(
            *tile_keys, F.explode("names").alias("name")
        ).distinct()
        sides = [
            requests,
            self._sets.join(required_sets.hint("shuffle_hash"), ["name", "bucket"]),
        ]
        left, right = (
            repartition_across_cores(side.toDF(*side.columns), *tile_keys).groupBy(
                *tile_keys
            )
            for side in sides
        )
        responses = left.cogroup(right).applyInArrow(process_tile, _RESPONSE_SCHEMA)
        return responses.select(
            *_REQUEST_KEYS, F.inline(F.arrays_zip("asked", "answer"))
        )


def make_set_name(field: Column | str, value: Column | str) -> Column:
    """Build a set name of the form ``field:value``, or null if ``value`` is null."""
    return F.concat(F.lit(field), F.lit(":"), value)


def _bits(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little")
