"""Group near-duplicate documents by SimHash, using an exact Hamming distance search.

1. Compute a 64-bit fingerprint per text. Fingerprints are deduplicated, so exact duplicates add no search cost.
2. Partition the bits using statistics of all distinct fingerprints, and assign each fingerprint to one *bucket* per
   bit partition. Each fingerprint probes buckets according to its own thresholds; see ``pigeonhole`` for details.
3. Repeatedly split oversized buckets on the bits in which their members differ. This bounds the number of candidates
   per probe, even when a third of the corpus consists of near duplicates.
4. Join probes to members and verify the distances. Each task reduces its edges to a spanning forest before connected
   components are computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracklake.functions.values import nested_literal
from tracklake.llm.arrays import RaggedArray
from tracklake.llm.batches import (
    Batches,
    with_computed_columns,
    map_batches,
    broadcast_per_worker,
    sum_over_partitions,
)
from tracklake.llm.components import connected_components, spanning_links
from tracklake.llm.pigeonhole import (
    FINGERPRINT_BITS,
    Pigeonholes,
    bit_moments,
    correlated_partitions,
    choose_partition_count,
    value_counts,
)
from tracklake.operators.keyed import salted_join, stack
from tracklake.session import (
    enable_skew_join_optimization,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

HASH_SEED = 42
# With 64-bit fingerprints, a larger Hamming distance would match unrelated texts.
MAX_DISTANCE = 8

_PROBE_BATCH_SIZE = 1 << 17


def shingle_hashes(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Hash each space-joined word shingle with XXH64, matching Spark's ``xxhash64``. A too-short text is one shingle."""
    words = (text or b"").lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )


def majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Return each row's bitwise majority: the bits that are set in more than half of its hashes."""
    fingerprints = np.zeros(len(hashes), np.int64)
    hash_bytes = hashes.values.astype("<i8").view(np.uint8).reshape(-1, 8)
    for byte in range(8):
        values = np.ascontiguousarray(hash_bytes[:, byte])
        for bit in range(8):
            fingerprints |= (
                2 * hashes.totals(values >> bit & 1) > hashes.sizes
            ).astype(np.int64) << 8 * byte + bit
    return fingerprints


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and the signed 64-bit SimHash ``fingerprint`` of its shingles, including repeats.

    Text is split on ASCII whitespace and A-Z is lowercased. Tied bits are set to 0. A text that is null or has no
    words gets fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        hashes = [shingle_hashes(text, shingle_words) for text in texts.to_pylist()]
        return [majority_bits(RaggedArray.from_lists(hashes, np.uint64))]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    return with_computed_columns(
        texts, F.col("text"), fingerprint_batch, "fingerprint long", drop=["text"]
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` (whether the two ids are equal).

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    minimum id in the connected component. Null and empty texts have fingerprint 0 and are matched like any other. Each
    row is grouped by its own text, even if its id is duplicated. A row with a null id is kept only if all ids in its
    group are null, in which case ``component_id`` is null too. Other columns are ignored.
    """
    enable_skew_join_optimization(docs.sparkSession)
    doc_fingerprints = materialize(
        fingerprint_texts(docs, shingle_words), as_table=True
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")),
        as_table=True,
    )
    roots = connected_components(
        near_fingerprints(nodes.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    nodes_with_root = nodes.join(roots.hint("merge"), "fingerprint", "left")
    nodes_with_root = materialize(
        nodes_with_root.withColumn("root", F.coalesce("root", "fingerprint")),
        as_table=True,
    )
    components = nodes_with_root.groupBy("root").agg(
        F.min("lowest").alias("component_id")
    )
    fingerprint_components = salted_join(
        nodes_with_root, components, ["root"], "fingerprint"
    ).select("fingerprint", "component_id")
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return salted_join(
        doc_fingerprints, fingerprint_components, ["fingerprint"], "doc_id"
    ).select("doc_id", "fingerprint", "component_id", is_representative)


def fit_pigeonholes(
    nodes: DataFrame, max_distance: int, num_bit_partitions: int | None = None
) -> Pigeonholes:
    """Build an index of bit partitions and value counts over all ``nodes``. It takes a few megabytes at any input size."""

    def aggregate_counts(count_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        zero = count_fn(np.zeros(0, np.int64))

        def aggregate_partition(batches: Batches) -> np.ndarray:
            return sum(
                (count_fn(batch["fingerprint"].to_numpy()) for batch in batches), zero
            )

        return sum_over_partitions(nodes, aggregate_partition, zero)

    moments = aggregate_counts(bit_moments)
    bit_partitions = correlated_partitions(
        moments,
        num_bit_partitions or choose_partition_count(moments[-1, -1], max_distance),
    )
    return Pigeonholes.of_counts(
        aggregate_counts(
            lambda fingerprints: value_counts(fingerprints, bit_partitions)
        ),
        bit_partitions,
        max_distance,
    )


def near_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    num_bit_partitions: int | None = None,
    max_bucket_rows: int = 512,
) -> DataFrame:
    """Return materialized edges (``node`` to a smaller ``parent``) that connect fingerprints within ``max_distance`` bits.

    The edges yield the same connected components as the full set of matching pairs. ``nodes`` is a materialized
    DataFrame of distinct ``fingerprint`` values. ``num_bit_partitions`` (by default the lowest-cost choice) and
    ``max_bucket_rows`` (the size above which a bucket is split) affect only performance, not the components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Fingerprints can be linked at 0 to {MAX_DISTANCE} differing bits, not {max_distance}."
        )
    index = fit_pigeonholes(nodes, max_distance, num_bit_partitions)
    members, probes = bounded_buckets(
        _members(nodes, index), _probes(nodes, index), max_distance, max_bucket_rows
    )
    candidates = probes.toDF("node", "bucket").join(
        members.toDF("parent", "bucket").hint("merge"), "bucket"
    )
    is_within_distance = (
        F.bit_count(F.col("node").bitwiseXOR(F.col("parent"))) <= max_distance
    )
    return materialize(
        spanning_links(
            candidates.filter((F.col("parent") < F.col("node")) & is_within_distance)
        ),
        as_table=True,
    )


def _members(nodes: DataFrame, index: Pigeonholes) -> DataFrame:
    masked = nodes.withColumn(
        "mask", F.explode(nested_literal(index.masks.tolist(), "array<bigint>"))
    )
    return masked.select(
        "fingerprint", F.xxhash64("mask", F.expr("fingerprint & mask")).alias("bucket")
    )


def _probes(nodes: DataFrame, index: Pigeonholes) -> DataFrame:
    broadcast_index = broadcast_per_worker(nodes.sparkSession, index)

    def generate_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_fingerprints, mask, values in broadcast_index.value.probes(
                batch["fingerprint"].to_numpy(), _PROBE_BATCH_SIZE
            ):
                yield pa.record_batch(
                    {
                        "fingerprint": query_fingerprints,
                        "mask": np.full(len(query_fingerprints), mask),
                        "value": values,
                    }
                )

    probes = map_batches(
        nodes, generate_probes, "fingerprint long, mask long, value long"
    )
    return probes.select("fingerprint", F.xxhash64("mask", "value").alias("bucket"))


def bounded_buckets(
    members: DataFrame, probes: DataFrame, max_distance: int, max_bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Rebucket both (``fingerprint``, ``bucket``) DataFrames so no bucket has more than ``max_bucket_rows`` members.

    The bits that vary within an oversized bucket are assigned round-robin to ``max_distance + 1`` masks. A probe and a
    member within that distance match under at least one mask, so they still share a bucket. Each split reduces the
    number of varying bits.
    """
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    should_split = (F.col("rows") > max_bucket_rows) & (
        F.bit_count("varying") > max_distance
    )
    join_sides, completed_sides = [members, probes], []
    while True:
        bucket_stats = (
            join_sides[0]
            .groupBy("bucket")
            .agg(F.count("*").alias("rows"), varying_bits)
        )
        masks = bucket_stats.filter(should_split).select(
            "bucket", _dealt_bits(F.col("varying"), max_distance + 1).alias("masks")
        )
        oversized_buckets, metrics = materialize_with_metrics(masks, as_table=True)
        if not metrics["rows"]:
            members, probes = map(stack, zip(*completed_sides, join_sides))
            return members, probes
        oversized_buckets = broadcast_if_small(
            oversized_buckets, metrics["rows"] * 8 * (max_distance + 6)
        )
        completed_sides.append(
            [
                df.join(oversized_buckets, "bucket", "left_anti").select(
                    "fingerprint", "bucket"
                )
                for df in join_sides
            ]
        )
        join_sides = [
            materialize(_rebucket(df, oversized_buckets), as_table=True)
            for df in join_sides
        ]


def _dealt_bits(value: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``value`` round-robin across ``num_masks`` bit masks."""
    single_bits = nested_literal(
        (np.int64(1) << np.arange(FINGERPRINT_BITS)).tolist(), "array<bigint>"
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(value) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(
            set_bits, lambda _, position: position % num_masks == mask_index
        )
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(num_masks))), build_mask)


def _rebucket(df: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    masked = df.join(oversized_buckets, "bucket").withColumn("mask", F.explode("masks"))
    return masked.select(
        "fingerprint",
        F.xxhash64("bucket", "mask", F.expr("fingerprint & mask")).alias("bucket"),
    )
