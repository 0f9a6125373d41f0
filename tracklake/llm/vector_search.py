"""Approximate maximum inner product search (MIPS) using a hierarchical k-means tree.

Each vector is assigned to a leaf. A query traverses the tree best-bin-first and is scored against the leaves it probes.
The probe count is calibrated: exact neighbours are computed by brute force for a sample of queries, and the count is
raised until that sample reaches the target recall. Adjacent leaves are packed into size-bounded *shards*, and hot
shards are replicated, so no task holds more than one tile of queries or of indexed vectors.

Only the size-bounded top-level tree is sent to every task. If a leaf is still too large, each of its shards gets a
subtree, which is stored with the shard and traversed by the task that scores it. Subtree leaves are called *subleaves*
(the ``twig`` column). This lets the tree scale to any number of vectors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.values import is_finite
from tracklake.functions.vectors import max_abs
from tracklake.llm.arrays import RaggedArray, sizes_to_offsets, ranges
from tracklake.llm.batches import Batches, lists_to_matrix, slices
from tracklake.llm.kmeans_tree import (
    ROOT,
    KMeansTree,
    build_subtree,
    build_tree,
    with_leaves,
)
from tracklake.operators.keyed import allow_skew_join, stack
from tracklake.operators.ordering import first_per_group, top_per_group
from tracklake.session import (
    MAX_TILE_ROWS,
    enable_skew_join_optimization,
    materialize,
    get_parallelism,
    create_local_df,
    repartition_across_cores,
)

log = logging.getLogger(__name__)

_INDEX_SCHEMA = "vec_id long, vector array<double>, leaf long, shard long, twig long, subtree binary"
_SCORED_SCHEMA = (
    "query_id long, vec_id long, leaf long, shard long, twig long, score double"
)
_SUBLEAF_PROBE_FRACTIONS = [2 ** (-step / 2) for step in range(13)]
_SCORE_BATCH_SIZE = 1 << 21
_PAIR_BATCH_SIZE = 1 << 13
_MIN_TILE_ROWS = 512

# The batch indices of the queries that probe a bin, and the start and end offsets of its vectors.
_Bin = tuple[np.ndarray, int, int]


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index. ``filed`` holds each ``vec_id`` with its ``vector``, ``leaf``, ``shard`` and ``twig``.

    Each serialised ``subtree`` is stored on just one of its rows. ``leaf_rows`` is the vector count per node of the
    top-level ``tree``, and ``tile_rows`` is the approximate maximum shard size.
    """

    tree: KMeansTree
    filed: DataFrame
    leaf_rows: np.ndarray
    tile_rows: int
    branching: int
    leaf_size: int

    @property
    def dimension(self) -> int:
        return self.tree.centres.shape[1]


@dataclass(frozen=True)
class Visits:
    """The number of top-level ``leaves`` a query probes, and the fraction (``twig_share``) of subleaves per subtree."""

    leaves: int
    twig_share: float = 1.0


def build_index(
    embeddings: DataFrame,
    branching: int = 16,
    leaf_size: int = 128,
    node_sample: int = 1000,
    max_tree_bytes: int = 64 << 20,
) -> VectorIndex:
    """Index every valid ``embedding`` by its ``vec_id``. Each split is fitted on at most ``node_sample`` vectors.

    A row is dropped if its id or vector is null, or if the vector is zero, contains a null or non-finite value, or
    differs from the most common dimension (such mismatches are counted in a warning). All others are valid, regardless
    of magnitude. Duplicate ids keep the vector that sorts first. Other columns are ignored. Once the centroids reach
    ``max_tree_bytes``, splitting continues in per-shard subtrees, down to subleaves of ``leaf_size``.
    """
    enable_skew_join_optimization(embeddings.sparkSession)
    valid_df = _filter_valid_embeddings(embeddings)
    dimension = (
        valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    vectors = materialize(_deduplicate_by_id(valid_df, dimension), as_table=True)
    if num_mismatched := valid_df.filter(F.size("vector") != dimension).count():
        log.warning(
            "Vectors left out for not having %d components: %d",
            dimension,
            num_mismatched,
        )
    tree = build_tree(
        vectors,
        dimension,
        branching,
        leaf_size,
        node_sample,
        max_tree_bytes // (8 * dimension),
    )
    return _materialize_index(tree, with_leaves(vectors, tree), branching, leaf_size)


def _materialize_index(
    tree: KMeansTree, index_df: DataFrame, branching: int, leaf_size: int
) -> VectorIndex:
    """Partition the vectors into shards small enough to use every core, and build subtrees for oversized leaves."""
    spark, index_df = index_df.sparkSession, materialize(
        index_df.select("vec_id", "vector", "leaf"), as_table=True
    )
    leaves, counts = (
        column.to_numpy()
        for column in index_df.groupBy("leaf").count().toArrow().columns
    )
    leaf_rows = np.bincount(leaves, counts, len(tree.parents)).astype(np.int64)
    tile_rows = min(
        MAX_TILE_ROWS.of(spark),
        max(_MIN_TILE_ROWS, 2 * int(leaf_rows.sum()) // get_parallelism(spark)),
    )

    def attach_subtree(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw").drop_columns("draw")
        vectors = lists_to_matrix(group["vector"])
        subtree = build_subtree(vectors, branching, leaf_size)
        subtree_column = pa.array([subtree.to_bytes(), *[None] * (len(group) - 1)])
        return group.append_column(
            "twig", pa.array(subtree.leaves_of(vectors))
        ).append_column("subtree", subtree_column)

    shard_layout = np.column_stack(
        [np.arange(len(leaf_rows)), leaf_rows, *_shards(leaf_rows, tile_rows)]
    ).tolist()
    with_layout_df = index_df.join(
        F.broadcast(
            create_local_df(
                spark, shard_layout, "leaf long, rows long, first long, span long"
            )
        ),
        "leaf",
    )
    columns = [
        *index_df.columns,
        (F.col("first") + _hash_bucket("span")).alias("shard"),
    ]
    is_oversized = F.col("rows") > leaf_size
    no_subtree_columns = F.lit(ROOT).cast("long").alias("twig"), F.lit(None).cast(
        "binary"
    ).alias("subtree")
    index_df = with_layout_df.filter(~is_oversized).select(
        *columns, *no_subtree_columns
    )
    if leaf_rows.max() > leaf_size:
        oversized_df = repartition_across_cores(
            with_layout_df.filter(is_oversized).select(
                *columns, F.xxhash64("vec_id").alias("draw")
            ),
            "leaf",
            "shard",
        )
        index_df = stack(
            [
                index_df,
                materialize(
                    oversized_df.groupBy("leaf", "shard").applyInArrow(
                        attach_subtree, _INDEX_SCHEMA
                    ),
                    True,
                ),
            ]
        )
    return VectorIndex(tree, index_df, leaf_rows, tile_rows, branching, leaf_size)


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding`` and is filtered and deduplicated as in ``build_index``. A query never
    matches its own id, and matches all other vectors if there are at most ``k``. Scores are exact in double precision
    and infinite on overflow; ties go to the lower id. ``recall`` is measured against brute force on a hash-based sample
    of ``calibration_queries`` queries. A ``recall`` of 1 probes every leaf and is exact for all queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k must be positive, and recall must lie above 0 and at most at 1."
        )
    if index.leaf_rows.max() > index.tile_rows:
        # Splits cannot separate duplicate vectors, but ties go to the lower id, so only the first k + 1 can match.
        pruned_df = top_per_group(index.filed, ["vector"], ["vec_id"], k + 1)
        index = _materialize_index(
            index.tree, pruned_df, index.branching, index.leaf_size
        )
    valid_queries = materialize(
        _deduplicate_by_id(_filter_valid_embeddings(queries), index.dimension),
        as_table=True,
    )
    sample = (
        valid_queries.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(calibration_queries)
        .toArrow()
    )
    probe_config = (
        calibrate_visits(index, sample, k, recall)
        if len(sample) and recall < 1
        else Visits(len(index.leaf_rows))
    )
    top_k_df = _rank_top_k(_search_shards(index, valid_queries, probe_config, k), k)
    return top_k_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def calibrate_visits(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> Visits:
    """Return the cheapest probe config that reaches ``recall`` on ``sample`` with a margin of two standard errors."""
    query_ids = sample["vec_id"].to_numpy()
    queries = lists_to_matrix(sample["vector"])
    ground_truth = _true_neighbors(index, query_ids, queries, k)
    if not len(ground_truth):
        return Visits(1)
    truth_query_ids, truth_leaves, subleaf_depths = (
        ground_truth[name].to_numpy() for name in ("query_id", "leaf", "twig_depth")
    )
    required_probes = np.empty(len(ground_truth))
    for query_id, query in zip(query_ids, queries):
        target_leaves = truth_leaves[truth_query_ids == query_id].tolist()
        distinct_leaves = set(target_leaves)
        leaf_ranks = (
            (leaf, rank)
            for rank, leaf in enumerate(index.tree.best_bins_first(query), 1)
            if leaf in distinct_leaves
        )
        rank_by_leaf = dict(islice(leaf_ranks, len(distinct_leaves)))
        required_probes[truth_query_ids == query_id] = [
            rank_by_leaf[leaf] for leaf in target_leaves
        ]
    _, query_indices, neighbor_counts = np.unique(
        truth_query_ids, return_inverse=True, return_counts=True
    )

    def meets_recall(config: Visits) -> bool:
        recalls = (
            np.bincount(
                query_indices,
                (required_probes <= config.leaves)
                & (subleaf_depths < config.twig_share),
            )
            / neighbor_counts
        )
        return recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall

    probe_counts = [1]
    while probe_counts[-1] < required_probes.max():
        probe_counts.append(math.ceil(probe_counts[-1] * 1.05))
    subtree_row_fraction = (
        index.leaf_rows[index.leaf_rows > index.leaf_size].sum() / index.leaf_rows.sum()
    )
    feasible_configs = filter(
        meets_recall,
        (
            Visits(count, fraction)
            for fraction in _SUBLEAF_PROBE_FRACTIONS
            for count in probe_counts
        ),
    )
    best_config = min(
        feasible_configs,
        key=lambda config: config.leaves
        * (1 - subtree_row_fraction * (1 - config.twig_share)),
    )
    log.info(
        "%s, of %d leaves, reach a recall of %s",
        best_config,
        index.tree.is_leaf.sum(),
        recall,
    )
    return best_config


def _true_neighbors(
    index: VectorIndex, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> pa.Table:
    """Return each brute-force neighbour's ``leaf`` and ``twig_depth`` (fraction of subleaves probed before its own)."""

    def brute_force_search(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            full_scan_bins = [(np.arange(len(queries)), 0, len(batch))]
            yield _top_k_in_bins(
                full_scan_bins,
                query_ids,
                queries,
                pa.table(batch),
                lists_to_matrix(batch["vector"]),
                k,
            )

    def get_probe_depth(
        query_id: int, subleaf: int, subtree_bytes: bytes | None
    ) -> float:
        if subtree_bytes is None:
            return 0.0
        probe_order = list(
            KMeansTree.from_bytes(subtree_bytes, queries.shape[1]).best_bins_first(
                queries[query_ids == query_id][0]
            )
        )
        return probe_order.index(subleaf) / len(probe_order)

    def add_probe_depths(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            depths = map(
                get_probe_depth,
                *(batch[name].to_pylist() for name in ("query_id", "twig", "subtree")),
            )
            yield batch.select(["query_id", "leaf"]).append_column(
                "twig_depth", pa.array(depths, pa.float64())
            )

    ground_truth = _rank_top_k(
        index.filed.drop("subtree").mapInArrow(brute_force_search, _SCORED_SCHEMA), k
    )
    with_subtrees_df = ground_truth.join(
        index.filed.select("leaf", "shard", "subtree").dropna(),
        ["leaf", "shard"],
        "left",
    )
    return with_subtrees_df.mapInArrow(
        add_probe_depths, "query_id long, leaf long, twig_depth double"
    ).toArrow()


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", is_finite)
        & (max_abs("vector") > 0)
    )


def _deduplicate_by_id(valid_df: DataFrame, dimension: int) -> DataFrame:
    return first_per_group(
        valid_df.filter(F.size("vector") == dimension), ["vec_id"], ["vector"]
    )


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        scored_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _shards(leaf_rows: np.ndarray, tile_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. Small sibling leaves share a shard; large leaves span several."""
    shard_counts = np.maximum(-(-2 * leaf_rows // tile_rows), 1)
    return sizes_to_offsets(leaf_rows)[:-1] * 2 // tile_rows, shard_counts


def _search_shards(
    index: VectorIndex, queries: DataFrame, probe_config: Visits, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches from every shard it probes."""
    spark = queries.sparkSession
    tree = index.tree
    leaf_rows = index.leaf_rows
    tile_rows = MAX_TILE_ROWS.of(spark)
    first_shard, shard_counts = _shards(leaf_rows, index.tile_rows)

    def plan_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row, query in enumerate(lists_to_matrix(batch["vector"])):
                leaves = tree.best_bins(query, probe_config.leaves, leaf_rows, k + 1)
                probe_shards = ranges(first_shard[leaves], shard_counts[leaves])
                shards, leaf_counts = np.unique(probe_shards, return_counts=True)
                leaves_by_shard = RaggedArray(
                    np.repeat(leaves, shard_counts[leaves])[np.argsort(probe_shards)],
                    sizes_to_offsets(leaf_counts),
                )
                query_replicas = batch.take(np.full(len(shards), row))
                yield query_replicas.append_column(
                    "shard", pa.array(shards)
                ).append_column("leaves", leaves_by_shard.to_arrow())

    def score_tile(probes: pa.Table, index_table: pa.Table) -> pa.Table:
        return _score_tile(probes, index_table, probe_config.twig_share, k)

    probe_schema = "vec_id long, vector array<double>, shard long, leaves array<long>"
    probes_df = materialize(
        repartition_across_cores(queries, "vec_id").mapInArrow(
            plan_probes, probe_schema
        ),
        as_table=True,
    )
    salt_counts = allow_skew_join(
        probes_df.groupBy("shard").agg(F.ceil(F.count("*") / tile_rows).alias("lanes")),
        ["shard"],
    )
    index_df = index.filed.join(salt_counts, "shard").withColumn(
        "lane", F.explode(F.expr("sequence(0L, lanes - 1)"))
    )
    probes_df = probes_df.join(salt_counts, "shard").withColumn(
        "lane", _hash_bucket("lanes")
    )
    # Both sides share columns from ``salt_counts``; ``toDF`` gives each its own attribute ids, as cogroup requires.
    tile_keys = ["shard", "lane"]
    left, right = (
        repartition_across_cores(df.toDF(*df.columns), *tile_keys).groupBy(*tile_keys)
        for df in (probes_df, index_df)
    )
    return left.cogroup(right).applyInArrow(score_tile, _SCORED_SCHEMA)


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(num_buckets_col))


def _score_tile(
    probes: pa.Table, index_table: pa.Table, subleaf_fraction: float, k: int
) -> pa.Table:
    """Score each leaf or subleaf of a shard against only the queries that probe it."""
    if not len(probes) or not len(index_table):
        id_columns = dict.fromkeys(
            ["query_id", "vec_id", "leaf", "shard", "twig"], np.empty(0, np.int64)
        )
        return pa.table(id_columns | {"score": np.empty(0)})
    index_table = index_table.sort_by([("leaf", "ascending"), ("twig", "ascending")])
    vectors = lists_to_matrix(index_table["vector"])
    leaf_ids = index_table["leaf"].to_numpy()
    subleaf_ids = index_table["twig"].to_numpy()
    subtree_records = index_table.select(["leaf", "subtree"]).drop_null().to_pylist()
    subtrees = {
        row["leaf"]: KMeansTree.from_bytes(row["subtree"], vectors.shape[1])
        for row in subtree_records
    }

    def iter_bins(queries: np.ndarray, leaves: RaggedArray) -> Iterator[_Bin]:
        for leaf, query_indices in _group_queries_by_node(leaves):
            start, end = np.searchsorted(leaf_ids, [leaf, leaf + 1])
            if leaf not in subtrees or subleaf_fraction == 1:
                yield query_indices, start, end
                continue
            subtree = subtrees[leaf]
            subleaf_rows = np.bincount(
                subleaf_ids[start:end], minlength=len(subtree.parents)
            )
            num_probes, offsets = math.ceil(
                subleaf_fraction * subtree.is_leaf.sum()
            ), start + sizes_to_offsets(subleaf_rows)
            subleaves = [
                subtree.best_bins(query, num_probes, subleaf_rows, k + 1)
                for query in queries[query_indices]
            ]
            for subleaf, local_indices in _group_queries_by_node(
                RaggedArray(
                    np.concatenate(subleaves),
                    sizes_to_offsets(list(map(len, subleaves))),
                )
            ):
                yield query_indices[local_indices], offsets[subleaf], offsets[
                    subleaf + 1
                ]

    top_k_batches = []
    for batch in probes.to_batches(
        max(int(_SCORE_BATCH_SIZE / (subleaf_fraction * len(index_table))), 1)
    ):
        queries = lists_to_matrix(batch["vector"])
        probed_bins = iter_bins(queries, RaggedArray.from_arrow(batch["leaves"]))
        top_k_batches.append(
            _top_k_in_bins(
                probed_bins,
                batch["vec_id"].to_numpy(),
                queries,
                index_table,
                vectors,
                k,
            )
        )
    return pa.Table.from_batches(top_k_batches)


def _group_queries_by_node(
    probed_nodes: RaggedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(probed_nodes.values)
    nodes, group_starts = np.unique(probed_nodes.values[order], return_index=True)
    return zip(nodes.tolist(), np.split(probed_nodes.owners[order], group_starts[1:]))


def _scale_queries(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return queries scaled by powers of two so products with finite vectors cannot overflow, plus the exponents."""
    exponents = (
        np.frexp(np.abs(queries).max(axis=1))[1] + queries.shape[1].bit_length() + 1
    )
    return np.ldexp(queries, -exponents[:, None]), exponents


def _contenders(
    bins: Iterable[_Bin],
    query_ids: np.ndarray,
    scaled_queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, vector) index pairs scoring within tolerance of each query's top ``k``, tracked across bins."""
    top_scores = np.full((len(scaled_queries), k), -np.inf)
    tolerance = 1e-12 * np.abs(vectors).max() + np.finfo(float).tiny
    candidates = []
    for query_indices, start, end in bins:
        scores = scaled_queries[query_indices] @ vectors[start:end].T
        scores[query_ids[query_indices, None] == vec_ids[start:end]] = -np.inf
        top_scores[query_indices] = np.partition(
            np.hstack([top_scores[query_indices], scores]), -k, axis=1
        )[:, -k:]
        rows, columns = np.nonzero(scores > top_scores[query_indices, :1] - tolerance)
        candidates.append((query_indices[rows], start + columns, scores[rows, columns]))
    rows, columns, scores = map(np.concatenate, zip(*candidates))
    within_tolerance = scores > top_scores[rows, 0] - tolerance
    return rows[within_tolerance], columns[within_tolerance]


def _top_k_in_bins(
    bins: Iterable[_Bin],
    query_ids: np.ndarray,
    queries: np.ndarray,
    index_table: pa.Table,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in the ``bins`` it probes.

    Floating-point rounding in a matrix product varies with position. All candidates near the top are therefore
    rescored pair by pair, so identical vectors tie exactly regardless of where they are stored.
    """
    vec_ids, (scaled_queries, exponents) = index_table[
        "vec_id"
    ].to_numpy(), _scale_queries(queries)
    rows, columns = _contenders(bins, query_ids, scaled_queries, vec_ids, vectors, k)
    exact_scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        exact_scores[chunk] = (
            scaled_queries[rows[chunk]] * vectors[columns[chunk]]
        ).sum(axis=1)
    with np.errstate(over="ignore"):
        exact_scores = np.ldexp(exact_scores, exponents[rows])
    order = np.lexsort((vec_ids[columns], -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    neighbors = {
        name: index_table[name].to_numpy()[columns[top_k]]
        for name in ("vec_id", "leaf", "shard", "twig")
    }
    return pa.record_batch(
        {"query_id": query_ids[rows[top_k]], **neighbors, "score": exact_scores[top_k]}
    )
