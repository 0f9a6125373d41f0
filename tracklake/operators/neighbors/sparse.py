"""Exact top-k similarity search over sets and sparse vectors, robust to skewed element frequencies.

A self-join on elements would generate every pair of items that share a frequent element. Instead:

1. Every item is scored in tiles against the *leaders*, a bounded number of the largest items. The lowest of its top
   scores becomes the threshold (``floor``) that any other candidate must reach. The remaining items are processed by
   descending size, in bands that grow eightfold, and each band raises the thresholds for the next.
2. A query's most frequent elements cannot reach the threshold on their own, so only its rarer elements are looked up
   in the band (prefix filtering). Queries whose lookups return few candidates use a join. Other set queries find their
   small candidates by joining on element pairs, provided there are few matches (``element_pairs``). Everything else
   is scored in tiles, against the blocks of items that are large enough to reach the threshold.
3. Among candidates that share only one element with a query, only those with the highest weight for that element can
   rank in the top k. These are precomputed per element, so step 2 can always skip a query's most frequent element.

Results have the columns ``query_id``, ``place``, ``item_id`` and ``score``, with ties broken by lowest ID. Items with
no elements in common are never returned as neighbors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.values import nested_literal
from tracklake.operators.keyed import (
    semi_join,
    flag_existing_keys,
    allow_skew_join,
    stack,
)
from tracklake.operators.neighbors.element_pairs import (
    max_small_set_size,
    partners_by_pairs,
)
from tracklake.operators.neighbors.scoring import (
    RANK_DECIMALS,
    Contenders,
    SharedElements,
    batch_by_cost,
    select_top_candidates,
    make_top_k_scorer,
)
from tracklake.operators.neighbors.tiles import (
    TileFunction,
    answer_queries,
    as_own_queries,
    floors,
    group_copies,
    merge_hits,
    score_tiles,
)
from tracklake.operators.ordering import serial_numbers, top_per_group
from tracklake.session import (
    MAX_COPIED_ROWS,
    MAX_TILE_ROWS,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
    ship_with_tasks,
)

ship_with_tasks(__name__)

LEADER_TILES = 4
# Scoring an item against one full tile costs about as much as joining it to this many candidates.
JOINED_PARTNERS_PER_TILE = 16
# Smaller than any meaningful score, but larger than any floating-point error.
_EPSILON = 1e-9
_BAND_GROWTH_FACTOR = 8
_SIZE_BOUNDARIES = [math.ceil(2 ** (step / 2)) for step in range(1, 25)]


@dataclass(frozen=True)
class _SimilarityMeasure:
    """Functions to extract a value's weighted ``entries``, score a ``pair`` in Spark, and score a ``tile`` in NumPy."""

    entries: Callable[[str], Column]
    pair: Callable[[str, str], Column]
    tile: TileFunction
    unit_length: bool


def most_overlapping(
    items: DataFrame, k: int, partners_per_tile: float = JOINED_PARTNERS_PER_TILE
) -> DataFrame:
    """Return each ``item_id``'s top ``k`` neighbors by shared element count. ``value`` must hold distinct strings."""
    measure = _SimilarityMeasure(
        lambda value: F.transform(
            value, lambda x: F.struct(x.alias("element"), F.lit(1.0).alias("weight"))
        ),
        lambda left, right: F.size(F.array_intersect(left, right)),
        make_top_k_scorer(_score_by_overlap, decimals=0),
        unit_length=False,
    )
    return _best_partners(items, k, measure, partners_per_tile).withColumn(
        "score", F.col("score").cast("bigint")
    )


def top_k_by_cosine(
    items: DataFrame, k: int, partners_per_tile: float = JOINED_PARTNERS_PER_TILE
) -> DataFrame:
    """Return each ``item_id``'s top ``k`` neighbors by cosine similarity.

    ``value`` must be a unit-length vector, stored as an array of distinct string ``element``s with positive ``weight``s.
    """

    def dot_product(left: str, right: str) -> Column:
        products = F.map_zip_with(
            F.map_from_entries(left), F.map_from_entries(right), lambda _, a, b: a * b
        )
        return F.aggregate(
            F.array_compact(F.map_values(products)), F.lit(0.0), lambda acc, x: acc + x
        )

    measure = _SimilarityMeasure(
        F.col,
        dot_product,
        make_top_k_scorer(_score_by_dot_product, RANK_DECIMALS),
        unit_length=True,
    )
    return _best_partners(items, k, measure, partners_per_tile)


def _best_partners(
    items: DataFrame, k: int, measure: _SimilarityMeasure, partners_per_tile: float
) -> DataFrame:
    items = materialize(
        items.select("item_id", F.sort_array("value").alias("value"))
    ).filter(F.size("value") > 0)
    wanted = k + 1
    deduplicated, metrics = materialize_with_metrics(
        group_copies(items, wanted).withColumn("wanted", F.lit(wanted))
    )
    tile_rows = MAX_TILE_ROWS.of(items.sparkSession)
    leader_count = LEADER_TILES * tile_rows
    initial_queries = deduplicated.withColumn("floor", F.lit(_EPSILON))
    if metrics["rows"] <= leader_count:
        return answer_queries(
            as_own_queries(items),
            merge_hits(_by_tiles(initial_queries, deduplicated, measure)),
            k,
        )

    by_size = serial_numbers(
        deduplicated, [F.size("value").desc(), F.col("ids")[0]], "size_rank"
    )
    rank = F.col("size_rank")
    num_processed = leader_count
    # Each joined candidate requires a copy of its value. Cap the candidates per query regardless of band size, or the
    # joins would grow quadratically with the number of items.
    candidate_cap = max(
        partners_per_tile * LEADER_TILES,
        MAX_COPIED_ROWS.of(items.sparkSession) / metrics["rows"],
    )
    merged_hits = merge_hits(
        _by_tiles(initial_queries, by_size.filter(rank <= num_processed), measure)
    )
    while num_processed < metrics["rows"]:
        merged_hits = materialize(merged_hits, as_table=True)
        band_end = min(_BAND_GROWTH_FACTOR * num_processed, metrics["rows"])
        queries = deduplicated.join(
            prepare_lookup(floors(merged_hits)), "key", "left"
        ).fillna({"floor": _EPSILON})
        band = by_size.filter(rank.between(num_processed + 1, band_end))
        max_candidates = min(
            partners_per_tile * (band_end - num_processed) / tile_rows, candidate_cap
        )
        all_hits = stack(
            [
                _explode_hits(merged_hits),
                *_among_rest(queries, band, measure, wanted, max_candidates),
            ]
        )
        unique_hits = all_hits.groupBy("key", "item_id").agg(
            F.min("cost").alias("cost")
        )
        top_hits = top_per_group(
            unique_hits, ["key"], ["cost", "item_id"], wanted
        ).groupBy("key", F.lit(wanted).alias("wanted"))
        merged_hits = top_hits.agg(
            F.sort_array(F.collect_list(F.struct("cost", "item_id"))).alias("hits")
        )
        num_processed = band_end
    return answer_queries(as_own_queries(items), merged_hits, k)


def _among_rest(
    queries: DataFrame,
    candidates: DataFrame,
    measure: _SimilarityMeasure,
    wanted: int,
    max_candidates: float,
) -> list[DataFrame]:
    """Search one band and return one row per hit. If a pair appears more than once, its best score is the exact one."""
    entries = F.inline(measure.entries("value"))
    postings = candidates.select(
        F.col("key").alias("partner"), "ids", entries
    ).withColumnRenamed("weight", "held")
    query_entries = queries.select("key", "floor", entries)

    item_postings = postings.select(
        "element", "held", F.explode("ids").alias("item_id")
    )
    top_postings = allow_skew_join(
        top_per_group(item_postings, ["element"], [F.desc("held"), "item_id"], wanted),
        ["element"],
    )

    prefixes = materialize(_prefixes(query_entries, postings, measure))
    lookups = prefixes.filter("needed")
    strategies = lookups.groupBy("key").agg(
        (F.sum("holders") <= max_candidates).alias("joins")
    )
    routed_queries = materialize(queries.join(strategies, "key", "left"), as_table=True)
    pairs = (
        semi_join(lookups, routed_queries.filter("joins"), ["key"])
        .join(postings, "element")
        .select("key", "partner")
    )
    tile_queries = routed_queries.filter("not joins")
    # Tile scoring compares a vector with the entire band, so the joins would find no additional hits for it.
    join_queries = (
        routed_queries.filter("joins IS NOT false")
        if measure.unit_length
        else routed_queries
    )
    single_element_matches = join_queries.select("key", "floor", entries).join(
        top_postings, "element"
    )
    single_element_hits = _filter_by_min_score(
        single_element_matches, F.col("weight") * F.col("held")
    )
    if not measure.unit_length:
        element_pair_matches, tile_queries = _by_pairs(
            tile_queries, prefixes, candidates, max_candidates
        )
        pairs = pairs.union(element_pair_matches)
    tile_hits = _by_tiles(
        tile_queries,
        candidates,
        measure,
        None if measure.unit_length else max_small_set_size(max_candidates) + 1,
    )
    return [
        single_element_hits,
        _scored(pairs.distinct(), join_queries, candidates, measure),
        _explode_hits(tile_hits),
    ]


def _by_pairs(
    queries: DataFrame,
    prefixes: DataFrame,
    candidates: DataFrame,
    max_candidates: float,
) -> tuple[DataFrame, ...]:
    """Return the matches among small sets, and the queries with the minimum size (``least_size``) left to search."""
    max_size = max_small_set_size(max_candidates)
    prefix_sets = (
        semi_join(prefixes, queries, ["key"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("element")).alias("value"))
    )
    pairs, handled_keys = partners_by_pairs(
        prefix_sets, candidates.filter(F.size("value") <= max_size), max_candidates
    )
    min_remaining_size = F.greatest(
        F.ceil("floor"), F.when(F.col("served"), max_size + 1)
    )
    return pairs, materialize(
        flag_existing_keys(queries, handled_keys, ["key"], "served").withColumn(
            "least_size", min_remaining_size
        )
    )


def _scored(
    pairs: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    measure: _SimilarityMeasure,
) -> DataFrame:
    candidate_items = candidates.selectExpr(
        "key AS partner", "value AS theirs", "explode(ids) AS item_id"
    )
    return _filter_by_min_score(
        pairs.join(candidate_items, "partner").join(queries, "key"),
        measure.pair("value", "theirs"),
    )


def _prefixes(
    query_entries: DataFrame, postings: DataFrame, measure: _SimilarityMeasure
) -> DataFrame:
    """Return each query's prefix elements (flagged ``needed``) with their posting counts (``holders``).

    Sets include one extra element for the element-pair join.
    """
    element_stats = postings.groupBy("element").agg(
        F.count("*").alias("holders"), F.max("held").alias("held")
    )
    frequency_window = Window.partitionBy("key").orderBy(F.desc("holders"), "element")
    weight = F.col("weight")
    upper_bound = F.sum(weight * F.col("held")).over(frequency_window)
    if measure.unit_length:
        upper_bound = F.least(
            upper_bound, F.sqrt(F.sum(weight * weight).over(frequency_window))
        )
    in_prefix = (F.row_number().over(frequency_window) > 1) & (
        upper_bound >= F.col("floor") - _EPSILON
    )
    with_stats = query_entries.join(
        allow_skew_join(element_stats, ["element"]), "element"
    )
    in_pair_prefix = F.lit(not measure.unit_length) & (
        upper_bound + 1 >= F.col("floor") - _EPSILON
    )
    flagged = with_stats.select(
        "key",
        "element",
        "holders",
        in_prefix.alias("needed"),
        in_pair_prefix.alias("paired"),
    )
    return flagged.filter("needed OR paired").drop("paired")


def _filter_by_min_score(pairs: DataFrame, score: Column) -> DataFrame:
    cost = -F.rint(score * 10.0**RANK_DECIMALS) / 10.0**RANK_DECIMALS
    return (
        pairs.withColumn("cost", cost)
        .filter(-F.col("cost") >= F.col("floor"))
        .select("key", "cost", "item_id")
    )


def _explode_hits(hits: DataFrame) -> DataFrame:
    return hits.select("key", F.inline("hits"))


def _by_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    measure: _SimilarityMeasure,
    size_boundary: int | None = None,
) -> DataFrame:
    """Score queries against candidates in tiles, optionally pruning by set size.

    If ``size_boundary`` is given, candidates are bucketed into cells by size, with one cell starting at that boundary.
    Each query then searches only the cells that can contain sets of its ``least_size`` or larger, since an overlap
    cannot exceed the set size.
    """
    boundaries = (
        [] if size_boundary is None else sorted({size_boundary, *_SIZE_BOUNDARIES})
    )

    def size_bucket(size: Column) -> Column:
        return F.size(
            F.filter(
                nested_literal(boundaries, "array<int>"),
                lambda boundary: boundary <= size,
            )
        )

    cells = F.sequence(
        size_bucket(F.col("least_size") if boundaries else F.lit(0)),
        F.lit(len(boundaries)),
    )
    return score_tiles(
        queries.select("key", "value", "wanted", "floor", cells.alias("cells")),
        candidates.select(
            "key", "value", "ids", size_bucket(F.size("value")).alias("cell")
        ),
        measure.tile,
    )


def _score_by_overlap(
    queries: pa.Array, candidates: pa.Array, wanted: np.ndarray, floor: np.ndarray
) -> Contenders:
    scorer = SharedElements(queries, candidates)
    # Overlap counts produce many ties. Break them with a tiny bonus for lower IDs, which is rounded away later.
    id_bonus = np.linspace(1 + 100 * _EPSILON, 1, len(candidates))
    return (
        select_top_candidates(scorer.products(batch) * id_bonus, batch, wanted, floor)
        for batch in batch_by_cost(scorer.work)
    )


def _score_by_dot_product(
    queries: pa.Array, candidates: pa.Array, wanted: np.ndarray, floor: np.ndarray
) -> Contenders:
    scorer = SharedElements(queries, candidates)
    return (
        select_top_candidates(scorer.products(batch), batch, wanted, floor)
        for batch in batch_by_cost(scorer.work)
    )
