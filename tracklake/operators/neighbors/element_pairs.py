"""Generate high-overlap candidates by joining on element pairs (the size-aware join of Deng, Tao and Li, 2018).

Even frequent elements rarely form frequent pairs, so small sets are indexed by all pairs of their elements. A query
that needs an overlap of ``floor`` must still share two elements after dropping its ``floor - 2`` most frequent ones, so
it only looks up pairs of the remaining elements. Large sets have too many pairs and are scored in tiles instead. Tiles
get more expensive as the number of sets grows, so fewer sets are then treated as large.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.keyed import semi_join, allow_skew_join
from tracklake.session import materialize

# Indexing a set by this many pairs costs about as much as joining it to one candidate.
_PAIRS_PER_PARTNER = 16


def max_small_set_size(max_candidates: float) -> int:
    """Return the largest set size for which pair indexing is cheaper than tile scoring.

    ``max_candidates`` is the cost of tile scoring, expressed as an equivalent number of joined candidates.
    """
    return int(0.5 + math.sqrt(0.25 + 2 * _PAIRS_PER_PARTNER * max_candidates))


def partners_by_pairs(
    prefixes: DataFrame, small_sets: DataFrame, max_candidates: float
) -> tuple[DataFrame, DataFrame]:
    """Match each query ``key`` to every small set (``partner``) that contains two elements of its prefix.

    Both inputs have a ``key`` and a sorted ``value``. Returns the matches and the keys of the queries that were handled.
    A query is skipped if its prefix exceeds the small-set size limit, or if its pairs have more than ``max_candidates``
    postings in total.
    """
    prefixes = prefixes.filter(F.size("value") <= max_small_set_size(max_candidates))
    query_pairs = materialize(_pairs(prefixes), as_table=True)
    postings = semi_join(
        _pairs(small_sets).toDF("partner", "pair"),
        allow_skew_join(query_pairs.select("pair").distinct(), ["pair"]),
        ["pair"],
    )
    postings = materialize(postings, as_table=True)
    posting_counts = query_pairs.join(
        allow_skew_join(postings.groupBy("pair").count(), ["pair"]), "pair"
    )
    over_limit_keys = (
        posting_counts.groupBy("key")
        .agg(F.sum("count").alias("holders"))
        .filter(F.col("holders") > max_candidates)
    )
    handled_keys = materialize(
        prefixes.select("key").join(over_limit_keys, "key", "left_anti"), as_table=True
    )
    return (
        semi_join(query_pairs, handled_keys, ["key"])
        .join(postings, "pair")
        .select("key", "partner"),
        handled_keys,
    )


def _pairs(sets: DataFrame) -> DataFrame:
    exploded = sets.select("key", "value", F.posexplode("value").alias("at", "first"))
    pairs = exploded.select(
        "key", "first", F.explode(F.slice("value", 1, F.col("at"))).alias("second")
    )
    return pairs.select("key", F.xxhash64("first", "second").alias("pair"))
