"""Groups of near-duplicate documents, by banded similarity sketches and exact comparison of whole shingle sets.

1. Documents with equal sets become one *node*, so exact copies cost nothing further.
2. Nodes that agree in a band of their sketches share a bucket. The buckets whose lowest node is the same form that
   node's *family*. No pair is ever listed.
3. A family is compared in one task if it fits a tile, and otherwise tile by tile, each with one common *pivot*.
4. If that leaves a large family in several groups, its members that have too few shingles in any other group are
   set aside. Step 3 is repeated for the others, with the most typical as the pivot, while that halves them.
5. Those that remain are compared where they share one of their rarest shingles, which loses no link. Only nodes whose
   rarest shingles are still too common for one tile meet block by block.
6. The links found are closed into connected components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.batches import (
    with_computed_columns,
    as_lists,
    unique_column_name,
    sanitized_text,
)
from tracklake.llm.components import connected_components
from tracklake.llm.shingles import band_keys, fingerprints, merged_groups, shingle_sets
from tracklake.operators.keyed import semi_join, allow_skew_join, stack
from tracklake.operators.ordering import top_per_group
from tracklake.session import (
    MAX_TILE_ROWS,
    enable_skew_join_optimization,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
    repartition_across_cores,
)

# In a tile, a node weighs one row more for each so many shingles.
_SHINGLES_PER_ROW = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of ``shingle_words``-word runs reach the Jaccard ``threshold``.

    There are enough bands for a pair right at the threshold to be overlooked with a chance of ``miss`` at most.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss < 1
            and min(self.shingle_words, self.band_rows) >= 1
        ):
            raise ValueError(
                f"{self} needs a threshold and a miss between 0 and 1, and positive counts."
            )

    @property
    def bands(self) -> int:
        band_misses = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(self.miss, band_misses)) if band_misses else 1

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id it is linked to, through any chain)
    and ``kept`` (it is that document).

    Words stand between ASCII white space, with A-Z lower-cased; a text with fewer words than a shingle is one shingle.
    A text that is null or has no word is linked to nothing. So is a row with a null id, which is kept and has a null
    component. Rows that share an id are one document, with the links of all its texts. Other columns are ignored.
    """
    enable_skew_join_optimization(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def sketch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, similarity.shingle_words)
        return [
            sets.sizes,
            *fingerprints(sets).T,
            as_lists(band_keys(sets, similarity.bands, similarity.band_rows)),
        ]

    added = "n_shingles long, high long, low long, buckets array<long>"
    sketches = materialize(
        with_computed_columns(texts, sanitized_text(), sketch, added, drop=["text"]),
        as_table=True,
    )
    linkable = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    nodes = linkable.groupBy("high", "low").agg(
        F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
    )
    nodes = materialize(nodes, as_table=True)
    copies = (
        linkable.join(nodes.drop("buckets"), ["high", "low"])
        .select(F.col("doc_id").alias("node"), F.col("node").alias("parent"))
        .filter(F.col("node") != F.col("parent"))
    )
    components = connected_components(
        materialize(copies.union(_near_links(texts, nodes, similarity)), as_table=True)
    )
    return sketches.join(components.toDF("doc_id", "parent"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("parent", "doc_id").alias("component_id"),
        F.col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``near_duplicate_groups`` keeps.

    Of rows that share an id, the one with the lowest text stays. Rows with a null id all stay.
    """
    by_id = (
        near_duplicate_groups(docs, similarity)
        .dropna(subset=["doc_id"])
        .groupBy("doc_id", "kept")
        .count()
    )
    special, measured = materialize_with_metrics(
        by_id.filter("NOT kept OR count > 1"), repeated=F.count_if("kept")
    )
    other = unique_column_name(docs, "_other_id")
    place = unique_column_name(docs, "_place")
    same_id = F.col("doc_id") == F.col(other)
    single = docs.join(
        prepare_lookup(special.select(F.col("doc_id").alias(other))),
        same_id,
        "left_anti",
    )
    if not measured["repeated"]:
        return single
    repeated = docs.join(
        special.filter("kept").select(F.col("doc_id").alias(other)),
        same_id,
        "left_semi",
    )
    return single.union(
        top_per_group(repeated, ["doc_id"], [F.asc_nulls_last("text")], 1, place).drop(
            place
        )
    )


def _near_links(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links of a ``node`` to a lower ``parent`` that connect what the similar pairs of all buckets connect."""
    members = materialize(_family_members(nodes), as_table=True)
    sets = _build_shingle_sets(texts, members, similarity.shingle_words)
    members = members.join(sets.select("node", "weight"), "node").selectExpr(
        "*", "node AS group", "0 AS private"
    )
    links, unsettled_before = None, math.inf
    while True:
        large, measured = materialize_with_metrics(
            _large_families(members), as_table=True
        )
        links = stack(
            [
                links,
                _compare_tiles(_seats_with_pivots(members, large), sets, similarity),
            ]
        )
        if not measured["rows"]:
            return links
        links = connected_components(links)
        unsettled = _find_unresolved_members(
            semi_join(members, large, ["family"]), links, sets, similarity
        )
        members, measured = materialize_with_metrics(unsettled, as_table=True)
        if not measured["rows"]:
            return links
        if measured["rows"] > unsettled_before / 2:
            return links.union(_links_by_rare_shingles(members, sets, similarity))
        unsettled_before = measured["rows"]


def _family_members(nodes: DataFrame) -> DataFrame:
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(
        F.min("node").alias("family"), F.max("node").alias("highest")
    )
    shared = allow_skew_join(
        shared.filter("family < highest").drop("highest"), ["bucket"]
    )
    return (
        placed.join(shared.hint("shuffle_hash"), "bucket")
        .select("family", "node")
        .distinct()
    )


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """The ``shingles`` and the ``weight`` of each node that is in some family."""

    def shingles(batch: pa.Array) -> list:
        sets = shingle_sets(batch, shingle_words)
        return [
            RaggedArray(sets.values.view(np.int64), sets.offsets).to_arrow(),
            1 + sets.sizes // _SHINGLES_PER_ROW,
        ]

    wanted = texts.toDF("node", "text").join(
        prepare_lookup(members.select("node").distinct()), "node", "left_semi"
    )
    sets = with_computed_columns(
        wanted.distinct(),
        sanitized_text(),
        shingles,
        "shingles array<long>, weight long",
        drop=["text"],
    )
    return materialize(sets.filter(F.size("shingles") > 0), as_table=True)


def _blocks(df: DataFrame, weight: Column) -> Column:
    return F.ceil(weight / MAX_TILE_ROWS.of(df.sparkSession))


def _block_id(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _index_sequence(end: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), end - 1)


def _large_families(members: DataFrame) -> DataFrame:
    """The families that take several ``blocks``, each with the member of fewest ``private`` shingles as ``pivot``."""
    pivot = F.min(F.struct("private", "node"))["node"].alias("pivot")
    return (
        members.groupBy("family")
        .agg(_blocks(members, F.sum("weight")).alias("blocks"), pivot)
        .filter("blocks > 1")
    )


def _seats_with_pivots(members: DataFrame, large: DataFrame) -> DataFrame:
    blocks = F.coalesce("blocks", F.lit(1))
    tiles = F.when(F.col("node") == F.col("pivot"), _index_sequence(blocks)).otherwise(
        F.array(_block_id(blocks))
    )
    return members.join(large, "family", "left").select(
        "family", "node", "group", F.explode(tiles).alias("tile")
    )


def _compare_tiles(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links between the ``group``s whose nodes are similar within a ``family``'s ``tile``: fewer than it has nodes."""
    threshold = similarity.fraction

    def compare(tile: pa.Table) -> pa.Table:
        groups = tile["group"].to_numpy()
        merged = merged_groups(
            RaggedArray.from_arrow(tile["shingles"].combine_chunks()), groups, threshold
        )
        return pa.table(
            {"node": groups[merged != groups], "parent": merged[merged != groups]}
        )

    tiles = repartition_across_cores(
        sets.join(seats.hint("shuffle_hash"), "node").drop("node", "weight"),
        "family",
        "tile",
    )
    links = tiles.groupBy("family", "tile").applyInArrow(
        compare, "node long, parent long"
    )
    return materialize(links.distinct(), as_table=True)


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """The members, with ``group`` and ``weight``, that could still be linked to another group of their family.

    A node's shingles are *foreign* if another group has them too, and otherwise ``private``. At best a partner has all
    the foreign ones, and the family's fewest private ones. That rules out the many documents that share just a passage,
    without comparing them.
    """
    grouped = members.join(components, "node", "left").select(
        "family", "node", F.coalesce("parent", "node").alias("group")
    )
    in_several_groups = (F.min("group") < F.max("group")).alias("several")
    mixed = grouped.groupBy("family").agg(in_several_groups).filter("several")
    grouped = materialize(
        grouped.join(allow_skew_join(mixed, ["family"]), "family", "left_semi"),
        as_table=True,
    )
    held = sets.join(
        grouped.select("node", "group").distinct().hint("shuffle_hash"), "node"
    ).select(
        "node",
        "group",
        "weight",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    foreign = held.groupBy("shingle").agg(in_several_groups).filter("several")
    shares = (
        held.join(
            allow_skew_join(foreign, ["shingle"]).hint("shuffle_hash"),
            "shingle",
            "left_semi",
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("foreign"),
            F.min("size").alias("size"),
            F.max("weight").alias("weight"),
        )
        .withColumn("private", F.greatest(F.col("size") - F.col("foreign"), F.lit(0)))
    )
    rated = materialize(grouped.join(shares, "node"), as_table=True)
    fewest = allow_skew_join(
        rated.groupBy("family").agg(F.min("private").alias("fewest")), ["family"]
    )
    smallest_union = F.col("size") + F.col("fewest")
    threshold = similarity.fraction
    hopeful = (
        F.col("foreign") * threshold.denominator >= smallest_union * threshold.numerator
    )
    return (
        rated.join(fewest, "family")
        .filter(hopeful)
        .select("family", "node", "group", "weight", "private")
    )


def _links_by_rare_shingles(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links between the members' groups. The nodes that have a shingle in their prefixes share a tile if they fit."""
    prefixes = materialize(_prefixes(members, sets, similarity.fraction), as_table=True)
    buckets = prefixes.groupBy("shingle").agg(
        # Named after its nodes, one tile serves all shingles of a passage.
        F.bit_xor(F.xxhash64("node")).alias("family"),
        (_blocks(members, F.sum("weight")) > 1).alias("crowded"),
        (F.bool_or("leading") & (F.min("group") < F.max("group"))).alias("needed"),
    )
    placed = prefixes.join(
        allow_skew_join(buckets.filter("needed"), ["shingle"]).hint("shuffle_hash"),
        "shingle",
    )
    placed, measured = materialize_with_metrics(
        placed, as_table=True, crowded=F.count_if("crowded")
    )
    seats = (
        placed.filter("NOT crowded")
        .selectExpr("family", "node", "group", "-1L AS tile")
        .distinct()
    )
    if measured["crowded"]:
        side = F.when(F.bool_or("leading"), F.min("group")).alias("side")
        crowd = members.join(placed.filter("crowded").groupBy("node").agg(side), "node")
        seats = seats.union(_seats_across_blocks(crowd))
    return _compare_tiles(seats, sets, similarity)


def _prefixes(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Each ``shingle`` of a node that can be the rarest which it shares with a similar node of another group.

    Such a shingle is followed, in the order of frequency, by the rest of the overlap that the threshold demands. The
    smaller set of a pair must share more of its own, so there the shingle is one of the fewer ``leading`` ones.
    """
    grouped = sets.join(
        members.select("node", "group").distinct().hint("shuffle_hash"), "node"
    )
    described = grouped.withColumns(
        {"size": F.size("shingles").cast("long"), "text": F.xxhash64("shingles")}
    )
    held = described.withColumn("shingle", F.explode("shingles")).drop("shingles")
    counted = held.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.expr("min(group) < max(group) AS several")
    )
    foreign = held.join(
        allow_skew_join(counted.filter("several"), ["shingle"]).hint("shuffle_hash"),
        "shingle",
    )
    commonest_first = Window.partitionBy("node", "text").orderBy(
        F.desc("holders"), "shingle"
    )
    most_shared = F.row_number().over(commonest_first).cast("long")
    least = F.col("size") * threshold.numerator
    leading = (
        F.col("most_shared") * (threshold.denominator + threshold.numerator)
        >= 2 * least
    )
    return (
        foreign.withColumn("most_shared", most_shared)
        .filter(F.col("most_shared") * threshold.denominator >= least)
        .groupBy("shingle", "node", "group")
        .agg(F.sum("weight").alias("weight"), F.bool_or(leading).alias("leading"))
    )


def _seats_across_blocks(members: DataFrame) -> DataFrame:
    """Tiles in which any two members of different ``side``s meet. The largest side's blocks come after the others'.

    A side is a group, or null for all who have no leading shingle in a crowd: two of them cannot be linked through it.
    """
    sides = members.groupBy("family", "side").agg(F.sum("weight").alias("weight"))
    layout = sides.groupBy("family").agg(
        F.max(F.struct("weight", "side"))["side"].alias("largest"),
        _blocks(members, F.max("weight")).alias("largest_blocks"),
        _blocks(members, F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    in_largest = F.col("side").eqNullSafe(F.col("largest"))
    others = F.col("other_blocks")
    largest = F.col("largest_blocks")
    seats = members.join(
        allow_skew_join(layout.filter(others > 0), ["family"]), "family"
    ).select(
        "family",
        "node",
        "group",
        F.when(in_largest, others + _block_id(largest))
        .otherwise(_block_id(others))
        .alias("block"),
        F.explode(
            _index_sequence(F.when(in_largest, others).otherwise(others + largest))
        ).alias("partner"),
    )
    tile = F.shiftleft(F.least("block", "partner"), 32) + F.greatest("block", "partner")
    return seats.select("family", "node", "group", tile.alias("tile"))
