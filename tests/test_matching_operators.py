"""Tests for pattern joins and nearest-neighbor searches, checked against brute-force results."""

import itertools
import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.plain import recommend as all_pairs
from tests.snapshots import tuples
from tracklake import jobs
from tracklake.operators import patterns as pattern_joins
from tracklake.operators.neighbors import sparse
from tracklake.operators.neighbors.sparse import most_overlapping, top_k_by_cosine
from tracklake.operators.neighbors.tiles import group_copies
from tracklake.operators.patterns import match_patterns, matches
from tracklake.session import MAX_GROUP_ROWS, MAX_TILE_ROWS, create_local_df


@pytest.fixture(scope="module")
def tiled_spark(spark):
    session = spark.newSession()
    session.conf.set(MAX_TILE_ROWS.setting, 64)
    return session


def items(spark, vectors):
    return create_local_df(
        spark, vectors.items(), "item_id bigint, value array<double>"
    )


def test_pattern_join_matches_brute_force(any_spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("aab é🎸.\\\n%", k=rng.randrange(14))) for _ in range(300)
    }
    patterns = {
        "".join(rng.choices("aab é🎸.\\%_", k=rng.randrange(6))) for _ in range(200)
    } | set(sorted(texts)[::20])
    matches_df = match_patterns(
        create_local_df(any_spark, zip([*patterns, *patterns, None]), "pattern string"),
        create_local_df(any_spark, zip([*texts, None]), "text string"),
    )
    assert tuples(matches_df) == sorted(
        (pattern, text)
        for pattern in patterns
        for text in texts
        if all_pairs.like(text, pattern)
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = create_local_df(
        spark, [("ba" + "a" * 5000, "a%" * 40 + "b")], "text string, pattern string"
    )
    assert tuples(df.select(matches("text", "pattern"))) == [(False,)]


def test_duplicate_vectors_collapse_to_one_row_with_truncated_ids(spark):
    duplicates_df = spark.range(5000).select(
        F.col("id").alias("item_id"), F.lit([1.0, 2.0]).alias("value")
    )
    assert tuples(group_copies(duplicates_df, 3), "ids") == [([0, 1, 2],)]


def themed_vectors(count, dimensions):
    """Generate ten vectors per cluster, so the number of clusters grows with the catalog size."""
    rng = np.random.default_rng(0)
    centers = np.repeat(rng.normal(size=(count // 10, dimensions)), 10, axis=0)
    return dict(enumerate((centers + 0.05 * rng.normal(size=centers.shape)).tolist()))


def test_pattern_search_stops_early_after_leading_matches(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS.setting, 50)
    texts_df = session.range(3000).selectExpr("id", "concat('song ', id) AS text")
    patterns = ["%", "s_ng", "99", "2999"]
    patterns_df = create_local_df(session, zip(patterns), "pattern string")
    matches = tuples(
        pattern_joins.leading_matches(patterns_df, texts_df, ["id"], "id", 3),
        "pattern",
        "id",
    )
    for pattern in patterns:
        expected_ids = [
            key for key in range(3000) if all_pairs.like(f"song {key}", pattern)
        ][:3]
        assert [key for matched_pattern, key in matches if matched_pattern == pattern][
            :3
        ] == expected_ids
    assert len(matches) < 110


@pytest.fixture(scope="module")
def bags():
    """Return short bags of words with Zipf-distributed frequencies, so a few words occur in most bags."""
    rng = random.Random(0)
    ranks = range(1, 151)
    return {
        key: Counter(
            rng.choices(ranks, [1 / rank for rank in ranks], k=rng.randrange(9))
        )
        for key in range(300)
    }


@pytest.mark.parametrize("partners_per_tile", [0, 0.5, 1000])
def test_overlap_search_is_exact_for_tile_join_and_hybrid_strategies(
    strained_spark, bags, partners_per_tile
):
    rows = [(key, list(map(str, bag))) for key, bag in bags.items()]
    neighbors_df = most_overlapping(
        create_local_df(strained_spark, rows, "item_id bigint, value array<string>"),
        3,
        partners_per_tile,
    )
    assert tuples(neighbors_df) == sorted(
        all_pairs.top_k_by_overlap({key: set(bag) for key, bag in bags.items()}, 3)
    )


def counted(monkeypatch, session, module, name, count):
    """Spy on ``module.name`` and return a list that records ``count(*args, result)`` for each call from ``session``."""
    original_func, counts = getattr(module, name), []

    def spy(*args):
        result = original_func(*args)
        if args[0].sparkSession is session:
            counts.append(count(*args, result))
        return result

    monkeypatch.setattr(module, name, spy)
    return counts


def tiled_pairs(queries_df, candidates_df, *_):
    return (
        queries_df.select(F.explode("cells").alias("cell"))
        .join(candidates_df.select("cell"), "cell")
        .count()
    )


def test_fraction_of_pairs_scored_decreases_as_set_count_grows(
    tiled_spark, monkeypatch
):
    spy_on = partial(counted, monkeypatch, tiled_spark, sparse)
    scored_fractions = []
    for size in (500, 2000):
        tile_counts = spy_on("score_tiles", tiled_pairs)
        join_counts = spy_on("_scored", lambda pairs_df, *_: pairs_df.count())
        pair_lookup_counts = spy_on(
            "partners_by_pairs", lambda *args: args[-1][1].count()
        )
        # The vocabulary size is fixed, so single-word lookups return a constant fraction of all sets.
        rng, ranks = random.Random(0), range(20, 420)
        words, weights = list(map(str, ranks)), [1 / rank for rank in ranks]
        sets = [
            set(rng.choices(words, weights, k=rng.randint(4, 16))) for _ in range(size)
        ]
        sets_df = create_local_df(
            tiled_spark,
            enumerate(map(list, sets)),
            "item_id bigint, value array<string>",
        )
        assert tuples(most_overlapping(sets_df, 3, 8)) == sorted(
            all_pairs.top_k_by_overlap(dict(enumerate(sets)), 3)
        )
        scored_fractions.append(sum(tile_counts + join_counts) / size**2)
    assert (
        scored_fractions[1] < 0.6 * scored_fractions[0]
        and sum(pair_lookup_counts) > 1000
    )


@pytest.mark.parametrize("partners_per_tile", [0, 0.5, 1000])
def test_sparse_cosine_search_is_exact_for_tile_join_and_hybrid_strategies(
    strained_spark, bags, partners_per_tile
):
    rows = [
        (key, [(str(word), n / math.hypot(*bag.values())) for word, n in bag.items()])
        for key, bag in bags.items()
    ]
    schema = "item_id bigint, value array<struct<element: string, weight: double>>"
    neighbors_df = top_k_by_cosine(
        create_local_df(strained_spark, rows, schema), 3, partners_per_tile
    )
    dense_space = all_pairs.VectorSpace(
        {key: [bag[word] for word in range(151)] for key, bag in bags.items()}
    )
    assert tuples(neighbors_df, "query_id", "place", "item_id") == [
        hit[:3] for hit in dense_space.near_each(3) if hit[3] > 0
    ]
