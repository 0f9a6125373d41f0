"""Tests for searches too large to replicate every vector per comparison, checked against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from tests.plain.recommend import VectorSpace, top_k_by_overlap
from tests.snapshots import tuples
from tracklake import jobs
from tracklake.operators.neighbors import packs, sparse, tiles
from tracklake.session import (
    MAX_COPIED_ROWS,
    MAX_TILE_ROWS,
    materialize,
    create_local_df,
)


def without_copies(spark, tile_rows):
    session = spark.newSession()
    session.conf.set(MAX_TILE_ROWS.setting, tile_rows)
    session.conf.set(MAX_COPIED_ROWS.setting, 0)
    return session


def items(spark, matrix):
    return materialize(
        create_local_df(
            spark, enumerate(matrix.tolist()), "item_id bigint, value array<double>"
        ),
        True,
    )


def test_overlap_search_caps_join_candidates_and_scores_remainder_in_tiles(
    spark, monkeypatch
):
    session = without_copies(spark, 32)
    rng = np.random.default_rng(4)
    limits = []
    original_among_rest = sparse._among_rest

    def among_rest_spy(queries_df, *args):
        if queries_df.sparkSession is session:
            limits.append(args[-1])
        return original_among_rest(queries_df, *args)

    monkeypatch.setattr(sparse, "_among_rest", among_rest_spy)
    sets = {
        key: set(map(str, rng.geometric(0.03, size=rng.integers(2, 9))))
        for key in range(320)
    }
    sets_df = create_local_df(
        session,
        enumerate(map(list, sets.values())),
        "item_id bigint, value array<string>",
    )
    assert tuples(sparse.most_overlapping(sets_df, 3, 4)) == sorted(
        top_k_by_overlap(sets, 3)
    )
    assert max(limits) == 4 * sparse.LEADER_TILES


def test_only_duplicated_vectors_are_rematerialized(spark, monkeypatch):
    session, materialized_dfs = spark.newSession(), []
    monkeypatch.setattr(
        tiles, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    matrix = np.random.default_rng(6).normal(size=(200, 8))
    matrix[::20] = matrix[0]
    vectors_df = items(session, matrix)
    assert tuples(tiles.group_stored_copies(vectors_df, 3)) == tuples(
        tiles.group_copies(vectors_df, 3)
    )
    assert [df.count() for df in materialized_dfs if df.sparkSession is session] == [1]
