import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import read_sample_table, with_extra_columns
from tests.snapshots import tuples
from tracklake.llm import queries
from tracklake.llm.vector_search import build_index, calibrate_visits, nearest_neighbors
from tracklake.session import create_local_df


def embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbors(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        )


def assert_high_recall(actual, vectors, query_ids, k):
    expected = list(brute_force_neighbors(vectors, query_ids, k))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert vec_id != query_id and score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_sample_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table(sample_dir, "embeddings")
    }
    result = queries.embedding_neighbors(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert_high_recall(
        tuples(result),
        vectors,
        sorted(vec_id for vec_id in vectors if vec_id % 20 == 0),
        20,
    )


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(60, 16))[
        rng.integers(60, size=4000)
    ] + 0.2 * rng.normal(size=(4000, 16))
    vectors = dict(enumerate((directions * rng.uniform(0.5, 2, (4000, 1))).tolist()))
    df = embeddings(spark, vectors.items())
    index = build_index(df, branching=8, leaf_size=32, node_sample=500)
    leaves = np.flatnonzero(index.tree.is_leaf)
    assert index.leaf_rows.sum() == 4000 and index.leaf_rows.max() <= 32
    assert sorted(index.tree.best_bins_first(directions[0])) == leaves.tolist()
    sample = pa.table(
        {"vec_id": range(100), "vector": [vectors[vec_id] for vec_id in range(100)]}
    )
    low_recall_probes, high_recall_probes = (
        calibrate_visits(index, sample, 10, recall).leaves for recall in (0.5, 0.95)
    )
    assert low_recall_probes < high_recall_probes < len(leaves) / 10
    neighbors_df = nearest_neighbors(
        index, df.filter("vec_id % 10 = 0"), 10, calibration_queries=100
    )
    assert_high_recall(tuples(neighbors_df), vectors, range(0, 4000, 10), 10)


def test_hot_vector_is_split_across_tiles_and_ties_break_by_lowest_id(strained_spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(90, 5))
    matrix[::3] = matrix[0]
    vectors = dict(zip(rng.permutation(90).tolist(), matrix.tolist()))
    df = embeddings(strained_spark, vectors.items())
    neighbors_df = nearest_neighbors(build_index(df, leaf_size=6), df, 4, recall=1.0)
    assert tuples(neighbors_df) == list(brute_force_neighbors(vectors, range(90), 4))


def test_tree_respects_size_limit_and_indexes_all_rows(spark):
    df = embeddings(
        spark, enumerate(np.random.default_rng(0).normal(size=(500, 2)).tolist())
    )
    index = build_index(df, branching=4, leaf_size=4, max_tree_bytes=14 * 2 * 8)
    assert 5 < len(index.tree.parents) <= 14 and index.leaf_rows.sum() == 500


def test_subtrees_bound_bin_size_and_prune_leaf_scans_when_tree_is_capped(spark):
    matrix = np.random.default_rng(3).normal(size=(12_000, 6))
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items())
    index = build_index(df, branching=4, leaf_size=24, max_tree_bytes=5 * 6 * 8)
    bin_sizes = [
        count
        for (count,) in tuples(
            index.filed.groupBy("leaf", "shard", "twig").count(), "count"
        )
    ]
    assert (
        index.leaf_rows.max() >= 3000
        and max(bin_sizes) <= 24
        and sum(bin_sizes) == 12_000
    )
    sample = pa.table({"vec_id": range(100), "vector": matrix[:100].tolist()})
    assert calibrate_visits(index, sample, 10, 0.95).twig_share < 0.2
    neighbors_df = nearest_neighbors(
        index, df.filter("vec_id % 40 = 0"), 10, calibration_queries=100
    )
    assert_high_recall(tuples(neighbors_df), vectors, range(0, 12_000, 40), 10)


def test_returns_k_neighbors_per_query_when_probing_few_subtree_bins(spark):
    df = embeddings(
        spark, enumerate(np.random.default_rng(4).normal(size=(400, 3)).tolist())
    )
    index = build_index(df, branching=4, leaf_size=2, max_tree_bytes=0)
    assert nearest_neighbors(index, df, 50, recall=0.05).count() == 400 * 50


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, caplog
):
    valid_vectors = {1: [1.0, 0.0], 2: [-3.0, 1.0], 3: [0.5, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 5000,
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_extra_columns(embeddings(spark, rows), "vector", "leaf", "score", "rank")
    assert tuples(nearest_neighbors(build_index(df), df, 20)) == list(
        brute_force_neighbors(valid_vectors, valid_vectors, 20)
    )
    assert "not having 2 components: 1" in caplog.text


def test_extreme_magnitude_vectors_work_as_queries_and_neighbors(spark):
    matrix = np.random.default_rng(2).normal(size=(60, 4))
    matrix[0], matrix[1] = matrix[0] * 1e200, matrix[1] * 1e-200
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items())
    index = build_index(df, branching=4, leaf_size=8)
    with np.errstate(over="ignore"):
        assert tuples(nearest_neighbors(index, df, 40, recall=1)) == list(
            brute_force_neighbors(vectors, vectors, 40)
        )
    assert tuples(
        nearest_neighbors(index, embeddings(spark, [(99, vectors[0])]), 1)
    ) == [(99, 1, 0, math.inf)]


def test_full_recall_is_exact_beyond_calibration_sample_with_capped_tree(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(1500, 12)).tolist()))
    df = embeddings(spark, vectors.items())
    index = build_index(df, branching=4, leaf_size=8, max_tree_bytes=30 * 12 * 8)
    neighbors_df = nearest_neighbors(
        index, df.filter("vec_id < 300"), 5, recall=1, calibration_queries=1
    )
    assert tuples(neighbors_df) == list(brute_force_neighbors(vectors, range(300), 5))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbors_for_empty_or_single_vector_index(spark, rows):
    df = embeddings(spark, rows)
    assert tuples(nearest_neighbors(build_index(df), df, 3)) == []
