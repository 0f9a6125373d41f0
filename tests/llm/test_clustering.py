import hashlib
import math
import random

import numpy as np
import pytest

from tests.llm.corpora import documents, run_corpus_sql, with_extra_columns
from tests.snapshots import assert_same_rows, dicts, tuples
from tracklake.llm import clustering, queries
from tracklake.llm.clustering import (
    MAX_VECTOR_NORM,
    EncodedPage,
    cluster_vectors,
    quantize,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_lloyd(rows, k, num_iterations):
    def init_sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    centroids = [vector for _, vector in sorted(rows, key=init_sort_key)[:k]]
    for _ in range(num_iterations):
        clusters = [
            [vector for _, vector in rows if find_nearest(vector)[1] == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(values) // len(members) for values in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [(key, *reversed(find_nearest(vector))) for key, vector in rows]


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.embedding_clusters(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,centroid_sha256:string>"
    )
    assert_same_rows(dicts(result_df), run_corpus_sql(sample_dir, "embedding_clusters"))


@pytest.mark.parametrize("block_width", [1, 2, 3, 8])
def test_page_encoding_is_lossless_and_deduplicates_subvectors(block_width):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 2, (3000, 7))
    centroids = rng.integers(-9, 9, (5, 7))
    page = EncodedPage.encode(vectors, block_width)
    assert (page.decode(7) == vectors).all()
    assert (
        page.distances(centroids) == ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    ).all()
    blocks = [
        vectors[:, start : start + block_width] for start in range(0, 7, block_width)
    ]
    assert len(page.entries) == sum(len(np.unique(block, axis=0)) for block in blocks)


@pytest.mark.parametrize(
    ("k", "rounds", "partitions"), [(6, 4, 1), (6, 4, 7), (500, 1, 3), (3, 0, 2)]
)
def test_edge_cases_and_ties_match_reference_lloyd(
    spark, monkeypatch, k, rounds, partitions
):
    monkeypatch.setattr(clustering, "_PAGE_ROWS", 17)
    rng = random.Random(1)
    valid_rows = [(key, [rng.uniform(-1, 1) for _ in range(5)]) for key in range(90)]
    valid_rows += [(key, [0.5] * 5) for key in range(100, 150)]
    valid_rows += [
        valid_rows[0],
        (1, [0.0] * 5),
        (None, [-0.0, 1e-300, -1e-300, 1e6, -1e6]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *[[1.0] * 4 + [value] for value in (None, math.nan, math.inf, -math.inf)],
    ]
    df = documents(
        spark, valid_rows + list(enumerate(invalid_vectors, 200)), EMBEDDINGS_SCHEMA
    ).repartition(partitions)
    result = cluster_vectors(
        quantize(with_extra_columns(df, "vector", "cluster", "distance"), 5, 2),
        k,
        rounds,
    )

    centroids, expected = reference_lloyd(
        [(key, [math.floor(2 * x) for x in row]) for key, row in valid_rows], k, rounds
    )
    assert result.centroids.tolist() == centroids
    assert sorted(tuples(result.assignments), key=repr) == sorted(expected, key=repr)
    cluster_distances = [
        [distance for _, cluster, distance in expected if cluster == i]
        for i in range(len(centroids))
    ]
    assert tuples(
        result.clusters(), "cluster", "size", "cluster_inertia", "inertia"
    ) == [
        (i, len(distances), sum(distances), sum(map(sum, cluster_distances)))
        for i, distances in enumerate(cluster_distances)
    ]


def test_max_norm_vectors_are_exact_and_larger_norms_raise(spark):
    rows = [(key, [(-1.0) ** key * (MAX_VECTOR_NORM - key)]) for key in range(20)]
    result = cluster_vectors(
        quantize(documents(spark, rows, EMBEDDINGS_SCHEMA), 1, 1), k=1, rounds=1
    )
    assert (
        tuples(result.assignments)
        == reference_lloyd([(key, [int(x)]) for key, (x,) in rows], 1, 1)[1]
    )
    assert tuples(result.clusters(), "size", "inertia") == [(20, None)]
    with pytest.raises(Exception, match="choose a scale below 2"):
        cluster_vectors(
            quantize(documents(spark, rows, EMBEDDINGS_SCHEMA), 1, 2), k=1, rounds=1
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, tmp_path, rows):
    documents(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert tuples(queries.embedding_clusters(spark, str(tmp_path))) == []
