"""Tests for clustering, dimensionality reduction, random sampling, encoders and taggers."""

import random

import numpy as np
import pytest

from tests.expectations import assert_good_clusters
from tests.snapshots import tuples
from tracklake import Store, jobs
from tracklake.operators import kmeans
from tracklake.operators.components import correspondence_analysis, principal_components
from tracklake.operators.encoders import hashed_words
from tracklake.session import create_local_df

FEATURE_COLUMNS = ["x", "y"]


def make_points_df(spark, points):
    return create_local_df(
        spark, np.asarray(points, dtype=float).tolist(), "x double, y double"
    )


def run_clustering(points_df, k, **options):
    rows = np.array(
        tuples(
            kmeans.cluster_points(points_df, FEATURE_COLUMNS, k, **options),
            *FEATURE_COLUMNS,
            "cluster",
        )
    )
    return rows[:, :2], rows[:, 2].astype(int)


@pytest.mark.parametrize("outliers", [[], [[1e9, 0], [-3e5, 7]]])
def test_clusters_seeded_from_summary_are_compact_and_deterministic(spark, outliers):
    rng = np.random.default_rng(0)
    points_df = make_points_df(
        spark, [*rng.normal(size=(2000, 2)) * [30, 1], *[[5, 0]] * 1000, *outliers]
    )
    (sorted_points, labels), (_, rerun_labels) = (
        run_clustering(points_df.repartition(num_partitions), 10, summary_cells=200)
        for num_partitions in (1, 7)
    )
    assert_good_clusters(sorted_points, labels, 10)
    assert (labels == rerun_labels).all()


@pytest.mark.parametrize("distinct", [1, 3, 12])
def test_coarse_summary_produces_no_empty_clusters(spark, distinct):
    points_df = make_points_df(
        spark, [[0.1 * 2**index, 0.3] for index in range(distinct)] * 3
    )
    _, labels = run_clustering(points_df, 5, summary_cells=3)
    assert sorted(set(labels)) == list(range(min(5, distinct)))


def test_extreme_outlier_gets_its_own_cluster(spark):
    points, labels = run_clustering(
        make_points_df(spark, [[0, 0], [1, 0], [50, 0], [51, 0], [1e300, 0]]), 3
    )
    assert points[-1, 0] == 1e300
    assert labels[0] == labels[1] and labels[2] == labels[3] and len(set(labels)) == 3


@pytest.mark.parametrize(
    "values", [[100, 1e31, 1e40], [1e-300, 2e-300, 3e-300], [-1.7e308, 0, 1.7e308]]
)
def test_distinct_points_get_separate_clusters_at_any_magnitude(spark, values):
    _, labels = run_clustering(
        make_points_df(spark, [[value, 0] for value in values]), 10
    )
    assert sorted(labels) == [0, 1, 2]


def test_kmeans_raises_when_it_does_not_converge(spark):
    points_df = make_points_df(spark, [[value, 0] for value in range(100)])
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.cluster_points(
            points_df, FEATURE_COLUMNS, 8, summary_cells=2, max_iterations=2
        )


def test_pca_ignores_constant_features_and_handles_large_values(spark):
    points_df = make_points_df(spark, [[0.1, 1e200], [0.1, 3e200]])
    pca_model = principal_components(points_df, FEATURE_COLUMNS)
    assert pca_model.loadings.tolist() == [[0, 1], [1, 0]]
    assert pca_model.explained_ratios.tolist() == [1, 0]
    assert np.allclose(
        tuples(pca_model.project(points_df)), [(0, -1, -1, 0), (0, 1, 1, 0)]
    )
    assert principal_components(points_df, ["x"]) is None


def test_pca_scores_are_uncorrelated_and_match_explained_variance(
    spark, odd_dir, store_dir
):
    ratios = dict(
        tuples(
            jobs.audio_pca(spark, odd_dir, store_dir), "component", "explained_ratio"
        )
    )
    scores_df = Store(spark, odd_dir, store_dir).read("audio_component_scores")
    covariance = np.cov(
        np.array(
            tuples(scores_df, *[f"component_{component}" for component in ratios])
        ).T,
        bias=True,
    )
    assert np.allclose(covariance, np.diag(list(ratios.values())) * 6)


def test_correspondence_analysis_is_zero_for_independent_variables():
    row_coords, column_coords = correspondence_analysis(
        np.outer([1, 2], [3, 4, 5]), axes=2
    )
    assert not row_coords.any() and not column_coords.any()


def test_hashing_encoder_similarity_reflects_word_overlap(spark):
    texts = [
        "warm analog synth pop",
        "POP, synth; analog warm",
        "warm analog tape hiss",
        "field recordings of rain",
        "",
    ]
    encoded_df = hashed_words(384)(
        create_local_df(spark, enumerate(texts), "id bigint, text string")
    )
    vectors = np.array([vector for _, vector in tuples(encoded_df)])
    assert vectors @ vectors[0] == pytest.approx([1, 1, 0.5, 0, 0])
