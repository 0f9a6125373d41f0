"""Principal component analysis and k-means clustering of track audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.values import convert_columns, number
from tracklake.operators import kmeans
from tracklake.operators.components import loadings_table, principal_components
from tracklake.session import materialize, create_local_df
from tracklake.sources.store import Store

CHARTED_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "speechiness",
    "tempo",
]
CLUSTER_FEATURES = ["instrumentalness", "energy", "tempo"]
NUM_CLUSTERS = 10


def analysed_tracks(store: Store) -> DataFrame:
    """Return tracks with a numeric value for every charted feature, materialized to avoid reparsing in later passes."""
    features = store.read("track_audio").select("track_id", *CHARTED_FEATURES)
    return materialize(
        features.withColumns(convert_columns(number, *CHARTED_FEATURES))
    ).dropna()


def audio_components(features: DataFrame) -> dict[str, DataFrame]:
    """Compute the PCA loadings and each track's standardised features and component scores."""
    pca = principal_components(features, CHARTED_FEATURES)
    return {
        "audio_components": loadings_table(features.sparkSession, pca),
        "audio_component_scores": pca.project(features) if pca else features.limit(0),
    }


def clustered_tracks(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return tracks joined to their cluster profiles, and the profiles, numbered from 0 by ascending mean tempo."""
    points = kmeans.cluster_points(
        features.select("track_id", *CLUSTER_FEATURES), CLUSTER_FEATURES, NUM_CLUSTERS
    )
    mean_cols = [f"mean_{name}" for name in CLUSTER_FEATURES]
    cluster_stats = (
        points.groupBy("cluster")
        .agg(F.count("*"), *map(F.avg, CLUSTER_FEATURES))
        .toDF("cluster", "size", *mean_cols)
    )
    sorted_profiles = sorted(
        cluster_stats.collect(),
        key=lambda profile: (profile["mean_tempo"], profile["cluster"]),
    )
    schema = "cluster_no bigint, cluster bigint, cluster_size bigint, " + ", ".join(
        f"{name} double" for name in mean_cols
    )
    profiles = create_local_df(
        features.sparkSession,
        [(i, *profile) for i, profile in enumerate(sorted_profiles)],
        schema,
    )
    assignments = points.join(F.broadcast(profiles), "cluster")
    return assignments.select(
        "track_id", "cluster_no", "cluster_size", *CLUSTER_FEATURES, *mean_cols
    ), profiles.drop("cluster")


def audio_pca(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the PCA loadings and explained variance for six standardised audio features.

    Per-track component scores are written to ``audio_component_scores``.
    """
    store = Store(spark, data_dir, store_dir)
    tables = audio_components(analysed_tracks(store))
    store.commit(tables)
    return tables["audio_components"]


def audio_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each analysed track to one of ten k-means clusters and write the profiles to ``audio_cluster_profiles``.

    The features are not scaled, so tempo, in beats per minute, dominates the other two.
    """
    store = Store(spark, data_dir, store_dir)
    assignments, profiles = clustered_tracks(analysed_tracks(store))
    store.commit({"audio_cluster_profiles": profiles})
    return assignments
