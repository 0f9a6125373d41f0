"""Descriptive statistics for the track and album tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.values import integer_divide
from tracklake.operators.distributions import (
    QUARTILES,
    overall_quartiles,
    quartiles,
    value_counts,
    within_fences,
)
from tracklake.operators.keyed import allow_skew_join
from tracklake.session import materialize
from tracklake.sources.store import Store

GENRE_KEY = ["track_genre_top"]
# Suppliers use 1 January 1900 as a sentinel for an unknown recording date.
UNKNOWN_YEAR = 1900
# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 10_000


def duration_boxplots(tracks: DataFrame) -> dict[str, DataFrame]:
    """Compute box plot statistics per main genre and a single-row count of durations within the global outlier fences."""
    value, weight = F.col("value"), F.col("weight")
    counts = value_counts(tracks, GENRE_KEY, "track_duration")
    global_quartiles = overall_quartiles(counts, "value", "weight")
    is_global_inlier = (
        within_fences(value, global_quartiles["q1"], global_quartiles["q3"])
        if global_quartiles
        else F.lit(False)
    )
    inliers = counts.filter(is_global_inlier).dropna(subset=GENRE_KEY)
    is_genre_inlier = within_fences(value, F.col("q1"), F.col("q3"))
    boxplots = (
        inliers.join(
            allow_skew_join(quartiles(inliers, GENRE_KEY), GENRE_KEY), GENRE_KEY
        )
        .groupBy(*GENRE_KEY, F.col("value_count").alias("track_count"), *QUARTILES)
        .agg(
            F.min(F.when(is_genre_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_genre_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_genre_inlier, 0).otherwise(weight)).alias("outliers"),
        )
        .select(
            *GENRE_KEY,
            "track_count",
            "whisker_low",
            "whisker_high",
            "outliers",
            *QUARTILES,
        )
    )
    fence_summary = counts.agg(
        F.sum(F.when(is_global_inlier, weight)).alias("tracks_kept"),
        F.sum(weight).alias("tracks_timed"),
    )
    return {
        "duration_boxplot": boxplots,
        "duration_boxplot_fences": fence_summary.fillna(0),
    }


def tracks_per_year(albums: DataFrame) -> DataFrame:
    return (
        albums.dropna(subset=["album_date_released", "album_tracks"])
        .groupBy(F.year("album_date_released").cast("bigint").alias("release_year"))
        .agg(
            F.count("*").alias("album_count"),
            F.avg("album_tracks").alias("mean_tracks"),
        )
    )


def decade_shares(tracks: DataFrame) -> DataFrame:
    year = F.year("track_date_recorded")
    dated_tracks = tracks.filter(year > UNKNOWN_YEAR).dropna(subset=GENRE_KEY)
    counts = materialize(
        dated_tracks.groupBy(
            *GENRE_KEY, (integer_divide(year, 10) * 10).alias("decade")
        ).count()
    )
    # The number of decades is bounded, so collect their totals into a map literal and explode it for each genre.
    totals = counts.groupBy("decade").sum("count").collect()
    totals_by_decade = F.create_map(
        *[F.lit(value) for row in totals for value in row]
    ).cast("map<bigint, bigint>")
    track_count = F.coalesce(F.try_element_at("by_decade", "decade"), F.lit(0))
    return (
        counts.groupBy(*GENRE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("decade", "count"))).alias(
                "by_decade"
            )
        )
        .select("*", F.explode(totals_by_decade).alias("decade", "total"))
        .select("decade", *GENRE_KEY, track_count.alias("track_count"), "total")
        .withColumn("share_percent", F.col("track_count") * 100.0 / F.col("total"))
        .drop("total")
    )


def duration_boxplot_by_genre(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of track duration per main genre.

    Global outliers are dropped first; ``duration_boxplot_fences`` records how many tracks remain.
    """
    store = Store(spark, data_dir, store_dir)
    store.commit(duration_boxplots(store.read("tracks")))
    return store.read("duration_boxplot")


def approx_quartiles_by_genre(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate quartiles of duration and listens per main genre in one pass using mergeable sketches."""
    tracks = Store(spark, data_dir, store_dir).read("tracks")
    measures = [
        F.col("track_duration").alias("duration"),
        F.col("track_listens").alias("listens"),
    ]
    estimates = F.approx_percentile(
        F.col("value").cast("double"), list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        tracks.unpivot(GENRE_KEY, measures, "measure", "value")
        .dropna()
        .groupBy(*GENRE_KEY, "measure")
        .agg(
            F.count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
        )
    )


def album_tracks_per_year(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the mean declared track count per album for each release year."""
    return tracks_per_year(Store(spark, data_dir, store_dir).read("albums"))


def genre_share_by_decade(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each main genre's track count and percentage share per recording decade, including zero counts."""
    return decade_shares(Store(spark, data_dir, store_dir).read("tracks"))
