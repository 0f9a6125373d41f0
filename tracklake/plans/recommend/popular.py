"""The most played and favoured titles of each genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.ordering import top_per_group
from tracklake.plans.catalog.relations import listed_genres
from tracklake.sources.store import Store

NUM_TOP_TITLES = 5
TITLE_COLUMNS = ["track_title", "listens", "favorites", "score"]


def top_titles(tracks: DataFrame, genre: str) -> DataFrame:
    """Tracks of one title add up. A title without any listens or without any favourites has no score, and leads."""
    titles = tracks.groupBy(genre, "track_title").agg(
        F.sum("track_listens").alias("listens"),
        F.sum("track_favorite").alias("favorites"),
    )
    scored = titles.withColumn("score", F.col("listens") + F.col("favorites"))
    return top_per_group(
        scored,
        [genre],
        [F.desc_nulls_first("score"), F.asc_nulls_last("track_title")],
        NUM_TOP_TITLES,
    )


def top_titles_by_main_genre(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """The five titles with the most listens plus favourites in each main genre."""
    tracks = (
        Store(spark, data_dir, store_dir)
        .read("tracks")
        .dropna(subset="track_genre_top")
    )
    return top_titles(tracks, "track_genre_top").select(
        "track_genre_top", "place", *TITLE_COLUMNS
    )


def top_titles_by_listed_genre(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """The five titles with the most listens plus favourites in each genre that tracks have in their lists."""
    store = Store(spark, data_dir, store_dir)
    best = top_titles(listed_genres(store.read("tracks")), "genre_id")
    return best.join(store.read("genres"), "genre_id").select(
        "genre_id", "place", "genre_title", *TITLE_COLUMNS
    )
