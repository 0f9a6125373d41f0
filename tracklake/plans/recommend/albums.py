"""Recommend related albums by keyword overlap between their descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.text import keywords
from tracklake.operators.neighbors.sparse import most_overlapping
from tracklake.sources.store import Store

MAX_RELATED_ALBUMS = 10


def related_albums(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each album's top ten related albums by description keyword overlap, breaking ties by lowest id."""
    albums_df = (
        Store(spark, data_dir, store_dir)
        .read("albums")
        .withColumnRenamed("album_id", "item_id")
    )
    related_df = most_overlapping(
        albums_df.select("item_id", keywords("album_information").alias("value")),
        MAX_RELATED_ALBUMS,
    )
    return related_df.join(albums_df, "item_id").select(
        F.col("query_id").alias("album_id"),
        "place",
        F.col("item_id").alias("related_album_id"),
        F.col("score").alias("shared_keywords"),
        F.col("album_title").alias("related_title"),
    )
