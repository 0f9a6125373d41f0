"""Repair jobs for stored positions and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.ordering import number_rows
from tracklake.session import materialize
from tracklake.sources.layouts import upsert
from tracklake.sources.store import Store


def backfill_playlist_positions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill entries at the default position 0 in track id order, and return all entries with old and new positions.

    These entries predate playlist ordering. All other entries keep their positions.
    """
    store = Store(spark, data_dir, store_dir)
    entries = store.read("playlist_tracks").withColumnRenamed(
        "track_position", "old_position"
    )
    has_default_position = F.col("old_position") == 0
    numbered = number_rows(
        entries.filter(has_default_position),
        ["playlist_id"],
        ["track_id"],
        "new_position",
    )
    positions = materialize(
        numbered.withColumn("new_position", F.col("new_position") - 1).unionByName(
            entries.filter(~has_default_position).withColumn(
                "new_position", F.col("old_position")
            )
        )
    )
    store.commit(
        {
            "playlist_tracks": positions.selectExpr(
                "playlist_id", "track_id", "new_position AS track_position"
            )
        }
    )
    return positions


def recount_album_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Set each album's track counter to its ``artist_album_track`` row count, and return the stored and new counts."""
    store = Store(spark, data_dir, store_dir)
    albums = store.read("albums")
    link_counts = (
        store.read("artist_album_track")
        .groupBy("album_id")
        .agg(
            F.count("*").alias("link_count"),
            F.count_distinct("track_id").alias("distinct_tracks"),
        )
    )
    counts = materialize(
        albums.select("album_id", F.col("album_tracks").alias("stored_count"))
        .join(link_counts, "album_id", "left")
        .fillna(0, ["link_count", "distinct_tracks"])
        .withColumn(
            "needs_update", ~F.col("stored_count").eqNullSafe(F.col("link_count"))
        )
    )
    corrections = counts.filter("needs_update").selectExpr(
        "album_id", "link_count AS album_tracks"
    )
    store.commit({"albums": upsert(corrections, "album_id")})
    return counts
