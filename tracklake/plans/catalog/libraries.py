"""User library views: playlists, playlist contents and track reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import collect_in_order, empty_if_null
from tracklake.operators.keyed import allow_skew_join, with_counts
from tracklake.operators.ordering import has_skewed_group, number_rows, top_per_group
from tracklake.plans.catalog.relations import (
    get_artist_names_by,
    is_liked_playlist,
    track_credits,
)
from tracklake.plans.changes.reactions import FLAGS, track_states
from tracklake.sources.schemas import TRACK_KEY
from tracklake.sources.store import Store

ENTRY_ORDER = ["track_position", "track_id"]
PREVIEW_TRACK_COUNT = 4


def _owned_playlists(store: Store) -> DataFrame:
    return store.read("playlists").dropna(subset="user_id")


def user_playlist_overview(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List each user's playlists with track counts and a four-track preview: liked playlist first, then newest."""
    store = Store(spark, data_dir, store_dir)
    entries = store.read("playlist_tracks")
    valid_entries = entries.join(store.read("tracks"), "track_id", "left_semi")
    previews = (
        top_per_group(valid_entries, ["playlist_id"], ENTRY_ORDER, PREVIEW_TRACK_COUNT)
        .groupBy("playlist_id")
        .agg(collect_in_order("track_id", "place").alias("preview"))
    )
    playlists = (
        _owned_playlists(store)
        .drop("playlist_description")
        .withColumn("is_liked_list", is_liked_playlist())
    )
    ranked = number_rows(
        playlists,
        ["user_id"],
        [F.desc("is_liked_list"), F.desc("created_at"), "playlist_id"],
    )
    return (
        with_counts(ranked, entries, ["playlist_id"], "track_count")
        .join(previews, "playlist_id", "left")
        .select(
            "playlist_id",
            "user_id",
            "place",
            "track_count",
            "playlist_name",
            "is_liked_list",
            empty_if_null("preview").alias("preview_track_ids"),
        )
    )


def playlist_contents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the existing tracks of every playlist that has an owner, in order, with artist names and album titles."""
    store = Store(spark, data_dir, store_dir)
    entries = store.read("playlist_tracks")
    tracks = store.read("tracks").select("track_id", "track_duration", "track_title")
    valid_entries = entries.join(tracks, "track_id", "left_semi").join(
        _owned_playlists(store), "playlist_id", "left_semi"
    )
    is_skewed = has_skewed_group(entries, ["playlist_id"])
    ranked = number_rows(
        valid_entries, ["playlist_id"], ENTRY_ORDER, total="track_count", hot=is_skewed
    )
    track_details = allow_skew_join(
        tracks.join(track_credits(store), TRACK_KEY, "left"), TRACK_KEY
    )
    return ranked.join(track_details, TRACK_KEY).select(
        "playlist_id",
        "track_id",
        "place",
        "track_count",
        "track_duration",
        "track_title",
        "artist_names",
        "album_titles",
    )


def playlist_reaction_flags(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the playlist owner's like, dislike and favourite flags for every playlist entry."""
    store = Store(spark, data_dir, store_dir)
    join_keys = ["user_id", "track_id"]
    entries = store.read("playlist_tracks").join(_owned_playlists(store), "playlist_id")
    states = track_states(store, among=entries.select(*join_keys).distinct())
    flagged = entries.join(allow_skew_join(states, join_keys), join_keys, "left")
    return flagged.select("playlist_id", "track_id", "user_id", *FLAGS).fillna(
        False, FLAGS
    )


def playlists_by_name(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each user's playlist names, case-insensitively, to a playlist id and its next track position.

    Supports "add this track to my list called ..." requests. Duplicate names resolve to the lowest playlist id.
    """
    store = Store(spark, data_dir, store_dir)
    name_lookup = (
        _owned_playlists(store)
        .groupBy("user_id", F.lower("playlist_name").alias("name"))
        .agg(F.min("playlist_id").alias("playlist_id"), F.count("*").alias("namesakes"))
    )
    end_positions = (
        store.read("playlist_tracks")
        .groupBy("playlist_id")
        .agg((F.max("track_position") + 1).alias("end"))
    )
    next_position = F.coalesce("end", F.lit(0)).alias("next_position")
    return name_lookup.join(end_positions, "playlist_id", "left").select(
        "user_id", "name", "playlist_id", "namesakes", next_position
    )


def disliked_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List each user's currently disliked tracks, most recent first, with artist names."""
    store = Store(spark, data_dir, store_dir)
    disliked = (
        track_states(store)
        .filter("disliked")
        .selectExpr("user_id", "track_id", "updated_at AS disliked_at")
    )
    is_skewed = has_skewed_group(
        store.read("reaction_log").filter(F.col("reaction_action") == "dislike"),
        ["user_id"],
    )
    return (
        number_rows(
            disliked, ["user_id"], [F.desc("disliked_at"), "track_id"], hot=is_skewed
        )
        .join(store.read("tracks"), "track_id")
        .join(
            allow_skew_join(get_artist_names_by(store, "track_id"), TRACK_KEY),
            TRACK_KEY,
            "left",
        )
        .select(
            "user_id", "track_id", "place", "disliked_at", "track_title", "artist_names"
        )
    )
