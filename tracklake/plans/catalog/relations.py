"""Joins and predicates over the platform's tables, shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.lists import id_list, concat_distinct
from tracklake.functions.text import trimmed
from tracklake.sources.store import Store

# The name of the playlist that holds a user's liked tracks.
LIKED_PLAYLIST_NAME = "Titres liké"
FAVORITE_COLUMNS = ["favorite_tracks", "favorite_artists", "favorite_genres"]
# Materialized result of ``named_links``, valid as long as its source tables are unchanged.
NAMED_LINKS_TABLE = "named_links"


def is_liked_playlist(name_col: str = "playlist_name") -> Column:
    return F.lower(trimmed(name_col)) == LIKED_PLAYLIST_NAME.lower()


def has_favorites() -> Column:
    """Return whether an account has ever saved favourites, even an empty list."""
    return F.coalesce(*FAVORITE_COLUMNS).isNotNull()


def link_sources(store: Store) -> list[list[str]]:
    """Return the current storage paths of the link, artist and album tables."""
    table_names = ["artist_album_track", "artists", "albums"]
    return [
        store.locations(name) or [store.snapshot_path(name)] for name in table_names
    ]


def named_links(store: Store) -> DataFrame:
    """Return the links enriched with ``artist_name`` and ``album_title``. Unmatched artist or album ids become null."""
    if store.mark(NAMED_LINKS_TABLE) == link_sources(store):
        return store.read(NAMED_LINKS_TABLE)
    artists = store.read("artists").select(
        "artist_id", "artist_name", F.col("artist_id").alias("known_artist")
    )
    albums = store.read("albums").select(
        "album_id", "album_title", F.col("album_id").alias("known_album")
    )
    return (
        store.read("artist_album_track")
        .join(artists, "artist_id", "left")
        .join(albums, "album_id", "left")
        .selectExpr(
            "track_id",
            "known_artist AS artist_id",
            "known_album AS album_id",
            "artist_name",
            "album_title",
        )
    )


def track_credits(store: Store) -> DataFrame:
    """Return one row per linked track, with its distinct albums and artists as sorted, delimited strings."""
    return (
        named_links(store)
        .groupBy("track_id")
        .agg(
            concat_distinct("album_id", ",").alias("album_ids"),
            concat_distinct("album_title").alias("album_titles"),
            concat_distinct("artist_id", ",").alias("artist_ids"),
            concat_distinct("artist_name").alias("artist_names"),
        )
    )


def get_artist_names_by(store: Store, key: str) -> DataFrame:
    """Return the distinct ``artist_names`` per ``track_id`` or ``album_id`` as a sorted, delimited string."""
    artist_links = store.read("artist_album_track").join(
        store.read("artists"), "artist_id"
    )
    return artist_links.groupBy(key).agg(
        concat_distinct("artist_name").alias("artist_names")
    )


def listed_genres(tracks: DataFrame) -> DataFrame:
    """Explode each track's genre list to one row per distinct ``genre_id``, including ids missing from the catalog."""
    return tracks.withColumn(
        "genre_id", F.explode(F.array_distinct(id_list("track_genre")))
    )
