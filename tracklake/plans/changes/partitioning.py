"""Partition the platform's tables to reduce write amplification for small batches of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.keyed import row_counts
from tracklake.plans.changes.playlists import playlist_changes
from tracklake.sources.layouts import Partitioned
from tracklake.sources.store import Store

# Each table is partitioned by the column its updates are most often keyed on.
PARTITION_KEYS = {
    "accounts": "user_id",
    "albums": "album_id",
    "artist_album_track": "track_id",
    "artists": "artist_id",
    "playlist_tracks": "playlist_id",
    "playlists": "playlist_id",
    "reaction_log": "user_id",
    "track_audio": "track_id",
    "tracks": "track_id",
}


def partition_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Hash-partition the tables modified by user actions and return each table's row count.

    Subsequent erasures, counter updates, playlist requests and moderation rewrite only the affected partitions.
    Existing values are unchanged, but playlists get their ``track_count``. A job that overwrites a whole table, such
    as ``apply_requests`` or ``bucket_catalog``, drops its partitioning.
    """
    store = Store(spark, data_dir, store_dir)
    tables = {name: store.read(name) for name in PARTITION_KEYS}
    tables |= playlist_changes(tables["playlists"], tables["playlist_tracks"])
    store.commit(
        {
            name: Partitioned(tables[name], key, store.size_in_bytes(name))
            for name, key in PARTITION_KEYS.items()
        }
    )
    return row_counts(
        {name: store.read(name) for name in tables}, "table_name", "row_count"
    )
