"""Delete users, tracks and playlists, cascading to dependent rows.

Each job records per-table deleted row counts in ``<job>_removed`` and rewrites only the folders containing those rows.
The store never deletes files, so deleted rows remain in superseded folders until those are purged; see
``Store.superseded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import collect_in_order, id_list, format_id_list
from tracklake.operators.keyed import (
    semi_join,
    flag_existing_keys,
    row_counts,
    update_columns,
    with_counts,
    anti_join,
)
from tracklake.plans.catalog.relations import has_favorites, is_liked_playlist
from tracklake.plans.changes.accounts import MODERATION_LEDGER
from tracklake.plans.changes.ledger import (
    REQUEST_DECISIONS_TABLE,
    check_not_already_applied,
)
from tracklake.plans.changes.quizzes import QUIZ_KEY
from tracklake.plans.changes.track_lists import FAVORITE_LIST_LEDGER, LIKED_LIST_LEDGER
from tracklake.session import prepare_lookup, materialize
from tracklake.sources.layouts import FolderRewrite, delete_rows, update_rows
from tracklake.sources.requests import of_kind
from tracklake.sources.schemas import PLAYLIST_KEY, TRACK_KEY, USER_KEY
from tracklake.sources.store import Changes, Store

# Tables to delete from for each entity type. Tables that do not exist yet are skipped.
REACTION_TABLES = ["reaction_log", "reaction_state", "live_reaction_state"]
USER_TABLES = [
    "accounts",
    *REACTION_TABLES,
    "rejected_reactions",
    "live_rejected_reactions",
    *LIKED_LIST_LEDGER.tables,
    *FAVORITE_LIST_LEDGER.tables,
    *MODERATION_LEDGER.tables[1:],
]
TRACK_TABLES = [
    "tracks",
    "artist_album_track",
    "playlist_tracks",
    "track_audio",
    "tracks_awaiting_features",
    "track_genres",
    "quiz_tracks",
    "licenses",
    "temporal_features",
    "audio_features",
    "audio_vectors",
    "song_scores",
    "song_ranks",
]
PLAYLIST_TABLES = ["playlists", "playlist_tracks"]


def _get_requested_rows(
    store: Store, request_kind: str, table_name: str, keys: list[str]
) -> DataFrame:
    """Return the table's rows that are referenced by any request of the given kind."""
    requested_keys = (
        of_kind(store.read("request_log"), request_kind).select(*keys).distinct()
    )
    return store.read(table_name).join(requested_keys, keys)


def _build_delete_changes(
    store: Store, job_name: str, delete_keys: dict[str, DataFrame]
) -> Changes:
    """Build the changes that delete each table's rows matching ``delete_keys``, plus a report of deleted row counts."""
    tables = {name: store.read(name) for name in delete_keys if store.has(name)}
    deleted_rows = {
        name: table.join(delete_keys[name], delete_keys[name].columns, "left_semi")
        for name, table in tables.items()
    }
    delete_changes = {name: delete_rows(delete_keys[name]) for name in tables}
    return delete_changes | {
        f"{job_name}_removed": row_counts(deleted_rows, "table_name", "rows_removed")
    }


def _recount_tracks(
    entries: DataFrame, deleted_tracks: DataFrame, keys: list[str], count_column: str
) -> FolderRewrite:
    """Recompute ``count_column`` only for lists whose ``entries`` include any of the ``deleted_tracks``."""
    affected_lists = prepare_lookup(
        semi_join(entries, deleted_tracks, TRACK_KEY).select(*keys).distinct()
    )
    flagged_entries = flag_existing_keys(
        semi_join(entries, affected_lists, keys), deleted_tracks, TRACK_KEY, "erased"
    )
    return update_rows(
        prepare_lookup(
            flagged_entries.groupBy(*keys).agg(
                F.count_if(~F.col("erased")).alias(count_column)
            )
        ),
        keys,
    )


def _favorites(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        *USER_KEY,
        F.posexplode(id_list("favorite_tracks")).alias("position", "track_id"),
    )


def without_favorites(accounts: DataFrame, user_tracks: DataFrame) -> DataFrame:
    """Remove the given (user, track) pairs from the accounts' favorite lists. Other lists are preserved verbatim."""
    user_tracks = user_tracks.select(*USER_KEY, *TRACK_KEY).distinct()
    flagged_favorites = flag_existing_keys(
        _favorites(semi_join(accounts, user_tracks, USER_KEY)),
        user_tracks,
        user_tracks.columns,
        "goes",
    )
    remaining_tracks = format_id_list(
        collect_in_order("track_id", "position", where=~F.col("goes"))
    ).alias("favorite_tracks")
    updated_lists = (
        flagged_favorites.groupBy(*USER_KEY)
        .agg(remaining_tracks, F.max("goes").alias("changed"))
        .filter("changed")
    )
    return update_columns(accounts, updated_lists.drop("changed"), USER_KEY)


def erase_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete accounts closed by their owners, along with their reactions, and return a summary per account.

    Their playlists are retained with a null owner.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(store, "erase_users", REQUEST_DECISIONS_TABLE)
    playlists = store.read("playlists")
    reaction_log = store.read("reaction_log")
    closed_accounts = _get_requested_rows(store, "account_close", "accounts", USER_KEY)
    deleted_users = materialize(
        closed_accounts.select(*USER_KEY, has_favorites().alias("had_favorites"))
    )
    user_keys = prepare_lookup(deleted_users.select(*USER_KEY))
    orphaned_playlists = playlists.join(user_keys, USER_KEY).select(
        *PLAYLIST_KEY, F.lit(None).cast("bigint").alias("user_id")
    )
    changes = _build_delete_changes(
        store, "erase_users", dict.fromkeys(USER_TABLES, user_keys)
    )
    store.commit(
        changes
        | {"playlists": update_rows(prepare_lookup(orphaned_playlists), PLAYLIST_KEY)}
    )

    deleted_reactions = (
        reaction_log.join(user_keys, USER_KEY)
        .select(*USER_KEY, "reaction_id")
        .distinct()
    )
    summary = with_counts(deleted_users, playlists, USER_KEY, "playlists_released")
    summary = with_counts(summary, deleted_reactions, USER_KEY, "reactions_removed")
    return summary.select(
        *USER_KEY, "playlists_released", "reactions_removed", "had_favorites"
    )


def erase_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete moderated tracks with their links, playlist entries and analysis data, and return the counts per track.

    Albums, artists and playlists are retained even if they become empty; reactions and favorite lists are unchanged.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(store, "erase_tracks", REQUEST_DECISIONS_TABLE)
    deleted_tracks = materialize(
        _get_requested_rows(store, "track_delete", "tracks", TRACK_KEY).select(
            *TRACK_KEY
        )
    )
    summary = deleted_tracks
    track_keys = prepare_lookup(deleted_tracks)
    for prefix, table_name in {
        "links": "artist_album_track",
        "entries": "playlist_tracks",
        "audio": "track_audio",
    }.items():
        summary = with_counts(
            summary,
            store.read(table_name).join(track_keys, TRACK_KEY, "left_semi"),
            TRACK_KEY,
            f"{prefix}_removed",
        )

    changes = _build_delete_changes(
        store, "erase_tracks", dict.fromkeys(TRACK_TABLES, track_keys)
    )
    if (
        store.locations("playlists")
        and "track_count" in store.read("playlists").columns
    ):
        changes["playlists"] = _recount_tracks(
            store.read("playlist_tracks"), track_keys, PLAYLIST_KEY, "track_count"
        )
    if store.has("quizzes"):
        changes["quizzes"] = _recount_tracks(
            store.read("quiz_tracks"), track_keys, QUIZ_KEY, "total_tracks"
        )
    store.commit(changes)
    return summary


def erase_playlists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested playlists and their entries, and return the counts per playlist.

    Deleting a liked playlist also deletes its owner's reactions to its tracks and removes those tracks from the
    owner's favorites.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(store, "erase_playlists", REQUEST_DECISIONS_TABLE)
    accounts = store.read("accounts")
    entries = store.read("playlist_tracks")
    reaction_log = store.read("reaction_log")
    requested_playlists = _get_requested_rows(
        store, "playlist_delete", "playlists", PLAYLIST_KEY
    )
    deleted_playlists = materialize(
        requested_playlists.select(
            *PLAYLIST_KEY, *USER_KEY, is_liked_playlist().alias("is_liked_list")
        )
    )
    liked_playlists = deleted_playlists.filter("is_liked_list").join(
        accounts, USER_KEY, "left_semi"
    )
    cleared_likes = materialize(
        entries.join(liked_playlists, PLAYLIST_KEY).select(
            *PLAYLIST_KEY, *USER_KEY, *TRACK_KEY
        )
    )

    removed_favorites = materialize(
        semi_join(cleared_likes, _favorites(accounts), [*USER_KEY, *TRACK_KEY])
    )
    reaction_targets = prepare_lookup(
        cleared_likes.selectExpr(
            *PLAYLIST_KEY, *USER_KEY, "'track' AS target_type", "track_id AS target_id"
        )
    )
    delete_keys = dict.fromkeys(
        PLAYLIST_TABLES, prepare_lookup(deleted_playlists.select(*PLAYLIST_KEY))
    )
    delete_keys |= dict.fromkeys(REACTION_TABLES, reaction_targets.drop(*PLAYLIST_KEY))
    accounts_rewrite = FolderRewrite(
        removed_favorites.select(*USER_KEY),
        lambda df: without_favorites(df, removed_favorites),
    )
    store.commit(
        _build_delete_changes(store, "erase_playlists", delete_keys)
        | {"accounts": accounts_rewrite}
    )

    reaction_key = delete_keys["reaction_log"].columns
    reaction_counts = (
        reaction_log.join(reaction_targets, reaction_key, "left_semi")
        .groupBy(*reaction_key)
        .agg(F.count_distinct("reaction_id").alias("reactions"))
        .join(reaction_targets, reaction_key)
        .groupBy(*PLAYLIST_KEY)
        .agg(F.sum("reactions").alias("reactions_removed"))
    )
    summary = with_counts(deleted_playlists, entries, PLAYLIST_KEY, "entries_removed")
    summary = with_counts(summary, removed_favorites, PLAYLIST_KEY, "favorites_removed")
    return (
        summary.join(reaction_counts, PLAYLIST_KEY, "left")
        .fillna(0, "reactions_removed")
        .select(
            *PLAYLIST_KEY,
            "entries_removed",
            "reactions_removed",
            "favorites_removed",
            "is_liked_list",
        )
    )
