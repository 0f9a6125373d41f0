"""Sync each user's liked playlist and favourite tracks with their track reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.lists import collect_in_order, id_list, format_id_list
from tracklake.operators.keyed import semi_join, stack, anti_join
from tracklake.operators.ordering import (
    descending,
    has_skewed_group,
    max_before,
    number_rows,
    with_running_aggregates,
    serial_numbers,
)
from tracklake.plans.catalog.relations import LIKED_PLAYLIST_NAME, is_liked_playlist
from tracklake.plans.changes.ledger import Ledger, Update
from tracklake.plans.changes.playlists import (
    ENTRY,
    HEADER,
    as_state,
    from_state,
    next_playlist_id,
    replacing_playlists,
)
from tracklake.plans.changes.reactions import (
    REACTION_ORDER,
    sets,
    valid_track_reactions,
)
from tracklake.session import run_in_parallel, materialize
from tracklake.sources.layouts import update_rows
from tracklake.sources.schemas import PLAYLIST_KEY, USER_KEY
from tracklake.sources.store import Store

USER_TRACK_KEY = ["user_id", "track_id"]

LIKED_LIST_LEDGER = Ledger(
    "liked_list_reactions", "reaction_id", USER_KEY, [*HEADER, *ENTRY[1:]]
)
FAVORITE_LIST_LEDGER = Ledger(
    "favorite_list_reactions", "reaction_id", USER_KEY, ["favorite_tracks"]
)

_COUNTED_BUCKETS = 1 << 14


def _list_events(valid_reactions: DataFrame) -> DataFrame:
    """Convert track reactions to list events: a like ``adds`` the track, and any other reaction removes it."""
    return valid_reactions.filter(F.col("target_type") == "track").select(
        "user_id",
        F.col("target_id").alias("track_id"),
        *REACTION_ORDER,
        sets("like").alias("adds"),
    )


def surviving_entries(
    stored_entries: DataFrame, events: DataFrame, order_by: list[str] = REACTION_ORDER
) -> DataFrame:
    """Apply add and remove events to users' lists and return the remaining entries.

    Stored entries keep their ``track_position`` and are treated as added before all events. New entries carry their
    event's sort key in ``added``. An addition is retained if no removal of its track follows. Retained likes are
    deduplicated to the earliest, or ignored if the stored entry was never removed.
    """
    history = stack([events, stored_entries.withColumn("adds", F.lit(True))])
    # Detect skew on hash buckets: a bucket's size bounds that of its (user, track) keys, and counting them shuffles little.
    buckets = history.select(
        F.pmod(F.xxhash64(*USER_TRACK_KEY), F.lit(_COUNTED_BUCKETS)).alias("bucket")
    )
    if not has_skewed_group(buckets, ["bucket"]):
        latest_first = Window.partitionBy(*USER_TRACK_KEY).orderBy(
            *descending(order_by), "track_position"
        )
        is_retained = F.min("adds").over(
            latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        is_stored_or_first_add = F.col("track_position").isNotNull() | ~F.lead(
            "adds", default=False
        ).over(latest_first)
        retained_entries = history.withColumn(
            "kept", is_retained & is_stored_or_first_add
        ).filter("kept")
        return retained_entries.select(
            *USER_TRACK_KEY, "track_position", F.struct(*order_by).alias("added")
        )
    with_removal_flag = with_running_aggregates(
        history,
        USER_TRACK_KEY,
        descending(order_by),
        {"removed": max_before(~F.col("adds"))},
    )
    return (
        with_removal_flag.filter(F.col("adds") & ~F.col("removed").eqNullSafe(True))
        .groupBy(*USER_TRACK_KEY)
        .agg(
            F.collect_list("track_position").alias("positions"),
            F.min(F.struct(*order_by)).alias("added"),
        )
        .select(
            *USER_TRACK_KEY,
            F.explode_outer("positions").alias("track_position"),
            "added",
        )
    )


def liked_list_update(store: Store, valid_reactions: DataFrame) -> Update:
    relevant_reactions = valid_reactions.filter(
        (F.col("reaction_action") == "like") | sets("dislike")
    )
    playlists = store.read("playlists")
    entries = store.read("playlist_tracks")
    current_lists = materialize(
        semi_join(
            playlists.filter(is_liked_playlist()), store.read("accounts"), USER_KEY
        )
    )
    pending = LIKED_LIST_LEDGER.pending(store, _list_events(relevant_reactions))
    backlog, first_free_id = run_in_parallel(
        store.spark,
        [
            lambda: LIKED_LIST_LEDGER.backlog(
                store, pending, _combine_lists_and_entries(current_lists, entries)
            ),
            lambda: next_playlist_id(store),
        ],
    )
    base_lists, stored_entries = from_state(backlog.start)
    # Do not restore a list emptied by an earlier run if its id has since been reassigned to another playlist.
    base_lists = anti_join(
        base_lists,
        anti_join(
            playlists,
            semi_join(current_lists, base_lists, [*USER_KEY, *PLAYLIST_KEY]),
            PLAYLIST_KEY,
        ),
        PLAYLIST_KEY,
    )
    base_lists = materialize(base_lists)
    target_lists = base_lists.groupBy(*USER_KEY).agg(
        F.min("playlist_id").alias("playlist_id")
    )
    retained_entries = materialize(
        surviving_entries(
            stored_entries.join(target_lists, PLAYLIST_KEY).drop(*PLAYLIST_KEY),
            backlog.rows,
        ),
        True,
    )
    missing_lists = (
        anti_join(retained_entries, target_lists, USER_KEY)
        .groupBy(*USER_KEY)
        .agg(F.min("added.reacted_at").alias("created_at"))
    )
    reused_lists = missing_lists.join(
        anti_join(current_lists, base_lists, PLAYLIST_KEY).select(
            *USER_KEY, *PLAYLIST_KEY
        ),
        USER_KEY,
    )
    ranked_entries, new_lists = run_in_parallel(
        store.spark,
        [
            lambda: materialize(
                number_rows(
                    retained_entries, USER_KEY, ["added", "track_position", "track_id"]
                ),
                as_table=True,
            ),
            lambda: serial_numbers(
                anti_join(missing_lists, current_lists, USER_KEY),
                USER_KEY,
                "playlist_id",
                first_free_id,
            ),
        ],
    )

    affected_lists = semi_join(target_lists, backlog.touched, USER_KEY)
    stale_lists = semi_join(current_lists, backlog.touched, USER_KEY)
    empty_lists = anti_join(
        affected_lists, ranked_entries.filter(F.col("place") == 1), USER_KEY
    )
    created_lists = stack([reused_lists, new_lists]).withColumn(
        "playlist_name", F.lit(LIKED_PLAYLIST_NAME)
    )
    updated_lists = stack(
        [
            anti_join(
                semi_join(base_lists, affected_lists, USER_KEY),
                empty_lists,
                PLAYLIST_KEY,
            ),
            created_lists,
        ]
    )
    entries_with_playlist = ranked_entries.join(
        stack([affected_lists, created_lists]), USER_KEY
    )
    updated_entries = entries_with_playlist.selectExpr(
        "playlist_id", "track_id", "place - 1 AS track_position"
    )
    final_state = materialize(
        _combine_lists_and_entries(
            updated_lists,
            stack(
                [
                    anti_join(stored_entries, affected_lists, PLAYLIST_KEY),
                    updated_entries,
                ]
            ),
        ),
        as_table=True,
    )
    result = ranked_entries.select(
        *USER_TRACK_KEY, "place", F.col("added.reacted_at").alias("added_at")
    )
    return Update(
        result,
        replacing_playlists(store, stale_lists, *from_state(final_state))
        | backlog.record(store, final_state),
    )


def _combine_lists_and_entries(playlists: DataFrame, entries: DataFrame) -> DataFrame:
    """Combine playlists and their entries into one state DataFrame, with the owner's id on every row."""
    return as_state(
        playlists,
        entries.join(playlists.select(*PLAYLIST_KEY, *USER_KEY), PLAYLIST_KEY),
    )


def favorite_list_update(store: Store, valid_reactions: DataFrame) -> Update:
    accounts = store.read("accounts")
    pending = FAVORITE_LIST_LEDGER.pending(store, _list_events(valid_reactions))
    backlog = FAVORITE_LIST_LEDGER.backlog(
        store, pending, accounts.select(*USER_KEY, "favorite_tracks")
    )
    stored_entries = backlog.start.select(
        *USER_KEY,
        F.posexplode(id_list("favorite_tracks")).alias("track_position", "track_id"),
    )
    users_with_list = backlog.start.dropna(subset="favorite_tracks").select(*USER_KEY)
    affected_users = backlog.rows.select(
        *USER_KEY, F.lit(True).alias("touched")
    ).distinct()
    track_ids = collect_in_order(
        "track_id", "added", "track_position", where=F.col("track_id").isNotNull()
    )
    favorite_lists = materialize(
        stack(
            [
                surviving_entries(stored_entries, backlog.rows),
                users_with_list,
                affected_users,
            ]
        )
        .groupBy(*USER_KEY)
        .agg(
            F.count("track_id").alias("track_count"),
            format_id_list(track_ids).alias("favorite_tracks"),
            F.max("touched").alias("touched"),
        )
    )
    updated_lists = favorite_lists.filter("touched").select(
        *USER_KEY, "favorite_tracks"
    )
    changes = {"accounts": update_rows(updated_lists, USER_KEY)} | backlog.record(
        store, updated_lists
    )
    return Update(favorite_lists.drop("touched"), changes)


def liked_playlists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync each user's liked playlist with their reactions, and return all liked playlists.

    A like appends the track unless it is already present; an unlike or a dislike removes it. Playlists are created
    on demand and deleted when they become empty.
    """
    store = Store(spark, data_dir, store_dir)
    return liked_list_update(store, valid_track_reactions(store)).commit(store)


def favorite_track_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync each account's favourite track ids with its reactions, and return all favourite track lists.

    A like appends the track unless it is already present. Every other reaction, even a favorite, removes it.
    """
    store = Store(spark, data_dir, store_dir)
    return favorite_list_update(store, valid_track_reactions(store)).commit(store)
