"""Maintain album and playlist track counts from a stream of requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.keyed import (
    semi_join,
    flag_existing_keys,
    allow_skew_join,
    stack,
    with_counts,
    anti_join,
)
from tracklake.plans.changes.ledger import (
    REQUEST_DECISIONS_TABLE,
    check_not_already_applied,
)
from tracklake.plans.changes.playlist_replay import (
    ARGUMENT_COLUMNS,
    CREATE,
    DELETE,
    REMOVE,
    REPLACE,
    PlaylistReplay,
    checked_requests,
    replay,
)
from tracklake.plans.changes.playlists import APPLIED_REQUESTS
from tracklake.session import materialize, materialize_with_metrics
from tracklake.sources.requests import REQUEST_ORDER, of_kind
from tracklake.sources.schemas import ALBUM_KEY, LINK_KEY, PLAYLIST_KEY
from tracklake.sources.store import Append, Changes, Store
from tracklake.streaming.runner import (
    StreamSource,
    MergeOnReadTable,
    sort_by_hash_bucket,
    lookup_by_keys,
    run_stream,
)

LINK_STATES = MergeOnReadTable("live_link_states", LINK_KEY)
ALBUM_COUNTS = MergeOnReadTable("live_album_track_counts", ALBUM_KEY)
PLAYLIST_REQUESTS = "live_playlist_requests"
VERSIONS = MergeOnReadTable("live_playlist_versions", ["request_id", *PLAYLIST_KEY])
PLAYLIST_COUNTS = MergeOnReadTable("live_playlist_track_counts", PLAYLIST_KEY)


def _link_states(store: Store, log: DataFrame) -> DataFrame:
    """Mark a link ``present`` if its latest valid request is an insert. Only that request is kept as streaming state."""
    requests = of_kind(log, "link_insert", "link_delete").dropna(subset=LINK_KEY)
    is_insert = F.col("request_kind") == "link_insert"
    for entity in ("artist", "album", "track"):
        flagged = flag_existing_keys(
            requests, store.read(f"{entity}s"), [f"{entity}_id"], "known"
        )
        requests = flagged.filter(~is_insert | F.col("known")).drop("known")
    latest_request = F.max(F.struct(*REQUEST_ORDER, is_insert.alias("present")))
    return requests.groupBy(*LINK_KEY).agg(latest_request["present"].alias("present"))


def _album_changes(store: Store, updated: DataFrame) -> Changes:
    """Build upserts for only the added or removed links, each of which changes its album's count by one."""
    links = materialize(updated, as_table=True)
    links = flag_existing_keys(
        links,
        semi_join(store.read("artist_album_track"), links, LINK_KEY).distinct(),
        LINK_KEY,
        "before",
    )
    stored_states = LINK_STATES.rows(store, among=links.select(*LINK_KEY))
    if stored_states is not None:
        links = links.join(
            stored_states.withColumnRenamed("present", "stored"), LINK_KEY, "left"
        )
        links = links.withColumn("before", F.coalesce("stored", "before"))
    changed_links = materialize(
        links.filter("present != before").select(*LINK_KEY, "present"), as_table=True
    )
    deltas = changed_links.groupBy(*ALBUM_KEY).agg(
        F.sum(F.when(F.col("present"), 1).otherwise(-1)).alias("gain")
    )
    counts = ALBUM_COUNTS.rows(store, among=deltas.select(*ALBUM_KEY)).join(
        deltas, ALBUM_KEY
    )
    counts = counts.withColumn(
        "final_count", F.col("final_count") + F.col("gain")
    ).drop("gain")
    return LINK_STATES.upsert(store, changed_links) | ALBUM_COUNTS.upsert(store, counts)


def _new_playlist_requests(log: DataFrame) -> DataFrame:
    """Deduplicate playlist requests by ID. Seen IDs never expire from state, so a late duplicate triggers no replay."""
    requests = of_kind(log, CREATE, REPLACE, REMOVE, DELETE).dropna(subset=PLAYLIST_KEY)
    return requests.select(
        *REQUEST_ORDER, "request_kind", *ARGUMENT_COLUMNS
    ).dropDuplicates(["request_id"])


def replay_from_last_version(store: Store, new_requests: DataFrame) -> PlaylistReplay:
    """Replay each affected playlist from the last create or replace accepted before its earliest new request.

    A late request can invalidate later requests, but never earlier ones. The accepted create or replace (a *version*)
    captures the playlist's full state at that time, so the replay treats it as the create request.
    """
    order_key = F.struct(*REQUEST_ORDER)
    playlists = store.read("playlists")
    validated = checked_requests(new_requests, store)
    if store.has(PLAYLIST_REQUESTS):
        affected_playlists = allow_skew_join(
            new_requests.groupBy(*PLAYLIST_KEY).agg(F.min(order_key).alias("earliest")),
            PLAYLIST_KEY,
        )
        base_versions = VERSIONS.rows(
            store, among=affected_playlists.select(*PLAYLIST_KEY)
        ).join(affected_playlists, PLAYLIST_KEY)
        base_versions = base_versions.filter(
            F.col("accepted") & (order_key < F.col("earliest"))
        )
        restart_points = materialize(
            base_versions.groupBy(*PLAYLIST_KEY).agg(F.max(order_key).alias("restart")),
            as_table=True,
        )
        history = stack(
            [
                new_requests,
                lookup_by_keys(
                    store.read(PLAYLIST_REQUESTS),
                    affected_playlists.select(*PLAYLIST_KEY),
                    "playlist_id",
                ),
            ]
        )
        requests_to_replay = history.join(restart_points, PLAYLIST_KEY, "left").filter(
            F.col("restart").isNull() | (order_key >= F.col("restart"))
        )
        request_kind = F.when(order_key == F.col("restart"), CREATE).otherwise(
            F.col("request_kind")
        )
        validated = checked_requests(requests_to_replay, store).withColumn(
            "request_kind", request_kind
        )
        playlists = anti_join(playlists, restart_points, PLAYLIST_KEY)
    validated, metrics = materialize_with_metrics(validated)
    return replay(validated, metrics["rows"], playlists, store.read("playlist_tracks"))


def _playlist_changes(store: Store, batch_df: DataFrame) -> Changes:
    new_requests = materialize(batch_df, as_table=True)
    replay_result = replay_from_last_version(store, new_requests)
    counts = with_counts(
        replay_result.playlists.select(*PLAYLIST_KEY),
        replay_result.entries,
        PLAYLIST_KEY,
        "track_count",
    )
    deleted_keys = anti_join(
        new_requests.select(*PLAYLIST_KEY).distinct(),
        replay_result.playlists,
        PLAYLIST_KEY,
    )
    is_accepted = (F.col("decision") == "accepted").alias("accepted")
    versions = of_kind(replay_result.steps.filter("step > 0"), CREATE, REPLACE).select(
        *PLAYLIST_KEY, *REQUEST_ORDER, is_accepted
    )
    history_changes = {
        PLAYLIST_REQUESTS: Append(sort_by_hash_bucket(new_requests, "playlist_id"))
    }
    return (
        history_changes
        | VERSIONS.upsert(store, versions)
        | PLAYLIST_COUNTS.upsert(store, counts, deleted=deleted_keys)
    )


def _initialize_table_if_missing(
    store: Store, table: MergeOnReadTable, initial_df: DataFrame
) -> None:
    if not store.has(table.name):
        store.commit(table.upsert(store, initial_df))


def stream_album_track_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source: StreamSource = StreamSource(),
) -> DataFrame:
    """Update each album's stored link count after each batch of link inserts and deletes, and return all counts."""
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(
        store, "stream_album_track_counts", REQUEST_DECISIONS_TABLE
    )
    links = store.read("artist_album_track").distinct()
    counts = with_counts(
        store.read("albums").select(*ALBUM_KEY), links, ALBUM_KEY, "start_count"
    )
    _initialize_table_if_missing(
        store, ALBUM_COUNTS, counts.withColumn("final_count", F.col("start_count"))
    )
    callbacks = [partial(func, store) for func in (_album_changes, _link_states)]
    run_stream(store, "album_track_counts", "request_log", source, *callbacks)
    return ALBUM_COUNTS.rows(store)


def stream_playlist_track_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source: StreamSource = StreamSource(),
) -> DataFrame:
    """Update the stored track counts after each batch of requests, and return the counts of all existing playlists."""
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(
        store,
        "stream_playlist_track_counts",
        APPLIED_REQUESTS.table,
        REQUEST_DECISIONS_TABLE,
    )
    playlists = store.read("playlists").select(*PLAYLIST_KEY)
    _initialize_table_if_missing(
        store,
        PLAYLIST_COUNTS,
        with_counts(
            playlists, store.read("playlist_tracks"), PLAYLIST_KEY, "track_count"
        ),
    )
    build_changes = partial(_playlist_changes, store)
    run_stream(
        store,
        "playlist_track_counts",
        "request_log",
        source,
        build_changes,
        _new_playlist_requests,
    )
    return PLAYLIST_COUNTS.rows(store)
