"""Apply all data-changing requests in a single job and a single commit."""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.keyed import stack, update_columns, with_counts, anti_join
from tracklake.operators.ordering import serial_numbers
from tracklake.plans.changes import request_replay as replaying
from tracklake.plans.changes.accounts import MODERATION_LEDGER
from tracklake.plans.changes.erasure import REACTION_TABLES, TRACK_TABLES, USER_TABLES
from tracklake.plans.changes.ledger import (
    REQUEST_DECISIONS_TABLE,
    HISTORY_OUTCOMES_TABLE,
    check_not_already_applied,
)
from tracklake.plans.changes.playlists import APPLIED_REQUESTS
from tracklake.plans.changes.reactions import STATE_KEY
from tracklake.session import run_in_parallel
from tracklake.sources.requests import REQUEST_ORDER, distinct_requests
from tracklake.sources.schemas import ALBUM_KEY, TRACK_KEY, USER_KEY
from tracklake.sources.store import Changes, Store

log = logging.getLogger(__name__)

# Tables whose presence shows that a job for an individual request kind has already run.
SINGLE_REQUEST_JOB_TABLES = [
    APPLIED_REQUESTS.table,
    MODERATION_LEDGER.table,
    *[
        f"rejected_{kind}"
        for kind in ("favorite_saves", "profile_patches", "quiz_requests")
    ],
    *[f"erase_{kind}_removed" for kind in ("users", "tracks", "playlists")],
]

_COMMIT_MARKER = "apply_requests"
_RESTART_POINTS_MARKER = "apply_requests_restart_points"
# Tables that a replay reads from its base snapshot and overwrites.
_REPLAYED_TABLES = [*TRACK_TABLES, "accounts", "playlists", "quizzes"]


class _RestartPoint(NamedTuple):
    """A committed or draft snapshot written by ``run``, with the log position of its ``newest`` applied request."""

    tables: int | str
    run: int
    newest: list[int]


def apply_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    watermark_delay: timedelta = timedelta(days=14),
) -> DataFrame:
    """Replay all data-changing requests in log order and return whether each was accepted.

    Each request sees the effects of all earlier ones and follows the rules of the standalone job for its kind, with
    some exceptions. Erasing a user invalidates their later requests and deletes their quizzes. Erasing a track makes
    it unknown to later requests and removes it from playlists, links and quizzes. Removals that match nothing and
    inserts of existing links are rejected. Rejection reasons are written to ``rejected_requests``, playlists get a
    ``track_count`` and albums a ``link_count``.

    Reruns are incremental. A late-arriving request rolls the replay back to the latest snapshot that precedes it,
    which also restores erased reactions. The replay then saves a restart point ``watermark_delay`` before the newest
    request, so that requests within that delay never trigger a full replay; those delayed longer are still applied
    in order. Rollback cannot cross a purge or another job's write to the replayed tables. In that case, late requests
    are applied out of order and a warning is logged.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(
        store, "apply_requests", *SINGLE_REQUEST_JOB_TABLES, HISTORY_OUTCOMES_TABLE
    )
    requests = distinct_requests(
        store.read("request_log"), replaying.KINDS, replaying.ARGUMENTS
    )
    min_position, max_position = _get_request_bounds(
        _filter_pending_requests(requests, store)
    )
    if min_position or not store.has(REQUEST_DECISIONS_TABLE):
        versions = _undoable_runs(store)
        saved_points = (
            [
                _RestartPoint(*point)
                for point in store.mark(_RESTART_POINTS_MARKER) or []
            ]
            if versions
            else []
        )
        restart_points = [
            point
            for point in saved_points
            if point.newest < min_position and _can_restart(store.at(point.tables))
        ]
        max_position = max([max_position, *[point.newest for point in saved_points]])
        initial_version = versions[0] - 1 if versions else store.version
        next_version = store.version + 1
        restart_point = (
            restart_points[-1]
            if restart_points
            else _RestartPoint(initial_version, initial_version, [])
        )
        rollback_pairs = _get_snapshot_pairs_since(restart_point, versions, store)
        base_snapshot = store.at(restart_point.tables) if rollback_pairs else store
        user_tables = _user_tables(store, rollback_pairs)
        if late_count := _count_late_requests(requests, base_snapshot):
            log.warning(
                "%d requests are applied after later ones, whose effects can no longer be undone.",
                late_count,
            )
        if (
            rollback_pairs
            and (
                before_watermark := _get_requests_before_watermark(
                    _filter_pending_requests(requests, base_snapshot),
                    max_position,
                    watermark_delay,
                )
            )
            is not None
        ):
            restart_points.append(
                _RestartPoint(
                    base_snapshot.draft(
                        _changes(before_watermark, base_snapshot, store, user_tables)
                    ),
                    next_version,
                    _get_request_bounds(before_watermark)[1],
                )
            )
            base_snapshot = store.at(restart_points[-1].tables)
            user_tables = _user_tables(base_snapshot, [])
        markers = {
            _COMMIT_MARKER: [*versions, next_version],
            _RESTART_POINTS_MARKER: [
                *restart_points,
                _RestartPoint(next_version, next_version, max_position),
            ],
        }
        store.commit(
            _changes(
                _filter_pending_requests(requests, base_snapshot),
                base_snapshot,
                store,
                user_tables,
            ),
            markers,
        )
    is_accepted = F.col("reason").isNull().alias("accepted")
    return store.read(REQUEST_DECISIONS_TABLE).select(
        "request_id", "request_kind", is_accepted
    )


def _filter_pending_requests(requests: DataFrame, store: Store) -> DataFrame:
    return anti_join(requests, store.find(REQUEST_DECISIONS_TABLE), ["request_id"])


def _microseconds() -> Column:
    return F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', requested_at)"
    )


def _get_request_bounds(requests: DataFrame) -> list[list[int]]:
    """Return the min and max log positions as [epoch microseconds, request id], or two empty lists for empty input."""
    position = F.struct(_microseconds(), "request_id")
    return [
        list(bound or [])
        for bound in requests.agg(F.min(position), F.max(position)).first()
    ]


def _get_requests_before_watermark(
    requests: DataFrame, max_position: list[int], delay: timedelta
) -> DataFrame | None:
    """Return the requests more than ``delay`` before ``max_position``, or None if too few to justify a restart point."""
    is_before_watermark = _microseconds() < max_position[0] - delay // timedelta(
        microseconds=1
    )
    older_count, recent_count = requests.agg(
        F.count_if(is_before_watermark), F.count_if(~is_before_watermark)
    ).first()
    return requests.filter(is_before_watermark) if older_count >= recent_count else None


def _get_snapshot_pairs_since(
    restart_point: _RestartPoint, versions: list[int], store: Store
) -> list[tuple[Store, Store]]:
    """Return the (before, after) snapshots of each full or partial run since ``restart_point``."""
    version_pairs = [
        (restart_point.tables, restart_point.run),
        *[
            (version - 1, version)
            for version in versions
            if version > restart_point.run
        ],
    ]
    return [
        (store.at(before), store.at(after))
        for before, after in version_pairs
        if before != after
    ]


def _can_restart(snapshot: Store) -> bool:
    return all(
        snapshot.is_intact(name)
        for name in [*_REPLAYED_TABLES, REQUEST_DECISIONS_TABLE]
    )


def _count_late_requests(requests: DataFrame, store: Store) -> int:
    """Count the pending requests that are older than the latest applied request."""
    position = F.struct(*REQUEST_ORDER)
    decisions = store.find(REQUEST_DECISIONS_TABLE)
    return (
        0
        if decisions is None
        else _filter_pending_requests(requests, store)
        .filter(position < decisions.agg(F.max(position)).scalar())
        .count()
    )


def _undoable_runs(store: Store) -> list[int]:
    """Return this job's versions since another job last changed the replayed tables, or [] if any was purged."""
    versions = store.mark(_COMMIT_MARKER)
    if not versions:
        return []
    first_snapshot = store.at(versions[0] - 1)
    last_snapshot = store.at(versions[-1])
    is_unchanged = all(
        store.locations(name) == last_snapshot.locations(name)
        and first_snapshot.is_intact(name)
        for name in _REPLAYED_TABLES
    )
    snapshots = [
        store.at(version)
        for run_version in versions
        for version in (run_version - 1, run_version)
    ]
    return (
        versions
        if is_unchanged
        and all(
            snapshot.is_intact(name) for snapshot in snapshots for name in USER_TABLES
        )
        else []
    )


def _user_tables(store: Store, rollback_pairs: list[tuple[Store, Store]]) -> Changes:
    """Return the current non-replayed user tables plus the rows erased by the runs in ``rollback_pairs``."""
    tables = {
        name: store.read(name)
        for name in USER_TABLES
        if name not in _REPLAYED_TABLES and store.has(name)
    }
    for name, current in tables.items():
        keys = (
            ["reaction_id"]
            if "reaction_id" in current.columns
            else STATE_KEY if name in REACTION_TABLES else USER_KEY
        )
        erased = None
        for before, after in rollback_pairs:
            if before.has(name):
                erased = anti_join(
                    stack([erased, before.read(name).dropna(subset=keys)]),
                    after.read(name),
                    keys,
                )
        tables[name] = stack([current, erased])
    return tables


def _changes(
    requests: DataFrame,
    base_snapshot: Store,
    current_snapshot: Store,
    user_tables: Changes,
) -> Changes:
    timeline = replaying.timeline(
        serial_numbers(requests, REQUEST_ORDER, "step"), base_snapshot
    )
    replay_fns = [
        replaying.replay_playlists,
        replaying.replay_links,
        replaying.replay_quizzes,
        replaying.replay_accounts,
    ]
    results = run_in_parallel(
        base_snapshot.spark,
        [partial(replay_fn, timeline, base_snapshot) for replay_fn in replay_fns],
    )
    (playlist_update, cleared_tracks), link_update, quiz_update, account_update = (
        results
    )

    tables = {
        name: base_snapshot.read(name)
        for name in TRACK_TABLES
        if base_snapshot.has(name)
    }
    tables |= (
        user_tables
        | playlist_update.changes
        | link_update.changes
        | quiz_update.changes
    )
    tables["accounts"] = replaying.without_cleared_favorites(
        account_update.changes["accounts"], cleared_tracks, timeline
    )
    reaction_targets = cleared_tracks.selectExpr(
        *USER_KEY, "'track' AS target_type", "track_id AS target_id"
    )
    for table_names, deleted_keys in [
        (TRACK_TABLES, timeline.track_ends.select(*TRACK_KEY)),
        (USER_TABLES, timeline.user_ends.select(*USER_KEY)),
        (REACTION_TABLES, reaction_targets),
    ]:
        tables |= {
            name: anti_join(tables[name], deleted_keys, deleted_keys.columns)
            for name in table_names
            if name in tables
        }
    albums = current_snapshot.read("albums")
    link_counts = with_counts(
        albums.select(*ALBUM_KEY), tables["artist_album_track"], ALBUM_KEY, "link_count"
    )

    columns = [*REQUEST_ORDER, "request_kind", "reason"]
    new_decisions = [
        update.result.select(*columns)
        for update in (playlist_update, link_update, account_update)
    ]
    decisions = stack(
        [
            base_snapshot.find(REQUEST_DECISIONS_TABLE),
            *new_decisions,
            quiz_update.result.select(*columns, "quiz_id"),
        ]
    )
    return tables | {
        "albums": update_columns(albums, link_counts, ALBUM_KEY),
        REQUEST_DECISIONS_TABLE: decisions,
        "rejected_requests": decisions.dropna(subset="reason").drop("quiz_id"),
    }
