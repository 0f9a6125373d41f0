"""Both logs as one history, since requests and reactions change the same playlists, favourites and states."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import (
    collect_in_order,
    empty_if_null,
    id_list,
    format_id_list,
)
from tracklake.operators.counters import combine_effects, step_effects
from tracklake.operators.keyed import (
    semi_join,
    allow_skew_join,
    stack,
    update_columns,
    with_counts,
    anti_join,
)
from tracklake.operators.ordering import serial_numbers
from tracklake.plans.catalog.relations import is_liked_playlist
from tracklake.plans.changes import playlist_replay, reactions
from tracklake.plans.changes import request_replay as replaying
from tracklake.plans.changes.erasure import TRACK_TABLES
from tracklake.plans.changes.ledger import (
    REQUEST_DECISIONS_TABLE,
    HISTORY_OUTCOMES_TABLE,
    Update,
    check_not_already_applied,
)
from tracklake.plans.changes.liked_list_replay import (
    LIKE,
    UNLIKE,
    possible_liked_lists,
    replay_liked_lists,
)
from tracklake.plans.changes.playlists import next_playlist_id, playlist_changes
from tracklake.plans.changes.quizzes import QUIZ_KEY
from tracklake.plans.changes.request_batch import SINGLE_REQUEST_JOB_TABLES
from tracklake.plans.changes.request_replay import Timeline
from tracklake.plans.changes.track_lists import (
    FAVORITE_LIST_LEDGER,
    LIKED_LIST_LEDGER,
    USER_TRACK_KEY,
    surviving_entries,
)
from tracklake.session import run_in_parallel, materialize
from tracklake.sources.requests import REQUEST_ORDER, distinct_requests
from tracklake.sources.schemas import ALBUM_KEY, PLAYLIST_KEY, TRACK_KEY, USER_KEY
from tracklake.sources.store import Changes, Store

_JOB_NAME = "replay_platform_history"
_LOG_ID_COLUMNS = {"request_log": "request_id", "reaction_log": "reaction_id"}


def replay_platform_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply both logs in one order of time, requests first on a tie, and return what each remaining account has.

    Requests act as in ``apply_requests`` and reactions as in ``apply_reactions``, but each sees what all earlier rows
    of either log left. So an erased user or track takes no further reaction, and deleting a liked list clears only the
    states that exist by then. A reaction goes to its user's current liked list of lowest id: a like appends after the
    highest position, and an unlike or a dislike deletes the list if it is left empty. Quizzes keep the number of tracks
    they were made with. ``rejected_requests`` and ``rejected_reactions`` have the reasons for what was not applied.

    Everything is committed at once. A rerun does nothing unless a log has grown; it then replays from where the first
    run began, and refuses if another job has changed the tables since.
    """
    store = Store(spark, data_dir, store_dir)
    logs = [
        _compute_log_checksum(store.read(log), key)
        for log, key in _LOG_ID_COLUMNS.items()
    ]
    done = store.mark(_JOB_NAME) or {
        "logs": None,
        "start": store.version,
        "end": store.version,
        "tables": [],
    }
    if logs != done["logs"]:
        start = store.at(done["start"])
        left = store.at(done["end"])
        ledgers = [
            ledger.table
            for ledger in (
                reactions.COUNTER_LEDGER,
                LIKED_LIST_LEDGER,
                FAVORITE_LIST_LEDGER,
            )
        ]
        check_not_already_applied(
            start,
            _JOB_NAME,
            REQUEST_DECISIONS_TABLE,
            *SINGLE_REQUEST_JOB_TABLES,
            *ledgers,
        )
        if changed := [
            name
            for name in done["tables"]
            if store.locations(name) != left.locations(name)
        ]:
            raise ValueError(
                f"{_JOB_NAME} would undo what other jobs have since done to {', '.join(changed)}."
            )
        changes = _changes(store, start)
        store.commit(
            changes,
            marks={
                _JOB_NAME: done
                | {"logs": logs, "end": store.version + 1, "tables": list(changes)}
            },
        )
    return _holdings(store)


def _compute_log_checksum(log: DataFrame, key: str) -> list[int]:
    return list(log.agg(F.count("*"), F.bit_xor(F.xxhash64(key))).first())


def _changes(store: Store, start: Store) -> Changes:
    requests = distinct_requests(
        store.read("request_log"), replaying.KINDS, replaying.ARGUMENTS
    )
    reacted = store.read("reaction_log").distinct()
    # A request travels as one field, so that the far more numerous reactions do not each carry all its columns.
    requested = requests.select(
        F.col("requested_at").alias("reacted_at"),
        "request_id",
        F.struct("*").alias("request"),
    )
    order = ["reacted_at", F.asc_nulls_last("request_id"), "reaction_id"]
    history = serial_numbers(stack([requested, reacted]), order, "step", as_table=True)
    timeline = replaying.timeline(
        history.dropna(subset="request_id").select("request.*", "step"), start
    )
    reacted = history.dropna(subset="reaction_id").select(*reacted.columns, "step")
    judged = materialize(_validate_reactions(reacted, timeline, start), as_table=True)
    valid = judged.filter("outcome = 'accepted'")

    parts = [
        replaying.replay_links,
        replaying.replay_quizzes,
        replaying.replay_accounts,
    ]
    actions = [
        partial(part, timeline, start)
        for part in [partial(_replay_playlists, store, valid), *parts]
    ]
    (playlists, cleared), links, quizzes, accounts = run_in_parallel(
        store.spark, actions
    )
    tables = {
        name: start.read(name)
        for name in [*TRACK_TABLES, "albums", "artists"]
        if start.has(name)
    }
    tables |= playlists.changes | links.changes | quizzes.changes
    tables |= {
        name: anti_join(tables[name], timeline.track_ends, TRACK_KEY)
        for name in TRACK_TABLES
        if name in tables
    }
    tables |= _with_counters(tables, valid, start)

    columns = [*REQUEST_ORDER, "request_kind", "reason"]
    decided = [part.result.select(*columns) for part in (playlists, links, accounts)]
    decided = materialize(
        stack([*decided, quizzes.result.select(*columns, *QUIZ_KEY)]), as_table=True
    )
    made = quizzes.result.filter("request_kind = 'quiz_create' AND reason IS NULL")
    totals = made.select(
        *QUIZ_KEY, F.size("track_ids").cast("bigint").alias("total_tracks")
    )
    users = _with_favorite_lists(accounts.changes["accounts"], valid, cleared, timeline)
    return tables | {
        "accounts": anti_join(users, timeline.user_ends, USER_KEY),
        "albums": with_counts(
            tables["albums"].drop("link_count"),
            tables["artist_album_track"],
            ALBUM_KEY,
            "link_count",
        ),
        "quizzes": update_columns(tables["quizzes"], totals, QUIZ_KEY),
        "reaction_state": anti_join(
            _states(valid, cleared), timeline.user_ends, USER_KEY
        ),
        REQUEST_DECISIONS_TABLE: decided,
        "rejected_requests": decided.dropna(subset="reason").drop(*QUIZ_KEY),
        "rejected_reactions": judged.filter("outcome != 'accepted'").drop("step"),
        HISTORY_OUTCOMES_TABLE: judged.groupBy("outcome").agg(
            F.count("*").alias("reactions")
        ),
    }


def _validate_reactions(log: DataFrame, timeline: Timeline, start: Store) -> DataFrame:
    """Each reaction with its ``outcome``. A user or track is unknown from its end on."""
    track_ends = timeline.track_ends.selectExpr(
        "'track' AS target_type", "track_id AS target_id", "until AS track_end"
    )
    dated = reactions.with_outcome(log, start).join(
        timeline.user_ends, USER_KEY, "left"
    )
    outcome, step = F.col("outcome"), F.col("step")
    revised = (
        F.when(outcome.startswith("bad_"), outcome)
        .when(step > F.col("until"), "unknown_user")
        .when((outcome == "accepted") & (step > F.col("track_end")), "unknown_target")
        .otherwise(outcome)
    )
    return dated.join(track_ends, reactions.TARGET_KEY, "left").select(
        *log.columns, revised.alias("outcome")
    )


def _to_tracks(valid: DataFrame) -> DataFrame:
    return valid.filter("target_type = 'track'").withColumnRenamed(
        "target_id", "track_id"
    )


def _replay_playlists(
    store: Store, valid: DataFrame, timeline: Timeline, start: Store
) -> tuple[Update, DataFrame]:
    """As ``replay_playlists``, which takes the playlists that no reaction can reach."""
    requests = timeline.of_kind(
        playlist_replay.KINDS, *playlist_replay.ARGUMENT_COLUMNS
    )
    ids = materialize(possible_liked_lists(requests, start), as_table=True)
    checked = materialize(
        playlist_replay.checked_requests(semi_join(requests, ids, PLAYLIST_KEY), start),
        as_table=True,
    )
    moves = _to_tracks(valid).filter(
        (F.col("reaction_action") == "like") | reactions.sets("dislike")
    )
    kind = F.when(reactions.sets("like"), LIKE).otherwise(UNLIKE).alias("request_kind")
    moves = moves.select(
        *USER_TRACK_KEY, "step", F.col("reacted_at").alias("requested_at"), kind
    )
    (others, _), liked = run_in_parallel(
        start.spark,
        [
            lambda: replaying.replay_playlists(
                replace(timeline, requests=anti_join(requests, ids, PLAYLIST_KEY)),
                start,
            ),
            lambda: replay_liked_lists(
                checked, moves, ids, timeline.track_ends, start, next_playlist_id(store)
            ),
        ],
    )
    released = semi_join(liked.playlists, timeline.user_ends, USER_KEY).selectExpr(
        *PLAYLIST_KEY, "bigint(NULL) AS user_id"
    )
    playlists, entries = (
        anti_join(table, ids, PLAYLIST_KEY) for table in others.changes.values()
    )
    playlists = stack(
        [playlists, update_columns(liked.playlists, released, PLAYLIST_KEY)]
    )
    changes = playlist_changes(playlists, stack([entries, liked.entries]))
    return (
        Update(
            stack([others.result, checked.join(liked.reasons, "step", "left")]), changes
        ),
        liked.cleared,
    )


def _with_counters(tables: Changes, valid: DataFrame, start: Store) -> Changes:
    steps = step_effects(valid.filter("reaction_action = 'favorite'"), "reaction_value")
    effects = combine_effects(steps, reactions.TARGET_KEY, ["step"])
    counters = materialize(
        reactions.apply_counter_effects(effects, reactions.targets(start)),
        as_table=True,
    )
    changes = {}
    for kind, column in reactions.FAVORITE_COUNTERS.items():
        own = counters.filter(F.col("target_type") == kind).select(
            "target_id", "final_count"
        )
        changes[f"{kind}s"] = update_columns(
            tables[f"{kind}s"], own.toDF(f"{kind}_id", column), [f"{kind}_id"]
        )
    return changes


def _states(valid: DataFrame, cleared: DataFrame) -> DataFrame:
    target = [F.lit("track").alias("target_type"), F.col("track_id").alias("target_id")]
    clearings = allow_skew_join(
        cleared.groupBy(*USER_KEY, *target).agg(F.max("step").alias("cleared")),
        reactions.STATE_KEY,
    )
    lasting = valid.join(clearings, reactions.STATE_KEY, "left").filter(
        "step > zeroifnull(cleared)"
    )
    return reactions.fold_states(lasting)


def _with_favorite_lists(
    users: DataFrame, valid: DataFrame, cleared: DataFrame, timeline: Timeline
) -> DataFrame:
    """``users`` have their last saved lists, so only what came after a user's last save is still to be applied."""
    users = materialize(
        replaying.without_cleared_favorites(users, cleared, timeline), as_table=True
    )
    saved = (
        timeline.of_kind(["favorites_save"], *USER_KEY)
        .groupBy(*USER_KEY)
        .agg(F.max("step").alias("saved"))
    )
    events = stack(
        [
            _to_tracks(valid).select(
                *USER_TRACK_KEY, "step", reactions.sets("like").alias("adds")
            ),
            cleared,
        ]
    )
    events = events.join(allow_skew_join(saved, USER_KEY), USER_KEY, "left").filter(
        "step > zeroifnull(saved)"
    )
    events = materialize(events, as_table=True)
    reactors = events.dropna(subset="adds").select(*USER_KEY).distinct()
    listed = F.posexplode(id_list("favorite_tracks")).alias(
        "track_position", "track_id"
    )
    stored = semi_join(users, reactors, USER_KEY).select(*USER_KEY, listed)
    surviving = surviving_entries(stored, events.fillna(False, "adds"), ["step"])
    track_ids = collect_in_order(
        "track_id", "added", "track_position", where=F.col("track_id").isNotNull()
    )
    lists = (
        stack([surviving, reactors])
        .groupBy(*USER_KEY)
        .agg(format_id_list(track_ids).alias("favorite_tracks"))
    )
    return update_columns(users, lists, USER_KEY)


def _holdings(store: Store) -> DataFrame:
    playlists = store.read("playlists")
    homes = (
        playlists.filter(is_liked_playlist())
        .groupBy(*USER_KEY)
        .agg(F.min("playlist_id").alias("playlist_id"))
    )
    in_order = collect_in_order("track_id", "track_position", "track_id").alias("liked")
    liked = (
        store.read("playlist_tracks")
        .join(homes.dropna(), PLAYLIST_KEY)
        .groupBy(*USER_KEY)
        .agg(in_order)
    )
    counted = with_counts(store.read("accounts"), playlists, USER_KEY, "playlist_count")
    counted = with_counts(
        counted, store.read("reaction_state"), USER_KEY, "state_count"
    ).join(liked, USER_KEY, "left")
    lists = [
        id_list("favorite_tracks").alias("favorite_track_ids"),
        empty_if_null("liked").alias("liked_track_ids"),
    ]
    return counted.select(*USER_KEY, "playlist_count", "state_count", *lists)
