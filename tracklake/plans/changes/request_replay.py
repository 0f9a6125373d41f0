"""Replay a log of mixed request kinds with set-based operations instead of row-by-row iteration.

Requests are numbered as ``step`` 1, 2, ... in log order. One kind affects another only by deleting a user or a track,
and those deletions depend only on moderation and account closures. Deletions are therefore resolved first, and later
references to deleted users or tracks are set to null. Accounts, playlists, links and quizzes can then be replayed
independently. Each replay returns its requests with their rejection ``reason``, if any, and its updated tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import as_column
from tracklake.operators.keyed import (
    semi_join,
    flag_existing_keys,
    allow_skew_join,
    stack,
    update_columns,
    with_counts,
    anti_join,
)
from tracklake.operators.ordering import (
    RunningAggregate,
    first_per_group,
    has_skewed_group,
    last_per_group,
    max_before,
    with_running_aggregates,
)
from tracklake.plans.catalog.relations import is_liked_playlist
from tracklake.plans.changes import accounts, playlist_replay, quizzes
from tracklake.plans.changes.erasure import without_favorites
from tracklake.plans.changes.ledger import REQUEST_DECISIONS_TABLE, Update
from tracklake.plans.changes.playlist_replay import (
    CREATE,
    DELETE,
    MAX_STEP,
    REMOVE,
    RENAME,
    REPLACE,
)
from tracklake.plans.changes.playlists import playlist_changes
from tracklake.plans.changes.quizzes import QUIZ_KEY
from tracklake.session import (
    prepare_lookup,
    run_in_parallel,
    materialize,
    materialize_with_metrics,
)
from tracklake.sources.requests import REQUEST_ORDER, of_kind
from tracklake.sources.schemas import LINK_KEY, PLAYLIST_KEY, TRACK_KEY, USER_KEY
from tracklake.sources.store import Store

KINDS = [
    *playlist_replay.KINDS,
    *accounts.MODERATION_KINDS,
    *quizzes.REQUEST_KINDS,
    *"favorites_save profile_patch account_close track_delete link_insert link_delete".split(),
]
ARGUMENTS = [
    *"user_id requester_id playlist_id quiz_id track_id album_id artist_id".split(),
    *"list_name track_ids artist_ids genre_ids user_role difficulty score patch".split(),
]


@dataclass(frozen=True)
class Timeline:
    """The ``requests`` with references to deleted users and tracks nulled, and the step (``until``) of each deletion."""

    requests: DataFrame
    request_count: int
    user_ends: DataFrame
    track_ends: DataFrame
    moderation: DataFrame

    def of_kind(self, kinds: list[str], *argument_columns: str) -> DataFrame:
        return of_kind(self.requests, *kinds).select(
            *REQUEST_ORDER, "request_kind", "step", *argument_columns
        )


def _is(*kinds: str) -> Column:
    return F.col("request_kind").isin(*kinds)


def _latest(value: Column | str, condition: Column) -> RunningAggregate:
    """Build a running aggregate for the (``step``, ``value``) struct of the latest earlier row matching ``condition``."""
    return max_before(
        F.when(condition, F.struct("step", as_column(value).alias("value")))
    )


def _first_steps(requests: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    return semi_join(
        requests.groupBy(*keys).agg(F.min("step").alias("until")), table, keys
    )


def _nullify_deleted_references(
    requests: DataFrame, deletions: DataFrame, *columns: str
) -> DataFrame:
    """Set ``columns`` to null where they reference an entity deleted at an earlier step."""
    for column in columns:
        is_active = F.coalesce(F.col("step") <= F.col("until"), F.lit(True))
        joined = requests.join(deletions.toDF(column, "until"), column, "left")
        requests = joined.withColumn(column, F.when(is_active, F.col(column))).drop(
            "until"
        )
    return requests


def timeline(requests: DataFrame, store: Store) -> Timeline:
    users = store.read("accounts")
    account_closures, track_deletions = run_in_parallel(
        store.spark,
        [
            lambda: prepare_lookup(
                _first_steps(of_kind(requests, "account_close"), users, USER_KEY)
            ),
            lambda: prepare_lookup(
                _first_steps(
                    of_kind(requests, "track_delete"), store.read("tracks"), TRACK_KEY
                )
            ),
        ],
    )
    moderation_requests = _nullify_deleted_references(
        of_kind(requests, *accounts.MODERATION_KINDS),
        account_closures,
        "user_id",
        "requester_id",
    )
    moderation = materialize(
        accounts.decide_moderation(
            accounts.with_requester_role(moderation_requests, users), users, "step"
        )
    )
    accepted_deletions = moderation.filter(
        _is("user_delete") & (F.col("decision") == "accepted")
    )
    user_deletions = prepare_lookup(
        _first_steps(
            stack(
                [
                    accepted_deletions,
                    account_closures.withColumnRenamed("until", "step"),
                ]
            ),
            users,
            USER_KEY,
        )
    )

    # Skip favourites saves: they may reference unknown tracks, which includes erased ones.
    track_refs = requests.filter(~_is("favorites_save")).select(
        "step", F.explode("track_ids").alias("track_id")
    )
    stale_refs = track_refs.join(track_deletions, TRACK_KEY).filter("step > until")
    stale_ids_by_step = stale_refs.groupBy("step").agg(
        F.collect_set("track_id").alias("ended")
    )
    cleaned_track_ids = F.transform(
        "track_ids",
        lambda track_id: F.when(
            ~F.array_contains("ended", track_id).eqNullSafe(True), track_id
        ),
    )
    requests = (
        requests.join(stale_ids_by_step, "step", "left")
        .withColumn("track_ids", cleaned_track_ids)
        .drop("ended")
    )
    requests = _nullify_deleted_references(
        _nullify_deleted_references(
            requests, user_deletions, "user_id", "requester_id"
        ),
        track_deletions,
        "track_id",
    )
    requests, metrics = materialize_with_metrics(requests)
    return Timeline(
        requests, metrics["rows"], user_deletions, track_deletions, moderation
    )


def replay_accounts(timeline: Timeline, store: Store) -> Update:
    """Replay moderation, profile patches and favourites saves, and validate account closures and track deletions."""
    users = store.read("accounts")
    accepted = timeline.moderation.filter(F.col("decision") == "accepted")
    statuses = accepted.select(
        *USER_KEY, "step", F.col("status_after").alias("user_status")
    )
    history = stack(
        [
            timeline.of_kind(["profile_patch"], *USER_KEY, "requester_id", "patch"),
            statuses,
        ]
    )
    aggregates = {"given": _latest("user_status", F.col("request_id").isNull())}
    patches = with_running_aggregates(
        history,
        USER_KEY,
        ["step"],
        aggregates,
        has_skewed_group(history, USER_KEY, timeline.request_count),
    )
    patches = accounts.with_target_status(
        accounts.with_requester_role(patches.dropna(subset="request_id"), users), users
    )
    patches = patches.withColumn(
        "stored_status", F.coalesce("given.value", "stored_status")
    )
    patches = materialize(accounts.judge_patches(patches))

    saves = timeline.of_kind(["favorites_save"], *USER_KEY, *accounts.SAVED_ID_COLUMNS)
    updated_users = accounts.apply_patches(users, patches).select(*users.columns)
    for updates in (
        accounts.latest_saves(saves),
        last_per_group(statuses, USER_KEY, ["step"]).drop("step"),
    ):
        updated_users = update_columns(updated_users, updates, USER_KEY)

    decisions = [
        patches,
        timeline.moderation.withColumn(
            "reason", F.nullif("decision", F.lit("accepted"))
        ),
    ]
    for entity, table, kinds in [
        ("user", users, ["favorites_save", "account_close"]),
        ("track", store.read("tracks"), ["track_delete"]),
    ]:
        flagged = flag_existing_keys(
            timeline.of_kind(kinds, f"{entity}_id"), table, [f"{entity}_id"], "known"
        )
        decisions.append(
            flagged.withColumn("reason", F.when(~F.col("known"), f"unknown_{entity}"))
        )
    return Update(stack(decisions), {"accounts": updated_users})


def replay_playlists(timeline: Timeline, store: Store) -> tuple[Update, DataFrame]:
    """Replay playlist requests. Return the update and the (user, track, step) rows cleared by liked playlist deletions."""
    stored = store.read("playlists")
    entries = store.read("playlist_tracks")
    requests = timeline.of_kind(
        playlist_replay.KINDS, *playlist_replay.ARGUMENT_COLUMNS
    )
    validated = materialize(
        playlist_replay.checked_requests(requests.dropna(subset=PLAYLIST_KEY), store)
    )
    result = playlist_replay.replay(
        validated, timeline.request_count, stored, entries, timeline.track_ends
    )

    is_accepted = F.col("decision") == "accepted"
    aggregates = {
        "version": max_before(
            F.when(is_accepted & _is(CREATE, REPLACE), F.col("step"))
        ),
        "owner": _latest("user_id", is_accepted & _is(CREATE)),
        "name": _latest("list_name", is_accepted & _is(CREATE, RENAME)),
    }
    steps = with_running_aggregates(
        result.steps, PLAYLIST_KEY, ["step"], aggregates, result.hot
    ).filter("step > 0")
    contents = result.contents.withColumnRenamed("step", "version")
    removals = contents.select(
        *PLAYLIST_KEY, "version", F.col("removal").alias("step")
    ).distinct()
    steps = materialize(
        flag_existing_keys(steps, removals, removals.columns, "removes")
    )
    reason = F.when(~is_accepted, F.col("decision")).when(
        _is(REMOVE) & ~F.col("removes"), "unknown_entry"
    )
    missing_id_requests = requests.filter(F.col("playlist_id").isNull()).withColumn(
        "reason", F.lit("no_playlist_id")
    )

    deletions = steps.filter(is_accepted & _is(DELETE)).selectExpr(
        *PLAYLIST_KEY,
        "version",
        "step",
        "owner.value AS user_id",
        "name.value AS playlist_name",
    )
    liked_deletions = semi_join(
        _nullify_deleted_references(
            deletions.filter(is_liked_playlist()), timeline.user_ends, "user_id"
        ),
        store.read("accounts"),
        USER_KEY,
    )
    cleared_tracks = (
        contents.join(liked_deletions, [*PLAYLIST_KEY, "version"])
        .filter("leaves > step")
        .select(*USER_KEY, *TRACK_KEY, "step")
    )

    playlists = stack(
        [anti_join(stored, validated, PLAYLIST_KEY), result.playlists]
    ).withColumn("step", F.lit(MAX_STEP))
    changes = playlist_changes(
        _nullify_deleted_references(playlists, timeline.user_ends, "user_id").select(
            *stored.columns
        ),
        stack(
            [
                anti_join(
                    anti_join(entries, validated, PLAYLIST_KEY),
                    timeline.track_ends,
                    TRACK_KEY,
                ),
                result.entries,
            ]
        ),
    )
    return Update(
        stack([steps.withColumn("reason", reason), missing_id_requests]), changes
    ), prepare_lookup(cleared_tracks)


def without_cleared_favorites(
    users: DataFrame, cleared_tracks: DataFrame, timeline: Timeline
) -> DataFrame:
    """Remove the favourites cleared after each user's last save. A save overwrites the list, superseding earlier clears."""
    last_saves = (
        timeline.of_kind(["favorites_save"], *USER_KEY)
        .groupBy(*USER_KEY)
        .agg(F.max("step").alias("saved"))
    )
    cleared_since_save = cleared_tracks.join(
        allow_skew_join(last_saves, USER_KEY), USER_KEY, "left"
    ).filter(F.col("step") > F.zeroifnull("saved"))
    return without_favorites(users, cleared_since_save)


def replay_links(timeline: Timeline, store: Store) -> Update:
    """Replay link requests. A link exists if its latest valid request is an insert, or if it has none and is stored."""
    stored = store.read("artist_album_track").distinct()
    is_insert = _is("link_insert")
    requests = timeline.of_kind(["link_insert", "link_delete"], *LINK_KEY)
    parents = ("artist", "album", "track")
    for parent in parents:
        requests = flag_existing_keys(
            requests, store.read(f"{parent}s"), [f"{parent}_id"], f"has_{parent}"
        )
    foreign_key_errors = [
        F.when(
            F.col(f"{parent}_id").isNull() | (is_insert & ~F.col(f"has_{parent}")),
            f"unknown_{parent}",
        )
        for parent in parents
    ]
    validated = flag_existing_keys(requests, stored, LINK_KEY, "stored").withColumn(
        "flaw", F.coalesce(*foreign_key_errors)
    )
    is_skewed = has_skewed_group(requests, LINK_KEY, timeline.request_count)
    with_prior_state = with_running_aggregates(
        validated,
        LINK_KEY,
        ["step"],
        {"inserted": _latest(is_insert, F.col("flaw").isNull())},
        is_skewed,
    )
    link_exists = F.coalesce("inserted.value", "stored")
    conflict_reason = F.when(is_insert & link_exists, "link_exists").when(
        ~is_insert & ~link_exists, "unknown_link"
    )
    decisions = materialize(
        with_prior_state.withColumn("reason", F.coalesce("flaw", conflict_reason))
    )
    latest_accepted = last_per_group(
        decisions.filter(F.col("reason").isNull()), LINK_KEY, ["step"]
    )
    links = stack(
        [
            anti_join(stored, latest_accepted, LINK_KEY),
            latest_accepted.filter(is_insert).select(*LINK_KEY),
        ]
    )
    return Update(decisions, {"artist_album_track": links})


def replay_quizzes(timeline: Timeline, store: Store) -> Update:
    """Replay quiz requests.

    A quiz exists from its first valid creation until it or its owner is deleted. Quiz ids cannot be reused.
    """
    validated = materialize(
        quizzes.with_flaws(
            timeline.of_kind(quizzes.REQUEST_KINDS, *quizzes.ARGUMENTS), store
        )
    )
    valid_requests = validated.filter(F.col("flaw").isNull())
    creations = valid_requests.filter(_is("quiz_create")).selectExpr(
        *QUIZ_KEY,
        *USER_KEY,
        "difficulty",
        "0L AS score",
        "list_name AS quiz_name",
        "requested_at AS created_at",
        "track_ids",
        "step AS made",
        "CAST(NULL AS bigint) AS deleted",
    )
    stored_tracks = None
    if store.has(REQUEST_DECISIONS_TABLE):
        stored = store.read("quizzes")
        stored_tracks = store.read("quiz_tracks")
        prior_creations = store.read(REQUEST_DECISIONS_TABLE).filter(
            _is("quiz_create") & F.col("reason").isNull()
        )
        prior_quizzes = stack(
            [
                stored,
                anti_join(prior_creations, stored, QUIZ_KEY).selectExpr(
                    *QUIZ_KEY, "0L AS deleted"
                ),
            ]
        )
        creations = stack(
            [creations, prior_quizzes.drop("total_tracks").withColumn("made", F.lit(0))]
        )

    first_creations = materialize(first_per_group(creations, QUIZ_KEY, ["made"]))
    deletions = (
        valid_requests.filter(_is("quiz_delete"))
        .select(*QUIZ_KEY, "step")
        .join(first_creations, QUIZ_KEY)
        .filter("step > made")
    )
    lifetimes = materialize(
        first_creations.join(
            deletions.groupBy(*QUIZ_KEY).agg(F.min("step").alias("deletion")),
            QUIZ_KEY,
            "left",
        )
        .join(timeline.user_ends, USER_KEY, "left")
        .withColumn("ended", F.least("deleted", "deletion", "until"))
    )
    requests_with_lifetime = validated.join(
        lifetimes.select(*QUIZ_KEY, "made", "ended"), QUIZ_KEY, "left"
    )
    decisions = requests_with_lifetime.withColumn(
        "reason", F.coalesce("flaw", quizzes.timing_rejection_reason(F.col("step")))
    )

    active_quizzes = lifetimes.filter(F.col("ended").isNull())
    tracks = semi_join(
        stack([quizzes.explode_quiz_tracks(active_quizzes), stored_tracks]),
        active_quizzes,
        QUIZ_KEY,
    )
    tracks = anti_join(tracks, timeline.track_ends, TRACK_KEY)
    latest_scores = last_per_group(
        decisions.filter(_is("quiz_score") & F.col("reason").isNull()),
        QUIZ_KEY,
        ["step"],
    )
    updated_quizzes = with_counts(
        update_columns(
            active_quizzes, latest_scores.select(*QUIZ_KEY, "score"), QUIZ_KEY
        ),
        tracks,
        QUIZ_KEY,
        "total_tracks",
    )
    return Update(
        decisions,
        {
            "quizzes": updated_quizzes.select(*quizzes.QUIZ_COLUMNS),
            "quiz_tracks": tracks,
        },
    )
