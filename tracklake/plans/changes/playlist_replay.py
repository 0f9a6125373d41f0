"""Replay a sequence of playlist requests using set-based operations.

Whether a request is accepted depends on whether its playlist exists at that point, which depends on all earlier
requests. This reduces to a few results that can each be computed for all requests at once:

* A *version* is the set of entries a create or replace request would write. Unless it is replaced first, its playlist
  is deleted at the next delete request, or at the step that removes its last track.
* A *lifetime* is the interval a create request would start. It spans versions until one ends in a deletion.
* The actual lifetimes do not overlap: that of the first create request, then the first one after it ends, and so on.

A playlist's requests are numbered as ``step`` 1, 2, ...; a stored playlist is treated as a create request at step 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.chains import disjoint_spans
from tracklake.operators.keyed import semi_join, flag_existing_keys, salted_join, stack
from tracklake.operators.ordering import (
    RunningAggregate,
    has_skewed_group,
    max_before,
    min_before,
    number_rows,
    with_running_aggregates,
)
from tracklake.session import materialize
from tracklake.sources.requests import REQUEST_ORDER, distinct_requests
from tracklake.sources.schemas import PLAYLIST_KEY
from tracklake.sources.store import Store

CREATE, REPLACE, REMOVE, RENAME, DELETE = KINDS = [
    "playlist_create",
    "playlist_replace",
    "playlist_remove",
    "playlist_rename",
    "playlist_delete",
]
ARGUMENT_COLUMNS = ["playlist_id", "user_id", "list_name", "track_id", "track_ids"]
STEP_KEY = ["playlist_id", "step"]
# Sentinel step for an event that never occurs.
MAX_STEP = 2**63 - 1


@dataclass(frozen=True)
class PlaylistReplay:
    """The replay result for the playlists referenced by the requests."""

    steps: DataFrame
    """Each step with its ``decision``: ``accepted`` or the rejection reason."""
    contents: DataFrame
    """Each version's entries, with the step each is removed by request (``removal``) or for any reason (``leaves``)."""
    playlists: DataFrame
    """The playlists that exist after the replay."""
    entries: DataFrame
    """The entries of those playlists."""
    hot: bool
    """Whether any playlist is a hot key, with too many requests and entries for a single task."""

    @property
    def decisions(self) -> DataFrame:
        return self.steps.filter(F.col("step") > 0).select(
            "request_id", "request_kind", *PLAYLIST_KEY, "decision"
        )


def playlist_requests(log: DataFrame) -> DataFrame:
    return distinct_requests(log, KINDS, ARGUMENT_COLUMNS)


def replay(
    requests: DataFrame,
    max_request_count: int,
    playlists: DataFrame,
    entries: DataFrame,
    track_ends: DataFrame | None = None,
) -> PlaylistReplay:
    """Apply materialized requests from ``checked_requests`` to the playlists and their entries.

    Every request must have a playlist id; ``max_request_count`` is an upper bound on their number. Requests that
    already have a ``step`` may be passed with ``track_ends``, whose ``until`` column is the step at which a track is
    erased. Its entries are dropped at that step, which never deletes a playlist.
    """
    stored_playlists = semi_join(playlists, requests, PLAYLIST_KEY)
    has_hot_key = has_skewed_group(
        stack([requests, entries]), PLAYLIST_KEY, max_request_count + entries.count()
    )
    steps = materialize(_steps(requests, stored_playlists, has_hot_key))
    version_entries = materialize(_contents(steps, entries, track_ends, has_hot_key))
    decisions = materialize(
        _decide_steps(steps, _lives(steps, version_entries, has_hot_key), has_hot_key)
    )

    def get_latest_value(value: Column | str, *kinds: str) -> Column:
        return F.max_by(value, F.when(_is(*kinds), F.col("step")))

    final_playlists = materialize(
        decisions.filter(F.col("decision") == "accepted")
        .groupBy(*PLAYLIST_KEY)
        .agg(
            get_latest_value(
                F.struct("user_id", "playlist_description", "requested_at", "death"),
                CREATE,
            ).alias("birth"),
            get_latest_value("list_name", CREATE, RENAME).alias("playlist_name"),
            get_latest_value("step", CREATE, REPLACE).alias("step"),
        )
        .filter(F.col("birth.death") == MAX_STEP)
    )
    remaining_entries = _join_entries(
        version_entries.filter(F.col("leaves") == MAX_STEP),
        final_playlists.select(*STEP_KEY),
        STEP_KEY,
        has_hot_key,
    )
    header_exprs = [
        "birth.user_id",
        "playlist_name",
        "birth.playlist_description",
        "birth.requested_at AS created_at",
    ]
    final_entries = remaining_entries.select(
        *PLAYLIST_KEY, "track_id", "track_position"
    )
    return PlaylistReplay(
        decisions,
        version_entries,
        final_playlists.selectExpr(*PLAYLIST_KEY, *header_exprs),
        final_entries,
        has_hot_key,
    )


def _join_entries(
    entries: DataFrame, versions: DataFrame, join_keys: list[str], has_hot_key: bool
) -> DataFrame:
    return (
        salted_join(entries, versions, join_keys, "track_id")
        if has_hot_key
        else entries.join(versions, join_keys)
    )


def _is(*kinds: str) -> Column:
    """Return whether a step is one of the given request kinds and passed validation."""
    return F.col("request_kind").isin(*kinds) & F.col("flaw").isNull()


def _next_step_of(*kinds: str) -> RunningAggregate:
    return min_before(F.when(_is(*kinds), F.col("step")))


def checked_requests(requests: DataFrame, store: Store) -> DataFrame:
    """Add the ``entries`` each request would write and ``flaw``, any validation error independent of earlier requests."""
    requested_tracks = requests.select(
        "request_id", F.posexplode("track_ids").alias("index", "track_id")
    )
    entries = (
        requested_tracks.join(store.read("tracks"), "track_id", "left_semi")
        .repartition("request_id")
        .groupBy("request_id", "track_id")
        .agg(F.min("index").cast("bigint").alias("track_position"))
        .groupBy("request_id")
        .agg(F.collect_list(F.struct("track_id", "track_position")).alias("entries"))
    )
    kind = F.col("request_kind")
    all_tracks_valid = F.coalesce(F.array_size("entries"), F.lit(0)).eqNullSafe(
        F.array_size("track_ids")
    )
    validation_error = (
        F.when((kind == CREATE) & ~F.col("has_user"), "unknown_user")
        .when(kind.isin(CREATE, RENAME) & F.col("list_name").isNull(), "no_name")
        .when((kind == REPLACE) & ~all_tracks_valid, "bad_track_list")
    )
    flagged = flag_existing_keys(
        requests.join(entries, "request_id", "left"),
        store.read("accounts"),
        ["user_id"],
        "has_user",
    )
    return flagged.withColumn("flaw", validation_error).drop("has_user", "track_ids")


def _steps(
    validated: DataFrame, stored_playlists: DataFrame, has_hot_key: bool
) -> DataFrame:
    """Return all steps, each with the step numbers of the next valid replace and delete requests."""
    initial_steps = stored_playlists.select(
        *PLAYLIST_KEY,
        "user_id",
        "playlist_description",
        F.col("playlist_name").alias("list_name"),
        F.col("created_at").alias("requested_at"),
        F.lit(CREATE).alias("request_kind"),
        F.lit(0).alias("step"),
    )
    request_steps = (
        validated
        if "step" in validated.columns
        else number_rows(
            validated, PLAYLIST_KEY, REQUEST_ORDER, "step", hot=has_hot_key
        )
    )
    lookahead_aggs = {
        "next_replace": _next_step_of(REPLACE),
        "next_delete": _next_step_of(DELETE),
    }
    return with_running_aggregates(
        stack([request_steps, initial_steps]),
        PLAYLIST_KEY,
        [F.desc("step")],
        lookahead_aggs,
        has_hot_key,
    )


def _contents(
    steps: DataFrame,
    stored_entries: DataFrame,
    track_ends: DataFrame | None,
    has_hot_key: bool,
) -> DataFrame:
    """Return every version's entries, each with the step of the first ``removal`` of its track after that version."""
    history = stack(
        [
            _join_entries(
                stored_entries,
                steps.filter(F.col("step") == 0).select(*STEP_KEY),
                PLAYLIST_KEY,
                has_hot_key,
            ),
            steps.filter(_is(CREATE, REPLACE)).select(*STEP_KEY, F.inline("entries")),
            steps.filter(_is(REMOVE)).select(
                *STEP_KEY, "track_id", F.col("step").alias("removes_at")
            ),
        ]
    )
    with_removals = with_running_aggregates(
        history,
        [*PLAYLIST_KEY, "track_id"],
        [F.desc("step")],
        {"removal": min_before("removes_at")},
        has_hot_key,
    )
    removal_step = F.coalesce("removal", F.lit(MAX_STEP)).alias("removal")
    version_entries = with_removals.filter(F.col("removes_at").isNull()).select(
        *STEP_KEY, "track_id", "track_position", removal_step
    )
    if track_ends is None:
        return version_entries.withColumn("leaves", F.col("removal"))
    return (
        version_entries.join(track_ends, "track_id", "left")
        .withColumn("leaves", F.least("removal", "until"))
        .drop("until")
    )


def _lives(
    steps: DataFrame, version_entries: DataFrame, has_hot_key: bool
) -> DataFrame:
    """Return the accepted create steps, each with the step at which its playlist is deleted (``death``)."""
    emptied_steps = version_entries.groupBy(*STEP_KEY).agg(
        F.max_by("removal", "leaves").alias("emptied")
    )
    end_step = F.least("next_delete", "emptied", F.lit(MAX_STEP))
    versions = (
        steps.filter(_is(CREATE, REPLACE))
        .join(emptied_steps, STEP_KEY, "left")
        .select(
            *STEP_KEY,
            _is(CREATE).alias("creates"),
            F.when(
                end_step <= F.coalesce("next_replace", F.lit(MAX_STEP)), end_step
            ).alias("end"),
        )
    )
    lookahead_aggs = {"later_end": min_before(F.when(~F.col("creates"), F.col("end")))}
    candidate_lifetimes = (
        with_running_aggregates(
            versions, PLAYLIST_KEY, [F.desc("step")], lookahead_aggs, has_hot_key
        )
        .filter("creates")
        .select(
            *PLAYLIST_KEY,
            F.col("step").alias("start"),
            F.coalesce("end", "later_end").alias("end"),
        )
    )
    # A playlist with many requests may have few create requests, so recheck for skew in that case.
    lifetimes = disjoint_spans(
        candidate_lifetimes, PLAYLIST_KEY, hot=None if has_hot_key else False
    )
    return lifetimes.withColumnsRenamed({"start": "step", "end": "death"})


def _decide_steps(
    steps: DataFrame, lifetimes: DataFrame, has_hot_key: bool
) -> DataFrame:
    with_lifetimes = steps.drop("entries").join(lifetimes, STEP_KEY, "left")
    with_exists_until = with_running_aggregates(
        with_lifetimes,
        PLAYLIST_KEY,
        ["step"],
        {"exists_until": max_before("death")},
        has_hot_key,
    )
    exists = F.coalesce(F.col("step") <= F.col("exists_until"), F.lit(False))
    is_create = F.col("request_kind") == CREATE
    state_error = F.when(is_create & exists, "playlist_exists").when(
        ~is_create & ~exists, "unknown_playlist"
    )
    return with_exists_until.withColumn(
        "decision", F.coalesce(state_error, "flaw", F.lit("accepted"))
    )
