"""Replay playlist requests and reactions together for playlists that are, or may become, liked lists.

A reaction applies to its user's liked list with the lowest id and may delete it, which determines the target of the
next reaction and whether a later create request can reuse the id. These events therefore cannot be reduced to running
aggregates and are applied sequentially. Users and playlists that can affect each other form a connected component
(the ``household`` column), which nearly always has a single user. Spark sorts each component's events, and a task
streams through them with only that component's current playlists in memory.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.operators.keyed import semi_join, allow_skew_join, stack
from tracklake.operators.ordering import serial_numbers
from tracklake.plans.catalog.relations import LIKED_PLAYLIST_NAME, is_liked_playlist
from tracklake.plans.changes.playlist_replay import (
    CREATE,
    DELETE,
    MAX_STEP,
    REMOVE,
    RENAME,
    REPLACE,
)
from tracklake.plans.changes.playlists import ENTRY, HEADER
from tracklake.session import (
    materialize,
    materialize_with_metrics,
    ship_with_tasks,
    repartition_across_cores,
)
from tracklake.sources.schemas import PLAYLIST_KEY, TRACK_KEY, USER_KEY
from tracklake.sources.store import Store

ship_with_tasks(__name__)

LIKE = "like"
UNLIKE = "unlike"
ENTRY_ROW = "entry"

_OUTCOME_SCHEMA = """outcome string, step bigint, reason string, playlist_id bigint, user_id bigint, playlist_name string,
    playlist_description string, created_at timestamp_ntz, track_id bigint, track_position bigint"""
_REPLAY_COLUMNS = """household step request_kind requested_at user_id track_id until playlist_id track_position list_name
    liked playlist_description flaw""".split()
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class LikedListReplay:
    reasons: DataFrame
    """The ``step`` and rejection ``reason`` of each rejected request."""
    cleared: DataFrame
    """Each ``user_id`` and ``track_id`` pair cleared by deleting a liked list, with the ``step`` of the deletion."""
    playlists: DataFrame
    entries: DataFrame


def possible_liked_lists(requests: DataFrame, store: Store) -> DataFrame:
    """Return the ids of playlists that have the liked list name or would get it from any request."""
    liked_name_requests = requests.filter(
        F.col("request_kind").isin(CREATE, RENAME) & is_liked_playlist("list_name")
    )
    return (
        stack(
            [store.read("playlists").filter(is_liked_playlist()), liked_name_requests]
        )
        .select(*PLAYLIST_KEY)
        .dropna()
        .distinct()
    )


def replay_liked_lists(
    requests: DataFrame,
    reactions: DataFrame,
    playlist_ids: DataFrame,
    track_ends: DataFrame,
    store: Store,
    next_id: int,
) -> LikedListReplay:
    """Apply the validated ``requests`` for ``playlist_ids`` and all ``reactions`` in ``step`` order.

    A reaction has a ``user_id``, a ``track_id``, a ``requested_at`` and ``LIKE`` or ``UNLIKE`` as ``request_kind``.
    Playlists that were created by a like and still exist at the end get sequential ids starting at ``next_id``.
    """
    stored_playlists = semi_join(store.read("playlists"), playlist_ids, PLAYLIST_KEY)
    initial_steps = stored_playlists.withColumnsRenamed(
        {"playlist_name": "list_name", "created_at": "requested_at"}
    )
    headers = stack(
        [
            initial_steps.withColumns(
                {"request_kind": F.lit(CREATE), "step": F.lit(0)}
            ),
            requests,
        ]
    )
    stored_entries = semi_join(
        store.read("playlist_tracks"), stored_playlists, PLAYLIST_KEY
    ).withColumn("step", F.lit(0))
    entries = stack(
        [stored_entries, requests.select(*PLAYLIST_KEY, "step", F.inline("entries"))]
    )
    playlist_components, user_components = households(
        headers.filter(F.col("request_kind") == CREATE), playlist_ids
    )
    event_dfs = [
        stack(
            [
                headers.drop("entries"),
                entries.withColumn("request_kind", F.lit(ENTRY_ROW)),
            ]
        ).join(playlist_components, PLAYLIST_KEY),
        reactions.join(user_components, USER_KEY, "left").withColumn(
            "household", F.coalesce("household", _node_label("user_id"))
        ),
    ]
    events = (
        stack(event_dfs)
        .join(track_ends, TRACK_KEY, "left")
        .withColumn("liked", is_liked_playlist("list_name"))
    )
    events = events.select(*_REPLAY_COLUMNS)
    sorted_events = repartition_across_cores(events, "household").sortWithinPartitions(
        "household", "step", F.col("request_kind") == ENTRY_ROW
    )
    schema = to_arrow_schema(StructType.fromDDL(_OUTCOME_SCHEMA))

    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_component = groupby(
            (row for batch in batches for row in _rows(batch)), itemgetter("household")
        )
        outcomes = (
            outcome
            for _, rows in by_component
            for outcome in _ComponentState().replay(rows)
        )
        while chunk := list(islice(outcomes, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    outcomes = materialize(
        sorted_events.mapInArrow(replay_partition, _OUTCOME_SCHEMA), as_table=True
    )
    new_list_owners = outcomes.filter(
        "outcome = 'list' AND playlist_id IS NULL"
    ).select(*USER_KEY)
    with_ids = outcomes.join(
        serial_numbers(new_list_owners, USER_KEY, "new_id", next_id), USER_KEY, "left"
    )
    with_ids = with_ids.withColumn("playlist_id", F.coalesce("playlist_id", "new_id"))
    return LikedListReplay(
        outcomes.filter("outcome = 'refused'").select("step", "reason"),
        outcomes.filter("outcome = 'cleared'").select(*USER_KEY, *TRACK_KEY, "step"),
        with_ids.filter("outcome = 'list'").select(*HEADER),
        with_ids.filter("outcome = 'entry'").select(*ENTRY),
    )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Convert a batch to row dicts, one column at a time. Timestamps are only passed through, so they stay integers."""
    names, columns = batch.schema.names, []
    for column in batch.columns:
        array = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        values = np.full(len(array), None)
        values[array.is_valid().to_numpy(zero_copy_only=False)] = (
            array.drop_null().to_numpy(zero_copy_only=False)
        )
        columns.append(values.tolist())
    return (dict(zip(names, row)) for row in zip(*columns))


def _node_label(key: str) -> Column:
    return F.concat(F.lit(key), F.col(key).cast("string"))


def households(
    create_requests: DataFrame, playlist_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the component (``household``) of each playlist and each potential owner, using min-label propagation."""
    owners = materialize(
        create_requests.select(*PLAYLIST_KEY, *USER_KEY).dropna().distinct(),
        as_table=True,
    )
    playlist_components = playlist_ids.withColumn(
        "household", _node_label("playlist_id")
    )
    min_label = F.min("household")
    while True:
        user_components = allow_skew_join(
            owners.join(playlist_components, PLAYLIST_KEY)
            .groupBy(*USER_KEY)
            .agg(min_label.alias("household")),
            USER_KEY,
        )
        candidate_labels = (
            owners.join(user_components, USER_KEY)
            .groupBy(*PLAYLIST_KEY)
            .agg(min_label.alias("offered"))
        )
        changed_count = F.count_if(F.col("offered") < F.col("household"))
        joined, metrics = materialize_with_metrics(
            playlist_components.join(candidate_labels, PLAYLIST_KEY, "left"),
            as_table=True,
            lowered=changed_count,
        )
        playlist_components = joined.select(
            *PLAYLIST_KEY, F.least("household", "offered").alias("household")
        )
        if not metrics["lowered"]:
            return playlist_components, user_components


@dataclass
class _PlaylistState:
    """A playlist with ``positions`` keyed by track id. The heaps give the next track erased and the highest position."""

    header: dict
    positions: dict[int, int] = field(default_factory=dict)
    _ends: list[tuple[int, int]] = field(default_factory=list)
    _highest: list[tuple[int, int]] = field(default_factory=list)

    def at(self, step: int) -> _PlaylistState:
        """Remove the tracks erased before ``step`` in place and return ``self``."""
        while self._ends and self._ends[0][0] < step:
            self.positions.pop(heapq.heappop(self._ends)[1], None)
        return self

    def next_position(self) -> int:
        while (
            self._highest
            and self.positions.get(self._highest[0][1]) != -self._highest[0][0]
        ):
            heapq.heappop(self._highest)
        return 1 - self._highest[0][0] if self._highest else 0

    def put(self, track_id: int, position: int, end_step: int | None) -> None:
        self.positions[track_id] = position
        heapq.heappush(self._highest, (-position, track_id))
        if end_step is not None:
            heapq.heappush(self._ends, (end_step, track_id))


class _ComponentState:
    """Replay state for one component. A playlist created by a like is keyed by ``MAX_STEP`` to sort last for its user."""

    def __init__(self):
        self._lists: dict[int, _PlaylistState] = {}
        self._liked: dict[int, dict[int, _PlaylistState]] = defaultdict(dict)
        self._filled_at: dict[int, int] = {}

    def replay(self, rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            if row["request_kind"] in (LIKE, UNLIKE):
                self._react(row)
            elif row["request_kind"] == ENTRY_ROW:
                self._fill(row)
            elif reason := self._refusal(row):
                yield {"outcome": "refused", "step": row["step"], "reason": reason}
            else:
                yield from self._grant(row)
        for playlist in [
            *self._lists.values(),
            *[
                liked_lists[MAX_STEP]
                for liked_lists in self._liked.values()
                if MAX_STEP in liked_lists
            ],
        ]:
            yield playlist.header | {"outcome": "list"}
            for track_id, position in playlist.at(MAX_STEP).positions.items():
                yield playlist.header | {
                    "outcome": "entry",
                    "track_id": track_id,
                    "track_position": position,
                }

    def _react(self, row: dict) -> None:
        liked_lists = self._liked[row["user_id"]]
        track_id = row["track_id"]
        if not liked_lists:
            liked_lists[MAX_STEP] = _PlaylistState(
                _build_playlist_header(row) | {"playlist_name": LIKED_PLAYLIST_NAME}
            )
        playlist = liked_lists[min(liked_lists)].at(row["step"])
        if row["request_kind"] == UNLIKE:
            self._remove(playlist, track_id)
        elif track_id not in playlist.positions:
            playlist.put(track_id, playlist.next_position(), row["until"])

    def _fill(self, row: dict) -> None:
        """Add an entry if its create or replace request, which sorts before it, was accepted."""
        if self._filled_at.get(row["playlist_id"]) == row["step"]:
            self._lists[row["playlist_id"]].put(
                row["track_id"], row["track_position"], row["until"]
            )

    def _refusal(self, row: dict) -> str | None:
        playlist = self._lists.get(row["playlist_id"])
        if (playlist is None) != (row["request_kind"] == CREATE):
            return "unknown_playlist" if playlist is None else "playlist_exists"
        if (
            row["request_kind"] == REMOVE
            and row["track_id"] not in playlist.at(row["step"]).positions
        ):
            return "unknown_entry"
        return row["flaw"]

    def _grant(self, row: dict) -> Iterator[dict]:
        playlist_id = row["playlist_id"]
        kind = row["request_kind"]
        playlist = self._lists.setdefault(
            playlist_id, _PlaylistState(_build_playlist_header(row))
        ).at(row["step"])
        liked_lists = self._liked[playlist.header["user_id"]]
        if kind in (CREATE, REPLACE):
            playlist.positions.clear()
            self._filled_at[playlist_id] = row["step"]
        if kind in (CREATE, RENAME):
            playlist.header["playlist_name"] = row["list_name"]
            liked_lists.pop(playlist_id, None)
            if row["liked"]:
                liked_lists[playlist_id] = playlist
        elif kind == REMOVE:
            self._remove(playlist, row["track_id"])
        elif kind == DELETE:
            for track_id in playlist.positions if playlist_id in liked_lists else ():
                yield playlist.header | {
                    "outcome": "cleared",
                    "track_id": track_id,
                    "step": row["step"],
                }
            self._delete(playlist)

    def _remove(self, playlist: _PlaylistState, track_id: int) -> None:
        playlist.positions.pop(track_id, None)
        if not playlist.positions:
            self._delete(playlist)

    def _delete(self, playlist: _PlaylistState) -> None:
        playlist_id = playlist.header["playlist_id"]
        self._lists.pop(playlist_id, None)
        self._liked[playlist.header["user_id"]].pop(
            MAX_STEP if playlist_id is None else playlist_id, None
        )


def _build_playlist_header(row: dict) -> dict:
    header = {
        name: row[name] for name in ("playlist_id", "user_id", "playlist_description")
    }
    return header | {"created_at": row["requested_at"]}
