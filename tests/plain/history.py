"""Reference implementation that merges the request and reaction logs and replays them in event-time order."""

from itertools import count

from tests.plain.changes import COUNTER_COLUMNS
from tests.plain.reading import index_by_id, ids, requests
from tests.plain.requests import REQUEST_KINDS, RequestProcessor


def _is_liked_playlist(playlist):
    return playlist["playlist_name"].strip().lower() == "titres liké"


class History(RequestProcessor):
    def __init__(self, tables):
        table_copies = {
            name: [dict(row) for row in tables[name]]
            for name in ("tracks", "albums", "artists")
        }
        super().__init__(
            tables | table_copies | {"request_log": [], "reaction_log": []}
        )
        playlist_refs = (
            tables["playlists"] + tables["playlist_tracks"] + tables["request_log"]
        )
        self.first_free_id = (
            max([0, *[row["playlist_id"] or 0 for row in playlist_refs]]) + 1
        )
        self.states, self.rejected, self._free_ids = {}, [], count(self.first_free_id)
        events = [
            (row["requested_at"], 0, row["request_id"], row)
            for row in requests(tables, *REQUEST_KINDS)
        ]
        events += [
            (row["reacted_at"], 1, key, row)
            for key, row in index_by_id(tables["reaction_log"], "reaction_id").items()
        ]
        for _, is_reaction, _, row in sorted(events):
            if not is_reaction:
                self.decisions.append(
                    row | {"accepted": bool(getattr(self, row["request_kind"])(**row))}
                )
            elif rejection_reason := self._flaw(**row):
                self.rejected.append(row | {"outcome": rejection_reason})
            else:
                self._react(**row)

    def home_of(self, user_id):
        liked_playlist_ids = [
            key
            for key, row in self.playlists.items()
            if row["user_id"] == user_id and _is_liked_playlist(row)
        ]
        return min(liked_playlist_ids, default=None)

    def playlist_delete(self, playlist_id, **row):
        if (playlist := self.playlists.get(playlist_id)) and _is_liked_playlist(
            playlist
        ):
            for track_id in self.entries[playlist_id]:
                self.states.pop((playlist["user_id"], "track", track_id), None)
        return super().playlist_delete(playlist_id, **row)

    def account_close(self, user_id, **_):
        self.states = {
            key: state for key, state in self.states.items() if key[0] != user_id
        }
        return super().account_close(user_id)

    def _flaw(
        self, user_id, target_type, target_id, reaction_action, reaction_value, **_
    ):
        if target_type not in COUNTER_COLUMNS:
            return "bad_type"
        if None in (user_id, reaction_value) or reaction_action not in (
            "like",
            "dislike",
            "favorite",
        ):
            return "bad_payload"
        if user_id not in self.users:
            return "unknown_user"
        return (
            None if target_id in getattr(self, f"{target_type}s") else "unknown_target"
        )

    def _react(
        self,
        user_id,
        target_type,
        target_id,
        reaction_action,
        reaction_value,
        reacted_at,
        reaction_id,
    ):
        key = dict(user_id=user_id, target_type=target_type, target_id=target_id)
        user = self.users[user_id]
        reaction = (reaction_action, reaction_value)
        state = self.states.setdefault(
            tuple(key.values()), key | {"created_at": reacted_at}
        )
        state.update(
            updated_at=reacted_at,
            last_reaction_id=reaction_id,
            liked=reaction == ("like", True),
        )
        state.update(
            disliked=reaction == ("dislike", True),
            favorite=reaction in [("like", True), ("favorite", True)],
        )
        if reaction_action == "favorite":
            target = getattr(self, f"{target_type}s")[target_id]
            counter_column = COUNTER_COLUMNS[target_type]
            target[counter_column] = (
                (target[counter_column] or 0) + 1
                if reaction_value
                else max((target[counter_column] or 0) - 1, 0)
            )
        if target_type == "track":
            favorite_ids = [
                track_id
                for track_id in ids(user["favorite_tracks"])
                if state["liked"] or track_id != target_id
            ]
            favorite_ids += [target_id] * (
                state["liked"] and target_id not in favorite_ids
            )
            user["favorite_tracks"] = ",".join(map(str, favorite_ids))
            self._change_liked_list(user_id, target_id, reaction, reacted_at)

    def _change_liked_list(self, user_id, track_id, reaction, reacted_at):
        playlist_id = self.home_of(user_id)
        if reaction == ("like", True):
            if playlist_id is None:
                playlist_id = next(self._free_ids)
                self.playlist_create(
                    playlist_id, user_id, "Titres liké", [], reacted_at
                )
            self.entries[playlist_id].setdefault(
                track_id, max(self.entries[playlist_id].values(), default=-1) + 1
            )
        elif (
            reaction in [("like", False), ("dislike", True)] and playlist_id is not None
        ):
            self.entries[playlist_id].pop(track_id, None)
            if not self.entries[playlist_id]:
                del self.playlists[playlist_id]


def replay_platform_history(tables):
    history = History(tables)
    for user_id, user in history.users.items():
        liked_positions = history.entries.get(history.home_of(user_id), {})
        yield dict(
            user_id=user_id,
            playlist_count=sum(
                row["user_id"] == user_id for row in history.playlists.values()
            ),
            state_count=sum(key[0] == user_id for key in history.states),
            favorite_track_ids=ids(user["favorite_tracks"]),
            liked_track_ids=sorted(
                liked_positions,
                key=lambda track_id: (liked_positions[track_id], track_id),
            ),
        )
