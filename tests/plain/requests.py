"""Reference implementation that replays the full request log row by row against all tables."""

from collections import Counter

from tests.plain.changes import entries_by_playlist
from tests.plain.reading import index_by_id, ids, requests

REQUEST_KINDS = """playlist_create playlist_replace playlist_remove playlist_rename playlist_delete favorites_save profile_patch
    role_set ban unban user_delete account_close track_delete link_insert link_delete quiz_create quiz_score
    quiz_delete""".split()
LINK_COLUMNS = ("artist_id", "album_id", "track_id")


class RequestProcessor:
    """Dispatch each request to the handler named after its kind, which returns a truthy value if it is accepted."""

    def __init__(self, tables):
        self.users = {row["user_id"]: dict(row) for row in tables["accounts"]}
        self.playlists = {row["playlist_id"]: dict(row) for row in tables["playlists"]}
        self.entries = entries_by_playlist(tables)
        self.artists, self.albums, self.tracks = (
            index_by_id(tables[f"{key[:-3]}s"], key) for key in LINK_COLUMNS
        )
        self.links = {
            tuple(map(row.get, LINK_COLUMNS)) for row in tables["artist_album_track"]
        }
        self.reactions = tables["reaction_log"]
        self.audio = tables["track_audio"]
        self.quizzes, self.used_quiz_ids = {}, set()
        self.decisions = [
            row | {"accepted": bool(getattr(self, row["request_kind"])(**row))}
            for row in requests(tables, *REQUEST_KINDS)
        ]

    def tables(self):
        link_counts = Counter(album_id for _, album_id, _ in self.links)
        return {
            "accounts": self.users.values(),
            "playlists": [
                row | {"track_count": len(self.entries[key])}
                for key, row in self.playlists.items()
            ],
            "playlist_tracks": [
                dict(
                    playlist_id=playlist_id, track_id=track_id, track_position=position
                )
                for playlist_id, entries in self.entries.items()
                for track_id, position in entries.items()
            ],
            "tracks": self.tracks.values(),
            "albums": [
                row | {"link_count": link_counts[album_id]}
                for album_id, row in self.albums.items()
            ],
            "artist_album_track": [
                dict(zip(LINK_COLUMNS, link)) for link in self.links
            ],
            "track_audio": self.audio,
            "reaction_log": self.reactions,
            "quizzes": [
                quiz | {"total_tracks": len(quiz["tracks"])}
                for quiz in self.quizzes.values()
            ],
            "quiz_tracks": [
                dict(quiz_id=quiz_id, track_order=order, track_id=track_id)
                for quiz_id, quiz in self.quizzes.items()
                for track_id, order in quiz["tracks"].items()
            ],
        }

    def _positions(self, track_ids):
        return {
            track_id: track_ids.index(track_id)
            for track_id in track_ids or []
            if track_id in self.tracks
        }

    def _is_super(self, user_id):
        return self.users.get(user_id, {}).get("user_status") == "super_admin"

    def playlist_create(
        self, playlist_id, user_id, list_name, track_ids, requested_at, **_
    ):
        if (
            playlist_id in self.playlists
            or None in (playlist_id, list_name)
            or user_id not in self.users
        ):
            return False
        playlist = dict(
            user_id=user_id,
            playlist_name=list_name,
            playlist_description=None,
            created_at=requested_at,
        )
        self.playlists[playlist_id] = playlist | {"playlist_id": playlist_id}
        self.entries[playlist_id] = self._positions(track_ids)
        return True

    def playlist_replace(self, playlist_id, track_ids, **_):
        if (
            playlist_id not in self.playlists
            or track_ids is None
            or len(self._positions(track_ids)) < len(track_ids)
        ):
            return False
        self.entries[playlist_id] = self._positions(track_ids)
        return True

    def playlist_remove(self, playlist_id, track_id, **_):
        if (
            playlist_id not in self.playlists
            or self.entries[playlist_id].pop(track_id, None) is None
        ):
            return False
        if not self.entries[playlist_id]:
            del self.playlists[playlist_id]
        return True

    def playlist_rename(self, playlist_id, list_name, **_):
        if playlist_id not in self.playlists or list_name is None:
            return False
        self.playlists[playlist_id]["playlist_name"] = list_name
        return True

    def playlist_delete(self, playlist_id, **_):
        if not (playlist := self.playlists.pop(playlist_id, None)):
            return False
        removed_tracks = self.entries.pop(playlist_id, {})
        owner = self.users.get(playlist["user_id"])
        if owner and playlist["playlist_name"].strip().lower() == "titres liké":
            deleted_keys = {
                (owner["user_id"], "track", track_id) for track_id in removed_tracks
            }
            self.reactions = [
                row
                for row in self.reactions
                if (row["user_id"], row["target_type"], row["target_id"])
                not in deleted_keys
            ]
            if removed_tracks.keys() & (favorites := ids(owner["favorite_tracks"])):
                owner["favorite_tracks"] = ",".join(
                    str(key) for key in favorites if key not in removed_tracks
                )
        return True

    def favorites_save(self, user_id, **row):
        if user := self.users.get(user_id):
            for kind in ("track", "artist", "genre"):
                user[f"favorite_{kind}s"] = ",".join(
                    str(key) for key in row[f"{kind}_ids"] or [] if key is not None
                )
        return user

    def profile_patch(self, user_id, requester_id, patch, **_):
        user = self.users.get(user_id)
        is_self = requester_id == user_id
        read_only_fields = ("user_mail", "user_phonenumber") if is_self else ()
        if not user or not (
            is_self
            or user["user_status"] not in ("admin", "super_admin")
            or self._is_super(requester_id)
        ):
            return False
        updates = {
            name: value
            for name, value in (patch or {}).items()
            if value is not None and name not in read_only_fields
        }
        user.update(updates)
        return updates

    def _moderate(self, request_kind, user_id, requester_id, user_role, **_):
        user = self.users.get(user_id)
        if (
            not user
            or self._is_super(user_id)
            or (request_kind == "role_set" and user_role not in ("admin", "user"))
        ):
            return False
        if (
            user["user_status"] == "admin"
            and request_kind != "unban"
            and not self._is_super(requester_id)
        ):
            return False
        user["user_status"] = {"ban": "banned", "unban": "user"}.get(
            request_kind, user_role
        )
        return request_kind != "user_delete" or self.account_close(user_id)

    role_set = ban = unban = user_delete = _moderate

    def account_close(self, user_id, **_):
        if not self.users.pop(user_id, None):
            return False
        self.reactions = [row for row in self.reactions if row["user_id"] != user_id]
        self.quizzes = {
            quiz_id: quiz
            for quiz_id, quiz in self.quizzes.items()
            if quiz["user_id"] != user_id
        }
        for playlist in self.playlists.values():
            if playlist["user_id"] == user_id:
                playlist["user_id"] = None
        return True

    def track_delete(self, track_id, **_):
        if not self.tracks.pop(track_id, None):
            return False
        self.links = {link for link in self.links if link[2] != track_id}
        self.audio = [row for row in self.audio if row["track_id"] != track_id]
        for track_positions in [
            *self.entries.values(),
            *(quiz["tracks"] for quiz in self.quizzes.values()),
        ]:
            track_positions.pop(track_id, None)
        return True

    def link_insert(self, artist_id, album_id, track_id, **_):
        references_exist = (
            artist_id in self.artists
            and album_id in self.albums
            and track_id in self.tracks
        )
        if not references_exist or (artist_id, album_id, track_id) in self.links:
            return False
        self.links.add((artist_id, album_id, track_id))
        return True

    def link_delete(self, artist_id, album_id, track_id, **_):
        link_existed = (artist_id, album_id, track_id) in self.links
        self.links.discard((artist_id, album_id, track_id))
        return link_existed

    def quiz_create(self, quiz_id, track_ids, **row):
        if (
            None in (quiz_id, track_ids, row["list_name"], row["difficulty"])
            or quiz_id in self.used_quiz_ids
        ):
            return False
        tracks = {
            track_id: index + 1
            for track_id, index in self._positions(track_ids).items()
        }
        if row["user_id"] not in self.users or len(tracks) < len(track_ids):
            return False
        self.used_quiz_ids.add(quiz_id)
        quiz = dict(
            quiz_id=quiz_id,
            quiz_name=row["list_name"],
            created_at=row["requested_at"],
            score=0,
            tracks=tracks,
        )
        self.quizzes[quiz_id] = row | quiz
        return True

    def quiz_score(self, quiz_id, score, **_):
        if quiz_id not in self.quizzes or score is None:
            return False
        self.quizzes[quiz_id]["score"] = score
        return True

    def quiz_delete(self, quiz_id, **_):
        return self.quizzes.pop(quiz_id, None)


def apply_requests(tables):
    return RequestProcessor(tables).decisions
