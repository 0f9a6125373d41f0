"""The logs, replayed one row at a time."""

from collections import Counter, defaultdict

from tests.plain.reading import index_by_id, ids, requests

COUNTER_COLUMNS = {
    "track": "track_favorite",
    "album": "album_favorites",
    "artist": "artist_favorites",
}


def _reactions(tables, *types):
    users = index_by_id(tables["accounts"], "user_id")
    known = {kind: index_by_id(tables[f"{kind}s"], f"{kind}_id") for kind in types}
    for row in sorted(
        index_by_id(tables["reaction_log"], "reaction_id").values(),
        key=lambda row: (row["reacted_at"], row["reaction_id"]),
    ):
        target = known.get(row["target_type"], {}).get(row["target_id"])
        complete = (
            row["reaction_action"] in ("like", "dislike", "favorite")
            and row["reaction_value"] is not None
        )
        if target and complete and row["user_id"] in users:
            yield row | {
                "target": target,
                "move": (row["reaction_action"], row["reaction_value"]),
            }


def reaction_state(tables):
    states = {}
    for row in _reactions(tables, *COUNTER_COLUMNS):
        state = states.setdefault(
            (row["user_id"], row["target_type"], row["target_id"]),
            {"created_at": row["reacted_at"]},
        )
        state.update(
            row,
            updated_at=row["reacted_at"],
            liked=row["move"] == ("like", True),
            disliked=row["move"] == ("dislike", True),
            favorite=row["move"] in [("like", True), ("favorite", True)],
        )
    return states.values()


def favorite_counters(tables):
    counters = {}
    for row in _reactions(tables, *COUNTER_COLUMNS):
        if row["reaction_action"] == "favorite":
            start = row["target"][COUNTER_COLUMNS[row["target_type"]]] or 0
            fresh = row | dict(start_count=start, final_count=start, actions=0)
            counter = counters.setdefault((row["target_type"], row["target_id"]), fresh)
            counter["actions"] += 1
            counter["final_count"] = (
                counter["final_count"] + 1
                if row["reaction_value"]
                else max(counter["final_count"] - 1, 0)
            )
    return counters.values()


def entries_by_playlist(tables):
    entries = defaultdict(dict)
    for row in sorted(
        tables["playlist_tracks"],
        key=lambda row: (row["track_position"], row["track_id"]),
    ):
        entries[row["playlist_id"]][row["track_id"]] = row["track_position"]
    return entries


def liked_playlists(tables):
    entries = entries_by_playlist(tables)
    users = index_by_id(tables["accounts"], "user_id")
    lists = {}
    for row in sorted(tables["playlists"], key=lambda row: row["playlist_id"]):
        if (
            row["user_id"] in users
            and row["playlist_name"].strip().lower() == "titres liké"
        ):
            lists.setdefault(row["user_id"], dict.fromkeys(entries[row["playlist_id"]]))
    for row in _reactions(tables, "track"):
        liked = lists.setdefault(row["user_id"], {})
        if row["move"] == ("like", True):
            liked.setdefault(row["target_id"], row["reacted_at"])
        elif row["move"] in [("like", False), ("dislike", True)]:
            liked.pop(row["target_id"], None)
    for user_id, liked in lists.items():
        for place, (track_id, added_at) in enumerate(liked.items(), 1):
            yield dict(
                user_id=user_id, track_id=track_id, place=place, added_at=added_at
            )


def favorite_track_lists(tables):
    lists = {
        row["user_id"]: ids(row["favorite_tracks"])
        for row in tables["accounts"]
        if row["favorite_tracks"] is not None
    }
    for row in _reactions(tables, "track"):
        saved = lists.setdefault(row["user_id"], [])
        if row["move"] != ("like", True):
            saved[:] = [track_id for track_id in saved if track_id != row["target_id"]]
        elif row["target_id"] not in saved:
            saved.append(row["target_id"])
    for user_id, saved in lists.items():
        yield dict(
            user_id=user_id,
            track_count=len(saved),
            favorite_tracks=",".join(map(str, saved)),
        )


def upsert_favorites(tables):
    accounts = {row["user_id"]: row | {"saves": 0} for row in tables["accounts"]}
    for row in requests(tables, "favorites_save"):
        if account := accounts.get(row["user_id"]):
            account["saves"] += 1
            for kind in ("track", "artist", "genre"):
                account[f"favorite_{kind}s"] = ",".join(
                    str(key) for key in row[f"{kind}_ids"] or [] if key is not None
                )
    return accounts.values()


def apply_playlist_requests(tables):
    users = index_by_id(tables["accounts"], "user_id")
    tracks = index_by_id(tables["tracks"], "track_id")
    entries = entries_by_playlist(tables)
    playlists = {
        row["playlist_id"]: row | {"entries": entries[row["playlist_id"]]}
        for row in tables["playlists"]
    }
    for row in requests(
        tables,
        *[
            f"playlist_{kind}"
            for kind in ("create", "replace", "remove", "rename", "delete")
        ],
    ):
        key, kind, listed = (
            row["playlist_id"],
            row["request_kind"].removeprefix("playlist_"),
            row["track_ids"],
        )
        wanted = {
            track_id: listed.index(track_id)
            for track_id in listed or []
            if track_id in tracks
        }
        playlist = playlists.get(key)
        if playlist is None:
            if (
                kind == "create"
                and None not in (key, row["list_name"])
                and row["user_id"] in users
            ):
                playlists[key] = row | dict(
                    playlist_name=row["list_name"], entries=wanted
                )
        elif kind == "replace" and listed is not None and len(wanted) == len(listed):
            playlist["entries"] = wanted
        elif kind == "rename" and row["list_name"] is not None:
            playlist["playlist_name"] = row["list_name"]
        elif kind == "delete" or (
            kind == "remove" and list(playlist["entries"]) == [row["track_id"]]
        ):
            del playlists[key]
        elif kind == "remove":
            playlist["entries"].pop(row["track_id"], None)
    for row in playlists.values():
        yield row | dict(
            track_ids=list(row["entries"]),
            track_positions=list(row["entries"].values()),
        )


def quiz_history(tables):
    users = index_by_id(tables["accounts"], "user_id")
    tracks = index_by_id(tables["tracks"], "track_id")
    quizzes = {}
    for row in requests(tables, "quiz_create", "quiz_score", "quiz_delete"):
        quiz, kind = quizzes.get(row["quiz_id"]), row["request_kind"]
        if quiz is None and kind == "quiz_create":
            complete = None not in (
                row["quiz_id"],
                row["list_name"],
                row["difficulty"],
                row["track_ids"],
            )
            if (
                complete
                and row["user_id"] in users
                and len(tracks.keys() & row["track_ids"]) == len(row["track_ids"])
            ):
                quizzes[row["quiz_id"]] = row | dict(score=0, deleted=False)
        elif quiz and kind == "quiz_delete":
            quiz["deleted"] = True
        elif quiz and kind == "quiz_score" and row["score"] is not None:
            quiz["score"] = row["score"]
    places = Counter()
    for quiz in sorted(
        quizzes.values(),
        key=lambda quiz: (quiz["requested_at"], -quiz["quiz_id"]),
        reverse=True,
    ):
        if not quiz["deleted"]:
            places[quiz["user_id"]] += 1
            quiz.update(
                quiz_name=quiz["list_name"],
                created_at=quiz["requested_at"],
                total_tracks=len(quiz["track_ids"]),
            )
            yield quiz | {"place": places[quiz["user_id"]]}


def artist_names(tables):
    artists = index_by_id(tables["artists"], "artist_id")
    names = defaultdict(set)
    for link in tables["artist_album_track"]:
        names[link["track_id"]] |= {
            artists.get(link["artist_id"], {}).get("artist_name")
        } - {None}
    return names


def quiz_track_sheets(tables):
    tracks = index_by_id(tables["tracks"], "track_id")
    names = artist_names(tables)
    for quiz in quiz_history(tables):
        for order, track_id in enumerate(quiz["track_ids"], 1):
            path = tracks[track_id]["track_file"]
            yield tracks[track_id] | {
                "quiz_id": quiz["quiz_id"],
                "track_order": order,
                "url": (
                    f"https://files.example/{path}"
                    if path and path.startswith("music/")
                    else path
                ),
                "artist_names": ", ".join(sorted(names[track_id])) or "Artiste inconnu",
            }


def merge_profile_patches(tables):
    accounts = {
        row["user_id"]: row | {"patches_applied": 0} for row in tables["accounts"]
    }
    for row in requests(tables, "profile_patch"):
        if account := accounts.get(row["user_id"]):
            fields = {
                name: value
                for name, value in (row["patch"] or {}).items()
                if value is not None
            }
            requester = accounts.get(row["requester_id"], {})
            if requester is account:
                fields = {
                    name: value
                    for name, value in fields.items()
                    if name not in ("user_mail", "user_phonenumber")
                }
            elif (
                account["user_status"] in ("admin", "super_admin")
                and requester.get("user_status") != "super_admin"
            ):
                continue
            account.update(
                fields, patches_applied=account["patches_applied"] + bool(fields)
            )
    return accounts.values()


def moderate_accounts(tables):
    statuses = {row["user_id"]: row["user_status"] for row in tables["accounts"]}
    for row in requests(tables, "role_set", "ban", "unban", "user_delete"):
        target, kind = row["user_id"], row["request_kind"]
        if kind == "role_set" and row["user_role"] not in ("admin", "user"):
            decision = "invalid_role"
        elif target not in statuses:
            decision = "unknown_user"
        elif statuses[target] == "super_admin":
            decision = "protected"
        elif (
            statuses[target] == "admin"
            and kind != "unban"
            and statuses.get(row["requester_id"]) != "super_admin"
        ):
            decision = "needs_super_admin"
        else:
            decision = "accepted"
            statuses[target] = {"ban": "banned", "unban": "user"}.get(
                kind, row["user_role"]
            )
            if kind == "user_delete":
                del statuses[target]
        yield row | dict(decision=decision, status_after=statuses.get(target))


def stream_album_track_counts(tables):
    kinds = ("artist", "album", "track")
    known = [index_by_id(tables[f"{kind}s"], f"{kind}_id") for kind in kinds]
    links = {
        tuple(row[f"{kind}_id"] for kind in kinds)
        for row in tables["artist_album_track"]
    }
    before = Counter(album_id for _, album_id, _ in links)
    for row in requests(tables, "link_insert", "link_delete"):
        link = tuple(row[f"{kind}_id"] for kind in kinds)
        if row["request_kind"] == "link_delete":
            links.discard(link)
        elif all(key in table for key, table in zip(link, known)):
            links.add(link)
    after = Counter(album_id for _, album_id, _ in links)
    return [
        dict(album_id=key, start_count=before[key], final_count=after[key])
        for key in known[1]
    ]


def stream_playlist_track_counts(tables):
    return [
        row | {"track_count": len(row["entries"])}
        for row in apply_playlist_requests(tables)
    ]


stream_reaction_state = reaction_state
stream_favorite_counters = favorite_counters
