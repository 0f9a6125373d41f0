"""Recommendations, by comparing all pairs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import regex

from tests.plain.changes import artist_names, entries_by_playlist, reaction_state
from tests.plain.reading import (
    index_by_id,
    data_rows,
    ids,
    integer,
    items,
    keywords,
    number,
    requests,
    titles,
)


def _l2_normalize(vector):
    return np.array(vector) / (math.hypot(*vector) or 1)


class VectorSpace:
    """Vectors by id."""

    def __init__(self, vectors):
        self.vectors = vectors
        self._ids = np.array(sorted(vectors))
        self._units = np.array([_l2_normalize(vectors[key]) for key in sorted(vectors)])

    def nearest(self, vector, excluded, count):
        """Place, id and cosine of the nearest vectors."""
        cosines = (self._units * _l2_normalize(vector)).sum(axis=1)
        order = np.argsort(-cosines.round(12), kind="stable")
        best = order[~np.isin(self._ids[order], list(excluded))][:count]
        return [
            (place, int(self._ids[index]), float(cosines[index]))
            for place, index in enumerate(best, 1)
        ]

    def near_each(self, count):
        return [
            (key, *hit)
            for key, vector in self.vectors.items()
            for hit in self.nearest(vector, [key], count)
        ]

    def near_mean(self, seeds, count):
        seeds = [seed for seed in seeds if seed in self.vectors]
        return (
            self.nearest(
                np.mean([self.vectors[seed] for seed in seeds], axis=0), seeds, count
            )
            if seeds
            else []
        )

    def mean_direction(self, seeds):
        units = [
            _l2_normalize(self.vectors[seed])
            for seed in set(seeds)
            if seed in self.vectors
        ]
        return np.mean(units or [[0.0]], axis=0)


def _is_valid_vector(vector, size):
    return (
        vector is not None
        and len(vector) == size
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def track_feature_vectors(tables):
    for row in tables["tracks"]:
        words = (row["track_genre_top"] or "").lower().replace(",", " ").split()
        flags = {int(hashlib.md5(word.encode()).hexdigest()[0], 16) for word in words}
        measures = [
            min((row["track_duration"] or 0) / 600, 1.0),
            min((row["track_bit_rate"] or 0) / 320, 1.0),
        ]
        yield row | {
            "features": measures + [float(flag in flags) for flag in range(16)]
        }


def _build_track_space(tables):
    return VectorSpace(
        {row["track_id"]: row["features"] for row in track_feature_vectors(tables)}
    )


def flagged_tracks(tables, flag):
    flagged = defaultdict(set)
    for state in reaction_state(tables):
        if state["target_type"] == "track" and state[flag]:
            flagged[state["user_id"]].add(state["target_id"])
    return flagged


def similar_tracks(tables):
    for key, place, other, cosine in _build_track_space(tables).near_each(10):
        yield dict(
            track_id=key,
            place=place,
            similar_track_id=other,
            similarity=round(cosine, 4),
        )


def recommend_tracks_for_users(tables, count=10):
    space = _build_track_space(tables)
    disliked = flagged_tracks(tables, "disliked")
    for row in tables["accounts"]:
        for place, track_id, cosine in space.near_mean(
            ids(row["favorite_tracks"]), count
        ):
            if track_id not in disliked[row["user_id"]]:
                yield dict(
                    user_id=row["user_id"],
                    place=place,
                    track_id=track_id,
                    similarity=round(cosine, 4),
                )


def recommend_tracks_for_playlists(tables, count=10):
    space = _build_track_space(tables)
    entries = entries_by_playlist(tables)
    tracks = index_by_id(tables["tracks"], "track_id")
    last = {}
    for row in sorted(
        tables["reaction_log"], key=lambda row: (row["reacted_at"], row["reaction_id"])
    ):
        if row["target_type"] == "track" and row["reaction_action"] in (
            "like",
            "dislike",
            "favorite",
        ):
            if None not in (row["reaction_value"], row["user_id"]):
                last[row["user_id"], row["target_id"]] = (
                    row["reaction_action"],
                    row["reaction_value"],
                )
    for row in tables["playlists"]:
        for place, track_id, cosine in space.near_mean(
            entries[row["playlist_id"]], count
        ):
            if last.get((row["user_id"], track_id)) != ("dislike", True):
                yield row | tracks[track_id] | dict(
                    place=place, similarity=round(cosine, 4)
                )


def _build_artist_space(tables):
    embedded = [
        row
        for row in tables["artists"]
        if _is_valid_vector(row["artist_embedding"], 384)
    ]
    return VectorSpace(
        {row["artist_id"]: _l2_normalize(row["artist_embedding"]) for row in embedded}
    )


def similar_artists(tables):
    return _artist_rows(tables, _build_artist_space(tables).near_each(5))


def _artist_rows(tables, hits):
    artists = index_by_id(tables["artists"], "artist_id")
    for key, place, other, cosine in hits:
        name = artists[other]["artist_name"]
        yield dict(
            artist_id=key,
            place=place,
            similar_artist_id=other,
            similar_artist_name=name,
            similarity=round(cosine, 4),
        )


def profile_text(artist):
    fields = [
        "artist_bio",
        "artist_related_project",
        "artist_location",
        "artist_associated_label",
        "artist_tags",
    ]
    return " ".join(artist[name] for name in fields if artist[name] is not None)


def similar_artists_from_text(tables):
    bags = {
        row["artist_id"]: Counter(re.findall(r"[^\W_]+", profile_text(row).lower()))
        for row in tables["artists"]
    }
    holders = Counter(word for bag in bags.values() for word in bag)

    def weight(word, count):
        return count and (1 + math.log(count)) * math.log(
            (len(bags) + 1) / holders[word]
        )

    space = VectorSpace(
        {
            key: [weight(word, bag[word]) for word in holders]
            for key, bag in bags.items()
        }
    )
    return _artist_rows(tables, space.near_each(5))


def letter_words(text):
    return [word.lower() for word in regex.findall(r"\p{L}+", text or "")]


def tf_idf_rows(learned, texts):
    """The unit rows of ``texts`` over the words of the ``learned`` texts, which come in sorted order."""
    holders = Counter(word for text in learned for word in set(letter_words(text)))
    rarities = {
        word: math.log(1 + len(learned) / holders[word]) for word in sorted(holders)
    }
    bags = [Counter(letter_words(text)) for text in texts]
    rows = [
        _l2_normalize([bag[word] * rarity for word, rarity in rarities.items()])
        for bag in bags
    ]
    return np.array(rows).reshape(len(texts), len(rarities))


def recommend_artists_for_users(tables):
    artists = index_by_id(tables["artists"], "artist_id")
    space = _build_artist_space(tables)
    for row in tables["accounts"]:
        for place, other, cosine in space.near_mean(
            set(ids(row["favorite_artists"])), 5
        ):
            yield artists[other] | dict(
                user_id=row["user_id"], place=place, similarity=round(cosine, 4)
            )


def build_audio_space(tables):
    tracks = index_by_id(tables["tracks"], "track_id")
    vectors = {
        row["track_id"]: row["audio_vector"]
        for row in tables["track_audio"]
        if row["track_id"] in tracks
    }
    return VectorSpace(
        {
            key: vector
            for key, vector in vectors.items()
            if _is_valid_vector(vector, 224) and any(vector)
        }
    )


def nearest_tracks_by_audio(tables):
    tracks = index_by_id(tables["tracks"], "track_id")
    for key, place, other, cosine in build_audio_space(tables).near_each(5):
        title = tracks[other]["track_title"]
        yield dict(
            track_id=key,
            place=place,
            neighbor_id=other,
            neighbor_title=title,
            distance=round(1 - cosine, 4),
        )


def top_k_by_overlap(sets, count):
    for key, own in sets.items():
        partners = sorted(
            (-len(own & theirs), other)
            for other, theirs in sets.items()
            if other != key and own & theirs
        )
        yield from [
            (key, place, other, -shared)
            for place, (shared, other) in enumerate(partners[:count], 1)
        ]


def related_albums(tables):
    albums = index_by_id(tables["albums"], "album_id")
    sets = {key: set(keywords(row["album_information"])) for key, row in albums.items()}
    for key, place, other, shared in top_k_by_overlap(sets, 10):
        title = albums[other]["album_title"]
        yield dict(
            album_id=key,
            place=place,
            related_album_id=other,
            shared_keywords=shared,
            related_title=title,
        )


def nearest_listener_tracks(tables):
    def jaccard(own, theirs):
        return len(own & theirs) / len(own | theirs) if own and theirs else 0

    panel = [
        (
            row,
            integer(row["user_age"]),
            set(titles(row["user_favorite_genre"])),
            set(items(row["user_favorite_languages"])),
        )
        for row in data_rows(tables, "listeners.csv")
        if None not in (integer(row["user_id"]), integer(row["user_age"]))
    ]
    ages = [age for _, age, _, _ in panel]
    age_range = max(ages, default=0) - min(ages, default=0) or 1
    for user in [
        row for row in tables["accounts"] if panel and row["user_age"] is not None
    ]:
        genres, languages = set(titles(user["user_favorite_genre"])), set(
            items(user["user_favorite_language"])
        )
        closeness = [1 - abs(user["user_age"] - age) / age_range for age in ages]
        scores = [
            round(
                0.4 * close
                + 0.3 * jaccard(genres, their_genres)
                + 0.3 * jaccard(languages, their_languages),
                9,
            )
            for close, (_, _, their_genres, their_languages) in zip(closeness, panel)
        ]
        winner = panel[scores.index(max(scores))][0]
        tracks = sorted(set(items(winner["listened_tracks"])))
        yield user | dict(
            listener_id=integer(winner["user_id"]),
            score=max(scores),
            recommended_titles=tracks,
        )


def like(text, pattern, anywhere=True):
    regex = "".join(
        {"%": ".*", "_": "."}.get(character, re.escape(character))
        for character in pattern.lower()
    )
    return text is not None and bool(
        (re.search if anywhere else re.match)(regex, text.lower(), re.DOTALL)
    )


def _passes(track, audio, names, wanted):
    listens = track["track_listens"]
    recorded = track["track_date_recorded"]
    instrumental = number(audio.get("instrumentalness"))
    spoken = number(audio.get("speechiness"))
    bands = dict.fromkeys(("high", "medium", "low"), False)
    if listens is not None:
        bands = {
            "high": listens >= 5000,
            "medium": 1000 <= listens < 5000,
            "low": listens < 1000,
        }
    types = {
        "instrumental": instrumental is not None and instrumental >= 0.5,
        "spoken": spoken is not None and spoken >= 0.5,
        "vocal": None not in (instrumental, spoken) and max(instrumental, spoken) < 0.5,
    }
    return (
        bands.get(wanted.get("popularity"), True)
        and types.get(wanted.get("track_type"), True)
        and (
            not wanted.get("min_year")
            or (recorded is not None and recorded.year >= wanted["min_year"])
        )
        and (not wanted.get("genre") or like(track["track_genre_top"], wanted["genre"]))
        and (
            not wanted.get("lang")
            or like(track["track_language_code"], wanted["lang"], anywhere=False)
        )
        and (
            not wanted.get("artist")
            or any(like(name, wanted["artist"]) for name in names)
        )
    )


def quiz_filter_matches(tables):
    audio = index_by_id(tables["track_audio"], "track_id")
    names = artist_names(tables)
    playable = index_by_id(
        [row for row in tables["tracks"] if row["track_file"]], "track_id"
    )
    for request in requests(tables, "quiz_draw"):
        wanted = request["quiz_filter"] or {}
        passing = {
            key
            for key, track in playable.items()
            if _passes(track, audio.get(key, {}), names[key], wanted)
        }
        yield request | dict(matches=len(passing), passing=passing, playable=playable)


def quiz_tiers(tables):
    """For each request, the tier of every playable track."""
    space = _build_track_space(tables)
    liked = flagged_tracks(tables, "liked")
    accounts = index_by_id(tables["accounts"], "user_id")
    tiers = {}
    for request in quiz_filter_matches(tables):
        seeds = ids(
            accounts.get(request["user_id"], {}).get("favorite_tracks")
        ) or sorted(liked[request["user_id"]])
        recommended = {track_id for _, track_id, _ in space.near_mean(seeds[:5], 200)}
        tiers[request["request_id"]] = {
            key: 3 if key not in request["passing"] else 1 if key in recommended else 2
            for key in request["playable"]
        }
    return tiers


def playlist_candidates(tables):
    tracks = index_by_id(tables["tracks"], "track_id")
    credited = defaultdict(list)
    candidates = defaultdict(set)
    for link in tables["artist_album_track"]:
        if track := tracks.get(link["track_id"]):
            listens = (
                math.inf if track["track_listens"] is None else track["track_listens"]
            )
            credited[link["artist_id"]].append((-listens, link["track_id"]))
    for row in recommend_tracks_for_users(tables, 15):
        candidates[row["user_id"]].add(row["track_id"])
    for row in recommend_artists_for_users(tables):
        for _, track_id in sorted(credited[row["artist_id"]])[:3]:
            candidates[row["user_id"]].add(track_id)
    return candidates
