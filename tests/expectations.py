"""Validation of job results against reference SQL, a pure Python reference implementation, or property checks."""

import re
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest

import tracklake
from tests.plain import changes, recommend, requests, statistics
from tests.plain.reading import index_by_id, data_rows, ids, integer
from tests.snapshots import read_snapshot

SQL_QUERIES = {
    path.stem: path.read_text(encoding="utf-8")
    for package in ("plans", "streaming")
    for path in Path(tracklake.__file__).with_name(package).rglob("*.sql")
}
PROPERTY_CHECKS = {}

_tables = cache(read_snapshot)


def law(check):
    """Register a property check for a job that has more than one valid result."""
    PROPERTY_CHECKS[check.__name__] = check
    return check


def _group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def _column_values(rows, column):
    return [row[column] for row in rows]


@law
def approx_quartiles_by_genre(rows, tables):
    values = defaultdict(list)
    for track in tables["tracks"]:
        for measure in ("duration", "listens"):
            if None not in (track["track_genre_top"], track[f"track_{measure}"]):
                values[track["track_genre_top"], measure].append(
                    track[f"track_{measure}"]
                )
    assert len(rows) == len(values)
    for row in rows:
        group = np.array(values[row["track_genre_top"], row["measure"]])
        assert row["value_count"] == len(group)
        assert group.min() <= row["q1"] <= row["median"] <= row["q3"] <= group.max()
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (group < row[name]).sum() <= (quantile + 0.001) * len(group) + 1
            assert (group <= row[name]).sum() >= (quantile - 0.001) * len(group) - 1


def _squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def _kmeans_cost(points, k, rng):
    centroids = [rng.choice(points)]
    while len(centroids) < k:
        weights = _squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    for _ in range(100):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        centroids = [
            points[labels == index].mean(axis=0) for index in np.unique(labels)
        ]
    return _squared_distances(points, centroids).min(axis=1).sum()


def assert_good_clusters(points, labels, k):
    """Assert that the clusters are non-empty and converged, with inertia close to the best of ten k-means++ runs."""
    k = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(k))
    distances = _squared_distances(
        points, [points[labels == index].mean(axis=0) for index in range(k)]
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= 1.15
        * min(
            _kmeans_cost(points, k, np.random.default_rng(seed)) for seed in range(10)
        )
        + 1e-9
    )


@law
def audio_clusters(rows, tables):
    features = ["instrumentalness", "energy", "tempo"]
    assert len(rows) == len(
        statistics.complete_rows(tables["track_audio"], statistics.AUDIO_FEATURES)
    )
    if rows:
        assert_good_clusters(
            np.array([_column_values(rows, name) for name in features]).T,
            np.array(_column_values(rows, "cluster_no")),
            10,
        )
    clusters = _group_rows(rows, "cluster_no", "cluster_no").values()
    tempos = [members[0]["mean_tempo"] for members in clusters]
    assert tempos == sorted(tempos)
    for members in clusters:
        assert set(_column_values(members, "cluster_size")) == {len(members)}
        for name in features:
            assert members[0][f"mean_{name}"] == pytest.approx(
                np.mean(_column_values(members, name))
            )


def assert_approximate_neighbors(rows, space, id_column="track_id"):
    """Assert that each vector has up to five ranked neighbors (excluding itself), correct distances and 90% recall."""
    neighbors = _group_rows(rows, id_column, "place")
    num_correct = 0
    for key in neighbors:
        candidates = space.nearest(space.vectors[key], [key], len(space.vectors))
        distances = {candidate_id: 1 - cosine for _, candidate_id, cosine in candidates}
        top_distances = sorted(distances.values())[:5]
        assert _column_values(neighbors[key], "place") == list(
            range(1, len(top_distances) + 1)
        )
        assert _column_values(neighbors[key], "distance") == sorted(
            _column_values(neighbors[key], "distance")
        )
        assert len(set(_column_values(neighbors[key], "neighbor_id"))) == len(
            top_distances
        )
        for row in neighbors[key]:
            assert row["distance"] == pytest.approx(
                distances[row["neighbor_id"]], abs=5.1e-5
            )
            num_correct += distances[row["neighbor_id"]] <= top_distances[-1] + 1e-12
    assert num_correct >= 0.9 * len(rows)


def _assert_all_keys_have_neighbors(rows, space, id_column="track_id"):
    assert set(_column_values(rows, id_column)) == (
        set(space.vectors) if len(space.vectors) > 1 else set()
    )


@law
def nearest_tracks_by_audio_approx(rows, tables):
    _assert_all_keys_have_neighbors(rows, recommend.build_audio_space(tables))
    assert_approximate_neighbors(rows, recommend.build_audio_space(tables))


def assert_leading_coordinates(coordinates, matrix):
    """Assert that column norms approximate the top singular values and capture at least 95% of their energy."""
    num_components = coordinates.shape[1]
    singular_values = np.pad(
        np.linalg.svd(matrix, compute_uv=False), (0, num_components)
    )[:num_components]
    assert (
        np.abs(np.linalg.norm(coordinates, axis=0) - singular_values)
        <= 0.1 * singular_values + 1e-4
    ).all()
    assert (
        0.95 * (singular_values**2).sum()
        <= (coordinates**2).sum()
        <= (singular_values**2).sum() + 1e-9
    )


def _artist_rows(tables, artists):
    """Project the TF-IDF vectors of ``artists`` onto the span of the catalog's TF-IDF vectors."""
    train_texts, texts = (
        [recommend.profile_text(row) for row in rows]
        for rows in (tables["artists"], artists)
    )
    basis = recommend.tf_idf_rows(train_texts, train_texts)
    return (
        recommend.tf_idf_rows(train_texts, texts) @ np.linalg.pinv(basis, 1e-9) @ basis
    )


def _assert_valid_embeddings(rows, tables, artists):
    """Validate artist embeddings. Assumes no more catalog artists than dimensions, so inner products are preserved."""
    artists = index_by_id(artists, "artist_id")
    assert sorted(_column_values(rows, "artist_id")) == sorted(artists)
    artists = [artists[row["artist_id"]] for row in rows]
    texts = list(map(recommend.profile_text, artists))
    embeddings = {}
    assert _column_values(rows, "word_count") == [
        len(recommend.letter_words(text)) for text in texts
    ]
    assert all(
        embeddings.setdefault(text, row["embedding"]) == row["embedding"]
        for text, row in zip(texts, rows)
    )
    coordinates = np.array(_column_values(rows, "embedding")).reshape(len(rows), 384)
    matrix = _artist_rows(tables, artists)
    assert np.allclose(coordinates @ coordinates.T, matrix @ matrix.T, atol=1e-8)
    return coordinates, matrix


@law
def learn_artist_embeddings(rows, tables):
    assert_leading_coordinates(
        *_assert_valid_embeddings(rows, tables, tables["artists"])
    )


def _build_semantic_space(tables):
    texts = list(map(recommend.profile_text, tables["artists"]))
    vectors = zip(
        _column_values(tables["artists"], "artist_id"),
        recommend.tf_idf_rows(texts, texts),
    )
    return recommend.VectorSpace(
        {key: vector for key, vector in vectors if vector.any()}
    )


@law
def similar_artists_by_meaning(rows, tables):
    space = _build_semantic_space(tables)
    rows = [
        row
        | {"neighbor_id": row["similar_artist_id"], "distance": 1 - row["similarity"]}
        for row in rows
    ]
    _assert_all_keys_have_neighbors(rows, space, "artist_id")
    assert_approximate_neighbors(rows, space, "artist_id")


def assert_near_seeds(hits, space, seeds, k, min_recall=0.9, dropped=None):
    """Assert that (query id, rank, item id, cosine) hits are complete, correctly scored, sorted and meet ``min_recall``.

    Only a query's ``dropped`` items may leave gaps in its ranking.
    """
    hits_by_query = _group_rows(hits, 0, 1)
    num_correct = 0
    assert set(hits_by_query) <= set(seeds)
    for query_id, seed_ids in seeds.items():
        direction = space.mean_direction(seed_ids)
        excluded = (dropped or {}).get(query_id, set())
        candidates = (
            space.nearest(direction, seed_ids, len(space.vectors))
            if np.abs(direction).max() > 1e-12
            else []
        )
        cosines, top_k = {key: cosine for _, key, cosine in candidates}, candidates[:k]
        ranks, keys, scores = (
            _column_values(hits_by_query[query_id], index) for index in (1, 2, 3)
        )
        assert (
            len(top_k) - len(excluded & set(cosines))
            <= len(keys)
            == len(set(keys) - excluded)
            == len(set(ranks))
        )
        assert set(ranks) <= set(range(1, len(top_k) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx([cosines[key] for key in keys], abs=5.1e-5)
        num_correct += sum(cosines[key] >= top_k[-1][2] - 1e-9 for key in keys)
    assert num_correct >= min_recall * len(hits)


def _user_hits(rows, item_column):
    return [
        (row["user_id"], row["place"], row[item_column], row["similarity"])
        for row in rows
    ]


@law
def recommend_artists_by_meaning(rows, tables):
    seeds = {row["user_id"]: ids(row["favorite_artists"]) for row in tables["accounts"]}
    assert_near_seeds(
        _user_hits(rows, "artist_id"), _build_semantic_space(tables), seeds, 5
    )


@law
def recommend_tracks_by_sound(rows, tables):
    seeds = {row["user_id"]: ids(row["favorite_tracks"]) for row in tables["accounts"]}
    disliked = recommend.flagged_tracks(tables, "disliked")
    assert_near_seeds(
        _user_hits(rows, "track_id"),
        recommend.build_audio_space(tables),
        seeds,
        10,
        dropped=disliked,
    )


@law
def personal_quizzes(rows, tables):
    quizzes = _group_rows(rows, "request_id", "slot")
    tiers = recommend.quiz_tiers(tables)
    assert set(quizzes) <= set(tiers)
    for request_id, tier_by_track in tiers.items():
        quiz = quizzes[request_id]
        assert (
            _column_values(quiz, "tier")
            == sorted(tier_by_track.values())[:10]
            == [tier_by_track[row["track_id"]] for row in quiz]
        )
        assert (
            _column_values(quiz, "slot")
            == sorted(_column_values(quiz, "play_order"))
            == list(range(1, len(quiz) + 1))
        )
        assert len(set(_column_values(quiz, "track_id"))) == len(quiz)


@law
def auto_playlists(rows, tables):
    playlists = _group_rows(rows, "user_id", "track_position")
    candidates = recommend.playlist_candidates(tables)
    assert set(playlists) == set(candidates)
    for user_id, playlist in playlists.items():
        assert _column_values(playlist, "track_position") == list(
            range(min(10, len(candidates[user_id])))
        )
        assert len(
            candidates[user_id].intersection(_column_values(playlist, "track_id"))
        ) == len(playlist)
        assert set(_column_values(playlist, "candidate_count")) == {
            len(candidates[user_id])
        }


@law
def embed_missing_artists(rows, tables):
    missing = {
        row["artist_id"]: recommend.profile_text(row)
        for row in tables["artists"]
        if row["artist_embedding"] is None
    }
    assert sorted((row["artist_id"], row["profile_text"]) for row in rows) == sorted(
        missing.items()
    )
    embeddings = {}
    for row in rows:
        assert len(row["embedding"]) == 384 and np.isfinite(row["embedding"]).all()
        assert (
            embeddings.setdefault(row["profile_text"], row["embedding"])
            == row["embedding"]
        )


@law
def tag_album_keywords(rows, tables):
    albums = index_by_id(tables["albums"], "album_id")
    assert sorted(_column_values(rows, "album_id")) == sorted(albums)
    for row in rows:
        text = albums[row["album_id"]]["album_information"] or ""
        assert [] not in (row["keynames"], row["keynouns"])
        assert all(
            word in text for name in row["keynames"] or [] for word in name.split()
        )
        assert all(noun in text.lower() for noun in row["keynouns"] or [])


@law
def learn_album_tagger(rows, tables):
    tokens_by_album = _group_rows(rows, "album_id", "position")
    for album in tables["albums"]:
        plain_text = re.sub(
            r"<[^<>]*>|&#?\w+;", " ", album["album_information"] or "", flags=re.ASCII
        )
        words = " ".join(_column_values(tokens_by_album[album["album_id"]], "word"))
        assert recommend.letter_words(words) == recommend.letter_words(plain_text)
    assert set(_column_values(rows, "tag")) <= {"name", "noun", "other"}
    assert all(
        row["tag"] == "other"
        for row in rows
        if row["word"].lower() in ("the", "with", "they")
    )
