"""Check all tables written by replaying the request and reaction logs, with high contention on a few playlists."""

import random

import pytest

from tests.plain.history import History
from tests.snapshots import (
    assert_same_rows,
    dicts,
    read_snapshot,
    tuples,
    write_snapshot,
)
from tests.test_job_sequences import day, ingest_log_rows, reaction, request
from tracklake import Store, jobs


def make_high_contention_tables():
    rng = random.Random(0)
    kind_weights = {
        "playlist_create": 30,
        "playlist_replace": 8,
        "playlist_remove": 20,
        "playlist_rename": 15,
    }
    kind_weights |= {
        "playlist_delete": 15,
        "favorites_save": 5,
        "quiz_create": 2,
        "track_delete": 0.5,
        "account_close": 0.5,
    }

    def make_request_fields():
        user_id = rng.randrange(30)
        return dict(
            user_id=user_id,
            playlist_id=user_id + rng.randrange(3) if user_id % 6 < 4 else user_id,
            list_name=rng.choice(["Titres liké", " TITRES LIKÉ", "mix"]),
            track_id=rng.randrange(9),
            track_ids=rng.choices(range(9), k=rng.randrange(4)),
        )

    requests = [
        request(
            key,
            rng.randint(2, 28),
            kind,
            quiz_id=key,
            difficulty=1,
            **make_request_fields()
        )
        for key, kind in enumerate(
            rng.choices(list(kind_weights), kind_weights.values(), k=600)
        )
    ]
    reactions = [
        reaction(
            key,
            rng.randint(2, 28),
            rng.choice(["like", "like", "dislike", "favorite"]),
            rng.random() < 0.7,
        )
        | dict(user_id=rng.randrange(31) if key % 3 else 1, target_id=rng.randrange(9))
        for key in range(1500)
    ]
    playlists = [
        dict(
            playlist_id=key, user_id=key, playlist_name="titres liké", created_at=day(1)
        )
        for key in range(32)
    ]
    return dict(
        accounts=[
            dict(user_id=key, favorite_tracks=rng.choice([None, "1, 99,1,2"]))
            for key in range(30)
        ],
        tracks=[{"track_id": key} for key in range(8)],
        playlists=playlists[::2],
        playlist_tracks=[
            dict(playlist_id=key, track_id=key % 9, track_position=key % 3)
            for key in range(0, 32, 3)
        ],
        request_log=requests,
        reaction_log=reactions,
    )


def test_late_and_duplicate_events_match_single_ordered_replay(
    spark, tmp_path, store_dir
):
    tables = make_high_contention_tables()
    initial_logs = {
        log_name: tables[log_name][::2] for log_name in ("request_log", "reaction_log")
    }
    data_dir = write_snapshot(tmp_path / "data", **tables | initial_logs)
    jobs.replay_platform_history(spark, data_dir, store_dir)
    for log_name in initial_logs:
        ingest_log_rows(spark, data_dir, store_dir, log_name, tables[log_name])
    jobs.replay_platform_history(spark, data_dir, store_dir)
    store = Store(spark, data_dir, store_dir)

    history = History(read_snapshot(write_snapshot(tmp_path / "whole", **tables)))
    expected = history.tables() | {
        "reaction_state": history.states.values(),
        "rejected_reactions": history.rejected,
    }
    quiz_sizes = {
        row["quiz_id"]: len(row["track_ids"]) for row in tables["request_log"]
    }
    expected["quizzes"] = [
        quiz | {"total_tracks": quiz_sizes[quiz["quiz_id"]]}
        for quiz in expected["quizzes"]
    ]
    expected_id_by_user = {
        row["user_id"]: key
        for key, row in history.playlists.items()
        if key >= history.first_free_id
    }
    playlist_owners = tuples(store.read("playlists"), "playlist_id", "user_id")
    user_by_generated_id = {
        key: user_id for key, user_id in playlist_owners if key >= history.first_free_id
    }
    assert len(user_by_generated_id) == len(expected_id_by_user) > 3
    for table_name in expected.keys() - {"reaction_log"}:
        rows = dicts(store.read(table_name))
        for row in rows:
            if row.get("playlist_id") in user_by_generated_id:
                row["playlist_id"] = expected_id_by_user[
                    user_by_generated_id[row["playlist_id"]]
                ]
        assert_same_rows(rows, expected[table_name])
    rejected_ids = [
        (row["request_id"],) for row in history.decisions if not row["accepted"]
    ]
    assert tuples(store.read("rejected_requests"), "request_id") == sorted(rejected_ids)

    jobs.replay_platform_history(spark, data_dir, store_dir)
    assert Store(spark, data_dir, store_dir).version == store.version
    for job in (
        jobs.apply_requests,
        jobs.favorite_counters,
        jobs.erase_users,
        jobs.stream_favorite_counters,
    ):
        with pytest.raises(ValueError, match="a second time"):
            job(spark, data_dir, store_dir)
    jobs.backfill_playlist_positions(spark, data_dir, store_dir)
    ingest_log_rows(
        spark, data_dir, store_dir, "reaction_log", [reaction(9999, 3, "like", True)]
    )
    with pytest.raises(ValueError, match="have since done to playlist_tracks"):
        jobs.replay_platform_history(spark, data_dir, store_dir)
