"""Tests for job sequences on a shared store: incremental log batches, late-arriving data and job ordering."""

import datetime
import random

import pytest

from tests.plain.requests import RequestProcessor
from tests.snapshots import (
    assert_same_rows,
    make_extract_records,
    dicts,
    read_snapshot,
    tuples,
    write_snapshot,
    write_table,
)
from tracklake import Store, jobs
from tracklake.plans.changes import request_replay
from tracklake.plans.ingest.receiving import ingest_log


def day(day_of_month):
    return datetime.datetime(2025, 1, day_of_month)


def reaction(key, day_of_month, action, value, track_id=7):
    row = dict(
        reaction_id=key,
        reacted_at=day(day_of_month),
        user_id=1,
        target_type="track",
        target_id=track_id,
    )
    return row | dict(reaction_action=action, reaction_value=value)


def request(key, day_of_month, kind, **fields):
    return dict(
        request_id=key, requested_at=day(day_of_month), request_kind=kind, **fields
    )


def write_minimal_snapshot(data_dir, **tables):
    return write_snapshot(
        data_dir,
        accounts=[{"user_id": 1}],
        tracks=[{"track_id": key} for key in (7, 8, 9)],
        **tables,
    )


def ingest_log_rows(spark, data_dir, store_dir, log_name, rows):
    path = f"{data_dir}/arrival-{Store(spark, data_dir, store_dir).version}"
    write_table(path, log_name, rows)
    ingest_log(spark, data_dir, store_dir, path, log_name)


def in_instalments(spark, job_name, tables, log_name, batches, base_dir):
    data_dir = write_snapshot(base_dir / "data", **tables | {log_name: []})
    store_dir = str(base_dir / "store")
    for batch in batches:
        ingest_log_rows(spark, data_dir, store_dir, log_name, batch)
        getattr(jobs, job_name)(spark, data_dir, store_dir)
    return Store(spark, data_dir, store_dir)


def test_late_row_does_not_revert_changes_from_another_job(spark, tmp_path, store_dir):
    save_request = request(1, 6, "favorites_save", user_id=1, track_ids=[8])
    data_dir = write_minimal_snapshot(
        tmp_path / "data",
        reaction_log=[reaction(1, 5, "like", True)],
        request_log=[save_request],
    )
    jobs.favorite_track_lists(spark, data_dir, store_dir)
    jobs.upsert_favorites(spark, data_dir, store_dir)
    ingest_log_rows(
        spark,
        data_dir,
        store_dir,
        "reaction_log",
        [reaction(2, 2, "like", True, track_id=9)],
    )
    assert tuples(
        jobs.favorite_track_lists(spark, data_dir, store_dir), "favorite_tracks"
    ) == [("8,9",)]


def test_apply_requests_is_independent_of_arrival_order(spark, odd_dir, tmp_path):
    tables = read_snapshot(odd_dir)
    log = sorted(
        tables["request_log"], key=lambda row: (row["requested_at"], row["request_id"])
    )
    log = [
        row | {"list_name": "Titres liké"} if row["request_id"] % 3 == 0 else row
        for row in log
    ]
    on_time_rows = [row for row in log if row["request_id"] % 5]

    def assert_tables_after(rows):
        for name, expected in (
            RequestProcessor(tables | {"request_log": rows}).tables().items()
        ):
            assert_same_rows(
                dicts(Store(spark, store.data_dir, store.folder).read(name)), expected
            )

    store = in_instalments(
        spark,
        "apply_requests",
        tables,
        "request_log",
        [on_time_rows[:300], on_time_rows[300:]],
        tmp_path,
    )
    assert_tables_after(on_time_rows)

    tables |= {"request_log": log}
    ingest_log_rows(spark, store.data_dir, store.folder, "request_log", log)
    decisions = dicts(jobs.apply_requests(spark, store.data_dir, store.folder))
    assert_tables_after(log)

    store = Store(spark, store.data_dir, store.folder)
    assert_same_rows(
        dicts(jobs.apply_requests(spark, store.data_dir, store.folder)),
        RequestProcessor(tables).decisions,
    )
    assert Store(spark, store.data_dir, store.folder).version == store.version
    assert store.read("rejected_requests").dropna().count() == sum(
        not row["accepted"] for row in decisions
    )


def test_late_promotion_restores_deleted_user_and_reactions(spark, tmp_path, store_dir):
    deletion = request(1, 5, "user_delete", user_id=1)
    promotion = request(2, 2, "role_set", user_id=1, user_role="admin")
    data_dir = write_minimal_snapshot(
        tmp_path / "data",
        reaction_log=[reaction(1, 1, "like", True)],
        request_log=[deletion],
    )
    jobs.apply_requests(spark, data_dir, store_dir)
    assert Store(spark, data_dir, store_dir).read("reaction_log").isEmpty()
    ingest_log_rows(
        spark, data_dir, store_dir, "reaction_log", [reaction(2, 6, "like", False)]
    )
    for new_request in (request(3, 7, "track_delete", track_id=9), promotion):
        ingest_log_rows(spark, data_dir, store_dir, "request_log", [new_request])
        decisions_df = jobs.apply_requests(spark, data_dir, store_dir)
    assert tuples(decisions_df, "request_id", "accepted") == [
        (1, False),
        (2, True),
        (3, True),
    ]
    assert tuples(
        Store(spark, data_dir, store_dir).read("reaction_log"), "reaction_id"
    ) == [(1,), (2,)]


def test_late_request_is_replayed_from_latest_preceding_version(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    replayed_ids = []
    original_timeline = request_replay.timeline

    def timeline_spy(requests, start):
        if start.spark is session:
            replayed_ids.append([key for (key,) in tuples(requests, "request_id")])
        return original_timeline(requests, start)

    monkeypatch.setattr(request_replay, "timeline", timeline_spy)
    tables = {
        "accounts": [{"user_id": key} for key in (1, 2, 3, 4)],
        "tracks": [{"track_id": key} for key in (7, 8)],
        "reaction_log": [
            reaction(key, 1, "like", True) | {"user_id": key} for key in (1, 2, 3, 4)
        ],
    }
    batches = [
        [request(1, 2, "account_close", user_id=2)],
        [
            request(2, 6, "user_delete", user_id=1),
            request(3, 7, "account_close", user_id=3),
        ],
        [
            request(4, 4, "role_set", user_id=1, user_role="admin"),
            request(5, 30, "user_delete", user_id=4),
        ],
        [
            request(6, 25, "role_set", user_id=4, user_role="admin"),
            request(7, 31, "track_delete", track_id=8),
        ],
    ]
    log = [row for batch in batches for row in batch]
    store = in_instalments(
        session, "apply_requests", tables, "request_log", batches, tmp_path
    )
    assert replayed_ids == [[1], [2, 3], [2, 3, 4], [5], [5, 6, 7]]
    assert tuples(store.read("reaction_log"), "user_id") == [(1,), (4,)]
    full_snapshot = read_snapshot(
        write_snapshot(tmp_path / "whole", **tables, request_log=log)
    )
    for name, expected in RequestProcessor(full_snapshot).tables().items():
        assert_same_rows(dicts(store.read(name)), expected)


def test_requests_applied_out_of_order_are_logged(spark, tmp_path, store_dir, caplog):
    data_dir = write_minimal_snapshot(
        tmp_path / "data", request_log=[request(1, 5, "ban", user_id=1)]
    )
    jobs.apply_requests(spark, data_dir, store_dir)
    jobs.backfill_playlist_positions(spark, data_dir, store_dir)
    ingest_log_rows(
        spark, data_dir, store_dir, "request_log", [request(2, 2, "unban", user_id=1)]
    )
    jobs.apply_requests(spark, data_dir, store_dir)
    assert "1 requests are applied after later ones" in caplog.text


@pytest.fixture(scope="module")
def after_all_requests(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("requests")
    job_dirs = write_minimal_snapshot(base_dir / "data"), str(base_dir / "store")
    jobs.apply_requests(spark, *job_dirs)
    return job_dirs


@pytest.mark.parametrize(
    "name",
    [
        "erase_users",
        "erase_tracks",
        "erase_playlists",
        "upsert_favorites",
        "merge_profile_patches",
        "quiz_history",
    ],
)
def test_individual_request_jobs_and_apply_requests_are_mutually_exclusive(
    spark, after_all_requests, store_dir, name
):
    data_dir, _ = after_all_requests
    getattr(jobs, name)(spark, data_dir, store_dir)
    for job, job_dirs in [
        (getattr(jobs, name), after_all_requests),
        (jobs.apply_requests, (data_dir, store_dir)),
    ]:
        with pytest.raises(ValueError, match="a second time"):
            job(spark, *job_dirs)


def test_erased_user_id_is_not_reused(spark, tmp_path, store_dir):
    data_dir = write_snapshot(
        tmp_path / "data",
        accounts=[{"user_id": 1}, {"user_id": 2}],
        request_log=[request(1, 1, "account_close", user_id=2)],
        extract_records=make_extract_records(
            "questionnaire.csv", "received,consent", "today,yes"
        ),
    )
    for job in (jobs.erase_users, jobs.load_survey_users, jobs.erase_users):
        job(spark, data_dir, store_dir)
    assert tuples(Store(spark, data_dir, store_dir).read("accounts"), "user_id") == [
        (1,),
        (3,),
    ]


def test_erasing_track_updates_quiz_track_count(spark, tmp_path, store_dir):
    quiz_request = request(
        1,
        1,
        "quiz_create",
        quiz_id=1,
        user_id=1,
        list_name="q",
        difficulty=5,
        track_ids=[7, 8],
    )
    data_dir = write_minimal_snapshot(
        tmp_path / "data",
        request_log=[quiz_request, request(2, 2, "track_delete", track_id=7)],
    )
    jobs.quiz_history(spark, data_dir, store_dir)
    jobs.erase_tracks(spark, data_dir, store_dir)
    assert tuples(
        Store(spark, data_dir, store_dir).read("quizzes"), "total_tracks"
    ) == [(1,)]
