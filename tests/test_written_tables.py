"""Tests for the tables and views that jobs write as side outputs. The corrupt records are synthetic."""

import datetime
import json
from collections import Counter

import pytest

from tests.snapshots import make_extract_records, same_rows, tuples, write_snapshot
from tracklake import Store, jobs
from tracklake.plans.catalog.views import ARTIST_PAGE_COLUMNS, FEATURE_VIEWS
from tracklake.streaming.reactions import REJECTED_TABLE


@pytest.mark.parametrize("name", FEATURE_VIEWS)
def test_view_is_published_under_job_name(spark, odd_dir, store_dir, name):
    session = spark.newSession()
    result_df = getattr(jobs, name)(session, odd_dir, store_dir)
    store = Store(session, odd_dir, store_dir)
    assert same_rows(session.table(name), store.read(name))
    assert same_rows(
        store.read(name).select(*result_df.columns),
        getattr(jobs, name)(session, odd_dir),
    )
    if name == "artist_features":
        page_columns = ["artist_id", *ARTIST_PAGE_COLUMNS]
        assert tuples(store.read(name), *page_columns) == tuples(
            store.read("artists"), *page_columns
        )


@pytest.mark.parametrize(
    ("table", "records"),
    [
        (
            "album",
            make_extract_records(
                "raw_albums.csv",
                "album_id,album_listens,album_date_created",
                "5,1,1/6/2009",
            ),
        ),
        (
            "track",
            make_extract_records(
                "tracks.csv", ",track", ",date_created", "track_id,", "5,2009-01-06"
            ),
        ),
    ],
)
def test_new_rows_get_load_date_and_preserve_source_creation_date(
    spark, tmp_path, store_dir, table, records
):
    data_dir = write_snapshot(
        tmp_path / "data",
        extract_records=records,
        **{f"{table}s": [{f"{table}_id": 1}]},
    )
    getattr(jobs, f"load_{table}s")(spark, data_dir, store_dir)
    existing_row, new_row = tuples(
        Store(spark, data_dir, store_dir).read(f"{table}s"),
        f"{table}_date_created",
        "loaded_on",
    )
    assert existing_row == (None, None) and new_row[0] == datetime.date(2009, 1, 6)
    assert abs(new_row[1] - datetime.date.today()).days <= 1


def test_validation_writes_malformed_records_to_rejects_table(
    spark, tmp_path, store_dir
):
    data_dir = write_snapshot(
        tmp_path / "data",
        extract_records=make_extract_records(
            "notes.csv", "a,b", '"open', "1,2", "1,2,3"
        ),
    )
    jobs.validate_extract_files(spark, data_dir, store_dir)
    rejects_df = Store(spark, data_dir, store_dir).read("extract_rejects")
    assert tuples(rejects_df, "record_no", "reason", "csv_record") == [
        (1, "broken", '"open'),
        (3, "overlong", "1,2,3"),
    ]


def test_clean_track_sheet_also_writes_table_with_only_track_columns(
    spark, odd_dir, store_dir
):
    result_df = jobs.clean_track_sheet(spark, odd_dir, store_dir)
    tracks_only_df = Store(spark, odd_dir, store_dir).read("clean_tracks_only")
    assert {
        name for name in tracks_only_df.columns if not name.startswith("track_")
    } <= {"delivery_id", "record_no"}
    assert tuples(tracks_only_df, "track_id") == tuples(result_df, "track_id") != []


def test_survey_preferences_are_stored_as_json(spark, odd_dir, store_dir):
    key_columns = ["delivery_id", "record_no"]
    result_rows = tuples(
        jobs.load_survey_preferences(spark, odd_dir, store_dir),
        *key_columns,
        "platforms",
    )
    stored_rows = tuples(
        Store(spark, odd_dir, store_dir).read("questionnaire_preferences"),
        *key_columns,
        "platforms",
    )
    assert (
        [(*key, text and json.loads(text)) for *key, text in stored_rows]
        == result_rows
        != []
    )


def test_boxplot_reports_track_count_within_outlier_fences(spark, tmp_path, store_dir):
    tracks = [
        dict(track_id=track_id, track_duration=duration)
        for track_id, duration in enumerate([100, 110, 120, 130, 9000, None])
    ]
    data_dir = write_snapshot(tmp_path / "data", tracks=tracks)
    jobs.duration_boxplot_by_genre(spark, data_dir, store_dir)
    fences_df = Store(spark, data_dir, store_dir).read("duration_boxplot_fences")
    assert tuples(fences_df, "tracks_kept", "tracks_timed") == [(4, 5)]


def test_reaction_stream_quarantines_each_invalid_reaction_once(
    spark, tmp_path, store_dir
):
    valid_reaction = dict(
        user_id=1,
        target_type="track",
        target_id=7,
        reaction_action="like",
        reaction_value=True,
    )
    overrides = [
        {},
        {"user_id": 2},
        {"target_id": 8},
        {"target_type": "Track"},
        {"reaction_value": None},
    ]
    event_time = datetime.datetime(2025, 1, 1)
    log = [
        valid_reaction | dict(reaction_id=i, reacted_at=event_time, **override)
        for i, override in enumerate(overrides)
    ]
    tables = dict(
        accounts=[{"user_id": 1}], tracks=[{"track_id": 7}], reaction_log=log * 2
    )
    data_dir = write_snapshot(tmp_path / "data", **tables)
    jobs.stream_reaction_state(spark, data_dir, store_dir)
    rejected_df = REJECTED_TABLE.rows(Store(spark, data_dir, store_dir))
    assert tuples(rejected_df, "reaction_id", "outcome") == list(
        enumerate(["unknown_user", "unknown_target", "bad_type", "bad_payload"], 1)
    )


def test_receive_delivery_appends_records_once_and_reports_unreadable_files(
    spark, odd_dir, store_dir
):
    received_rows = tuples(jobs.receive_delivery(spark, odd_dir, store_dir))
    assert jobs.receive_delivery(spark, odd_dir, store_dir).isEmpty()
    store = Store(spark, odd_dir, store_dir)
    assert (
        tuples(store.read("extract_records"))
        == tuples(Store(spark, odd_dir).read("extract_records")) + received_rows
    )
    error_counts = Counter(
        tuples(store.read("unreadable_files"), "file_name", "problem")
    )
    assert error_counts == {("lost.csv", "no_content"): 3, ("latin.csv", "not_utf8"): 3}
