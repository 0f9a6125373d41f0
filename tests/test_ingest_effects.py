"""Tests for cleaner and loader outputs and rerun behavior. The corrupt records are synthetic."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from tests.plain.reading import items
from tests.snapshots import make_extract_records, tuples, write_snapshot
from tracklake import Store, jobs
from tracklake.plans.ingest import cleaning, update
from tracklake.plans.ingest.rebuild import STAGES, CatalogRebuild
from tracklake.sources import extracts


def read_csv_parts(store, table_name):
    (table_dir,) = store.locations(table_name)
    return [
        path.read_bytes().decode() for path in sorted(Path(table_dir).glob("*.csv"))
    ]


def test_cleaner_writes_all_columns_and_quarantines_bad_records(
    spark, tmp_path, store_dir
):
    records = make_extract_records(
        "raw_artists.csv",
        "Extra,artist_id,artist_name",
        '<b>x</b>,1," "',
        '2,"open',
        "a,b,c,d",
    )
    data_dir = write_snapshot(tmp_path / "data", extract_records=records)
    for _ in range(2):
        jobs.clean_artists(spark, data_dir, store_dir)
    store = Store(spark, data_dir, store_dir)
    (csv_text,) = read_csv_parts(store, "clean_artists")
    (row,) = csv.DictReader(csv_text.splitlines())
    assert (row["record_no"], row["artist_id"], row["artist_name"], row["extra"]) == (
        "1",
        "1",
        "NULL",
        "x",
    )
    assert tuples(store.read("clean_artists_rejects"), "record_no", "reason") == [
        (2, "broken"),
        (3, "overlong"),
    ]
    assert tuples(
        store.read("clean_artists_files"), "broken_records", "overlong_records"
    ) == [(1, 1)]


def test_file_with_too_many_columns_is_reported_without_blocking_other_outputs(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(extracts, "MAX_COLUMNS", 30)
    monkeypatch.setattr(
        cleaning,
        "ROUTINE_CLEANERS",
        [cleaning.ALBUMS_CLEANER, cleaning.ARTISTS_CLEANER],
    )
    wide_records = make_extract_records(
        "raw_albums.csv", ",".join(f"extra_{i}" for i in range(40)), "1"
    )
    data_dir = write_snapshot(
        tmp_path / "data",
        extract_records=wide_records
        + make_extract_records("raw_artists.csv", "artist_id", "5"),
    )
    with pytest.raises(
        extracts.TooManyColumns, match=r"raw_albums\.csv .* delivery 1, with 40"
    ):
        jobs.clean_all_extracts(spark, data_dir, store_dir)
    store = Store(spark, data_dir, store_dir)
    assert tuples(store.read("clean_artists"), "artist_id") == [("5",)]
    assert not store.has("clean_albums")


def test_strict_export_uses_minimal_quoting(spark, tmp_path, store_dir):
    records = make_extract_records(
        "raw_tracks.csv",
        "track_id,album_id,track_title,track_duration",
        '"1",763.0,"a,""b""",nan',
    )
    data_dir = write_snapshot(tmp_path / "data", extract_records=records)
    jobs.reexport_raw_tracks(spark, data_dir, store_dir)
    (csv_text,) = read_csv_parts(
        Store(spark, data_dir, store_dir), "clean_strict_raw_tracks"
    )
    assert csv_text.splitlines()[1] == '1,1,1,763,"a,""b"""' + "," * 11


def inject_step_failure(step_name, stages):
    def failing_loader(*_):
        raise OSError("disk full")

    return [
        [
            replace(step, loader=failing_loader) if step.name == step_name else step
            for step in stage
        ]
        for stage in stages
    ]


def test_rebuild_skips_steps_downstream_of_failure_and_resumes(
    spark, odd_dir, empty_dir, store_dir
):
    with pytest.raises(ExceptionGroup):
        CatalogRebuild(
            Store(spark, odd_dir, store_dir), inject_step_failure("artists", STAGES)
        ).run()
    failed_store = Store(spark, odd_dir, store_dir)
    incomplete_steps = {
        step.name
        for stage in STAGES
        for step in stage
        if not failed_store.locations(step.table)
    }
    assert incomplete_steps == {"artists", "links", "artist_scores"}

    counts = dict(tuples(jobs.rebuild_catalog(spark, odd_dir, store_dir)))
    resumed_store = Store(spark, odd_dir, store_dir)
    assert all(counts.values())
    assert all(
        resumed_store.locations(table) == failed_store.locations(table)
        for table in failed_store.written_tables()
    )
    assert jobs.track_features(spark, odd_dir, store_dir).count() == counts["tracks"]
    assert (
        resumed_store.read("track_audio").dropna(subset="audio_vector").count()
        == counts["vectors"]
    )

    assert dict(tuples(jobs.rebuild_catalog(spark, odd_dir, store_dir))) == counts
    assert Store(spark, odd_dir, store_dir).locations(
        "artists"
    ) == resumed_store.locations("artists")
    assert not any(
        count for _, count in tuples(jobs.rebuild_catalog(spark, empty_dir, store_dir))
    )
