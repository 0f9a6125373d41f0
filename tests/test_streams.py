"""Tests for streaming jobs: restarts, recovery, and late or duplicate records."""

import os
import random
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from tests.snapshots import dicts, read_snapshot, tuples, write_snapshot, write_table
from tracklake import Store, jobs
from tracklake.session import run_in_parallel, create_local_df
from tracklake.sources.store import Append
from tracklake.streaming import runner
from tracklake.streaming.runner import (
    StreamSource,
    MergeOnReadTable,
    lookup_by_keys,
    run_stream,
)
from tracklake.streaming.track_counts import replay_from_last_version

SECONDS_PER_YEAR = 365 * 24 * 3600
SOURCE_LOG_BY_STREAM = {
    "stream_reaction_state": "reaction_log",
    "stream_favorite_counters": "reaction_log",
    "stream_album_track_counts": "request_log",
    "stream_playlist_track_counts": "request_log",
}


@pytest.fixture(scope="module")
def resumed_results(spark, odd_dir, tmp_path_factory):
    """Return each stream's rows after two overlapping, shuffled deliveries and a third run with no new data.

    The second file is backdated so that its modification time is well before the first file's.
    """

    def run_with_restarts(name, base_dir):
        rows = read_snapshot(odd_dir)[SOURCE_LOG_BY_STREAM[name]]
        random.Random(0).shuffle(rows)
        job = partial(
            getattr(jobs, name),
            spark,
            odd_dir,
            str(base_dir / "store"),
            StreamSource(str(base_dir / "inbox")),
        )
        (base_dir / "inbox").mkdir()
        for i, delivery in enumerate(
            [rows[: len(rows) * 2 // 3], rows[len(rows) // 3 :]]
        ):
            path = base_dir / "inbox" / f"{i}.parquet"
            write_table(path, SOURCE_LOG_BY_STREAM[name], delivery)
            os.utime(path, (0, path.stat().st_mtime - i * SECONDS_PER_YEAR))
            job()
        return dicts(job())

    return dict(
        zip(
            SOURCE_LOG_BY_STREAM,
            run_in_parallel(
                spark,
                [
                    partial(run_with_restarts, name, tmp_path_factory.mktemp(name))
                    for name in SOURCE_LOG_BY_STREAM
                ],
            ),
        )
    )


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_writes_exactly_once_on_failure_before_or_after_commit(
    spark, odd_dir, store_dir, stop_after_commit
):
    class FailingStore(Store):
        def commit(self, changes, marks=None):
            if marks["copy"] == 0 or stop_after_commit:
                super().commit(changes, marks)
            if marks["copy"] == 1:
                raise OSError("power cut")

    def copy_log(store):
        run_stream(
            store,
            "copy",
            "reaction_log",
            StreamSource(batches=4),
            lambda batch_df: {"copy": Append(batch_df)},
        )
        return store

    with pytest.raises(StreamingQueryException):
        copy_log(FailingStore(spark, odd_dir, store_dir))
    store = copy_log(Store(spark, odd_dir, store_dir))
    assert store.mark("copy") == 3
    assert tuples(store.read("copy")) == tuples(store.read("reaction_log"))


def test_late_request_replays_playlist_from_preceding_version(
    spark, tmp_path, store_dir
):
    def make_request(request_id, hour, kind, **fields):
        row = dict(
            request_id=request_id,
            requested_at=datetime(2025, 1, 1, hour),
            request_kind=f"playlist_{kind}",
        )
        return row | dict(playlist_id=1, **fields)

    log = [make_request(0, 0, "create", user_id=1, list_name="mix")]
    log += [
        make_request(hour, hour, "replace", track_ids=[7, 8]) for hour in range(1, 20)
    ]
    tables = dict(
        accounts=[{"user_id": 1}],
        tracks=[{"track_id": 7}, {"track_id": 8}],
        request_log=log,
    )
    data_dir = write_snapshot(tmp_path / "data", **tables)
    assert tuples(
        jobs.stream_playlist_track_counts(
            spark, data_dir, store_dir, StreamSource(batches=1)
        )
    ) == [(1, 2)]
    write_table(tmp_path / "late", "request_log", [make_request(99, 17, "delete")])
    outcome = replay_from_last_version(
        Store(spark, data_dir, store_dir), spark.read.parquet(str(tmp_path / "late"))
    )
    assert (
        tuples(outcome.decisions, "request_id") == [(17,), (18,), (19,), (99,)]
        and outcome.playlists.isEmpty()
    )


def test_multi_file_log_is_streamed_in_place(spark, odd_dir, tmp_path, store_dir):
    rows = read_snapshot(odd_dir)["reaction_log"]
    log_dir = tmp_path / "reaction_log.parquet"
    log_dir.mkdir()
    for i in range(3):
        write_table(log_dir / f"{i}.parquet", "reaction_log", rows[i::3])
    store = Store(spark, str(tmp_path), store_dir)
    run_stream(
        store,
        "copy",
        "reaction_log",
        StreamSource(),
        lambda batch_df: {"copy": Append(batch_df)},
    )
    assert (len(store.locations("copy")), store.read("copy").count()) == (3, len(rows))
    assert not list(tmp_path.rglob("inbox"))


def test_batch_size_is_independent_of_backlog(spark, odd_dir, tmp_path, store_dir):
    rows = read_snapshot(odd_dir)["reaction_log"][:10]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i in range(10):
        write_table(inbox / f"{i}.parquet", "reaction_log", rows)
    source = StreamSource(
        str(inbox), batch_bytes=2 * (inbox / "0.parquet").stat().st_size
    )
    batch_sizes = []
    store = Store(spark, None, store_dir)
    run_stream(
        store,
        "count",
        "reaction_log",
        source,
        lambda batch_df: batch_sizes.append(batch_df.count()) or {},
    )
    assert batch_sizes == [20] * 5


def test_small_batch_lookup_scans_only_matching_buckets(spark, store_dir):
    store = Store(spark, None, store_dir)
    table = MergeOnReadTable("live", ["id"])
    store.commit(table.upsert(store, spark.range(600_000, numPartitions=1)))
    matched_df = lookup_by_keys(store.read("live"), spark.range(3), "id")
    assert (
        tuples(matched_df, "id") == [(0,), (1,), (2,)]
        and len(matched_df.collect()) == 3
    )
    final_plan = matched_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    rows_scanned = (
        final_plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    )
    assert 0 < rows_scanned < 600_000 / 4


def test_merge_on_read_table_stays_correct_across_compactions(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_PARTS", 2)
    store, table, expected = (
        Store(spark, None, store_dir),
        MergeOnReadTable("live", ["key"]),
        {},
    )
    for i in range(5):
        rows = [(i, i), (9, i)]
        expected = {
            key: value for key, value in (expected | dict(rows)).items() if key != i - 2
        }
        deleted_keys_df = create_local_df(spark, [(i - 2,)], "key bigint")
        store.commit(
            table.upsert(
                store,
                create_local_df(spark, rows, "key bigint, value bigint"),
                deleted_keys_df,
            )
        )
        assert dict(tuples(table.rows(store))) == expected
        assert len(store.locations("live")) <= 2
