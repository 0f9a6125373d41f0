"""Tests for the processing steps applied to every row of a large log."""

from datetime import datetime

import pyarrow as pa
import pytest

from tests.snapshots import tuples
from tracklake.plans.changes import liked_list_replay
from tracklake.plans.changes.track_lists import surviving_entries
from tracklake.session import MAX_GROUP_ROWS, create_local_df


@pytest.mark.parametrize("group_rows", [2, 100])
def test_list_entries_are_aggregated_only_when_events_are_skewed(
    spark, capsys, group_rows
):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS.setting, group_rows)
    existing_rows = [
        (1, 10, 0),
        (1, 10, 3),
        (1, 11, 1),
        (1, 12, 2),
        (2, 10, None),
        (2, 10, None),
        (2, 11, None),
        (2, 11, 5),
    ]
    events = [
        (10, 1, True),
        (11, 2, False),
        (11, 3, True),
        (11, 3, True),
        (11, 4, True),
        (12, 5, True),
        (12, 6, False),
    ]
    existing_df = create_local_df(
        session, existing_rows, "user_id long, track_id long, track_position long"
    )
    events_df = create_local_df(
        session,
        [(1, *event) for event in events],
        "user_id long, track_id long, at long, adds boolean",
    )
    updated_df = surviving_entries(existing_df, events_df, ["at"])
    result_df = updated_df.selectExpr(
        "user_id",
        "track_id",
        "nvl(track_position, -1) AS position",
        "nvl(added.at, 0) AS at",
    )
    assert tuples(result_df) == [
        (1, 10, 0, 0),
        (1, 10, 3, 0),
        (1, 11, -1, 3),
        (2, 10, -1, 0),
        (2, 11, 5, 0),
    ]
    updated_df.explain()
    assert ("Aggregate" in capsys.readouterr().out) == (group_rows == 2)


def test_replay_rows_preserve_large_ids_nulls_and_timestamps_without_datetime_conversion():
    timestamps = [datetime(2024, 3, 31, 2, 30, 0, 7), None]
    batch = pa.record_batch(
        {
            "id": [2**62 + 1, None],
            "name": [None, "é"],
            "liked": [False, None],
            "at": timestamps,
        }
    )
    rows = list(liked_list_replay._rows(batch))
    assert [type(value) for value in rows[0].values()] == [int, type(None), bool, int]
    assert pa.RecordBatch.from_pylist(rows, batch.schema) == batch
