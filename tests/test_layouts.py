"""Tests for partitioned tables (updates rewrite only affected partitions) and bucketed tables (shuffle-free joins)."""

from pathlib import Path

import pytest
from tests.snapshots import tuples, write_table
from tests.test_job_sequences import day, reaction, request
from tracklake import Store, jobs
from tracklake.session import create_local_df
from tracklake.sources.layouts import (
    MIN_PARTITIONS,
    PARTITION_BYTES,
    Partitioned,
    PartitionRewrite,
    delete_rows,
    replace_keys,
    replace_rows,
    update_rows,
    upsert,
)
from tracklake.sources.store import Append


def values(spark, *rows):
    return create_local_df(spark, rows, "key bigint, value string")


@pytest.fixture
def store(spark, store_dir):
    populated_store = Store(spark, None, store_dir)
    populated_store.commit(
        {
            "table": Partitioned(
                values(spark, *[(key, "old") for key in range(500)]), "key", 0
            )
        }
    )
    return populated_store


def test_single_row_upsert_reads_and_writes_one_partition(spark, store):
    paths_before = store.locations("table")
    files_read = []
    upsert_op = upsert(
        create_local_df(spark, [(7, "new")], "key int, value string"), "key"
    )
    store.commit(
        {
            "table": PartitionRewrite(
                upsert_op.keys,
                lambda df: files_read.extend(df.inputFiles()) or upsert_op.change(df),
            )
        }
    )
    (old_path,), (new_path,) = set(paths_before) - set(store.locations("table")), set(
        store.locations("table")
    ) - set(paths_before)
    assert len(paths_before) == MIN_PARTITIONS and len(files_read) == 1
    assert [path.name for path in Path(new_path).parent.glob("*=*")] == [
        Path(old_path).name
    ]
    assert store.superseded() == [f"file:{old_path}"]
    assert tuples(store.read("table")) == [
        (key, "new" if key == 7 else "old") for key in range(500)
    ]


def test_appends_inserts_new_columns_and_deletes_preserve_layout(spark, store):
    store.commit({"table": Append(values(spark, (600, "appended"), (None, "no key")))})
    notes_df = create_local_df(
        spark, [(600, "a"), (700, "b")], "key bigint, note string"
    )
    store.commit({"table": upsert(notes_df, "key", insert=True)})
    store.commit(
        {
            "table": replace_keys(
                spark.range(1, 500).toDF("key"), values(spark, (2, "x"), (2, "y"))
            )
        }
    )
    assert tuples(store.read("table")) == [
        (None, "no key", None),
        (0, "old", None),
        (2, "x", None),
        (2, "y", None),
        (600, "appended", "a"),
        (700, None, "b"),
    ]


def test_empty_upsert_is_noop_and_table_can_be_emptied(spark, store):
    paths_before = store.locations("table")
    store.commit({"table": upsert(values(spark), "key")})
    assert store.locations("table") == paths_before
    store.commit({"table": replace_keys(spark.range(500).toDF("key"), values(spark))})
    assert tuples(store.read("table")) == []
    store.commit({"table": upsert(values(spark, (1, "again")), "key", insert=True)})
    assert tuples(store.read("table")) == [(1, "again")]


def test_table_is_repartitioned_when_partitions_exceed_target_size(spark, store):
    session = spark.newSession()
    session.conf.set(
        PARTITION_BYTES.setting, store.size_in_bytes("table") // (5 * MIN_PARTITIONS)
    )
    reopened_store = Store(session, None, store.folder)
    reopened_store.commit({"table": upsert(values(session, (7, "new")), "key")})
    assert (
        len(reopened_store.locations("table")) > 4 * MIN_PARTITIONS
        and reopened_store.read("table").count() == 500
    )


def test_update_by_non_partition_column_preserves_layout_and_moves_rekeyed_row(
    spark, store
):
    store.commit({"table": update_rows(values(spark, (7, "odd")), ["key"])})
    paths_before = set(store.locations("table"))
    store.commit({"table": update_rows(values(spark, (900, "odd")), ["value"])})
    assert len(paths_before - set(store.locations("table"))) == 1
    store.commit({"table": upsert(values(spark, (900, "found")), "key")})
    assert tuples(store.read("table")) == [
        (key, "old") for key in range(500) if key != 7
    ] + [(900, "found")]


def test_edit_rewrites_only_appended_directories_with_matching_rows(spark, tmp_path):
    store = Store(spark, None, str(tmp_path / "a store"))
    for key in (1, 2, None):
        store.commit({"a log": Append(values(spark, (key, "a"), (key, "b")))})
    first_dir, second_dir, third_dir = store.locations("a log")
    store.commit({"a log": delete_rows(values(spark, (1, "c"), (None, "a")))})
    assert store.locations("a log") == [first_dir, second_dir, third_dir]
    store.commit({"a log": delete_rows(values(spark, (2, "a"), (2, "a")))})
    store.commit(
        {"a log": replace_rows(values(spark, (3, "a")), values(spark, (3, "a")))}
    )
    assert store.locations("a log")[:2] == [
        first_dir,
        third_dir,
    ] and store.superseded() == [f"file:{second_dir}"]
    assert tuples(store.read("a log")) == [
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (3, "a"),
    ]


def test_hot_key_is_written_by_multiple_tasks_without_repartitioning_table(
    spark, store_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) value"
    )
    store = Store(session, None, store_dir)
    store.commit({"table": Partitioned(skewed_df, "key", 0)})
    assert (
        store.read("table")
        .filter("key = 0")
        .select("_metadata.file_path")
        .distinct()
        .count()
        >= 4
    )
    paths_before = set(store.locations("table"))
    session.conf.set(
        PARTITION_BYTES.setting, store.size_in_bytes("table") // MIN_PARTITIONS
    )
    store.commit({"table": upsert(values(session, (0, "new")), "key")})
    assert (
        len(paths_before - set(store.locations("table"))) == 1
        and store.read("table").count() == 60_000
    )
