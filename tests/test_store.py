import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.snapshots import tuples, write_snapshot
from tracklake.session import prepare_lookup, new_scratch_dir, create_local_df
from tracklake.sources.store import Append, Csv, Store


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_snapshot(tmp_path / "data", genres=[{"genre_id": 1}])


def genres(spark, *genre_ids):
    return create_local_df(spark, zip(genre_ids), "genre_id bigint")


def test_append_preserves_snapshot_rows_and_later_appends_write_only_new_rows(
    spark, data_dir, store_dir
):
    store = Store(spark, data_dir, store_dir)
    store.commit({"genres": Append(genres(spark, 2))})
    store.commit(
        {"genres": Append(genres(spark, 3).withColumn("note", F.lit("new")))},
        marks={"done": 2},
    )

    reopened_store = Store(spark, None, store_dir)
    assert tuples(reopened_store.read("genres"), "genre_id", "note") == [
        (1, None),
        (2, None),
        (3, "new"),
    ]
    assert spark.read.parquet(reopened_store.locations("genres")[-1]).count() == 1
    assert reopened_store.mark("done") == 2
    assert Store(spark, data_dir).read("genres").count() == 1


def test_failed_commit_leaves_all_tables_unchanged(spark, data_dir, store_dir):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("x")
    )
    with pytest.raises(Exception, match="disk full"):
        Store(spark, data_dir, store_dir).commit(
            {"genres": genres(spark, 9), "other": failing_df}
        )
    reopened_store = Store(spark, data_dir, store_dir)
    assert reopened_store.written_tables() == []
    assert tuples(reopened_store.read("genres"), "genre_id") == [(1,)]


def test_overwrite_keeps_existing_readers_valid_and_lists_superseded_paths(
    spark, data_dir, store_dir
):
    store = Store(spark, data_dir, store_dir)
    store.commit({"genres": genres(spark, 5)})
    previous_df, (previous_dir,) = store.read("genres"), store.locations("genres")
    store.commit({"genres": previous_df.withColumn("genre_id", F.col("genre_id") + 1)})
    assert (tuples(previous_df), tuples(store.read("genres"))) == ([(5,)], [(6,)])
    assert store.superseded() == [f"file:{previous_dir}"]


def test_commit_from_stale_writer_fails(spark, data_dir, store_dir):
    first_writer = Store(spark, data_dir, store_dir)
    second_writer = Store(spark, data_dir, store_dir)
    first_writer.commit({"genres": genres(spark, 2)})
    with pytest.raises(FileExistsError):
        second_writer.commit({"genres": genres(spark, 3)})


def test_unknown_tables_raise_and_declared_tables_start_empty(spark):
    store = Store(spark, None)
    assert store.read("tracks").count() == 0
    assert store.find("licenses") is None
    with pytest.raises(KeyError, match="licenses"):
        store.read("licenses")


def test_append_to_empty_table_preserves_declared_schema(spark):
    store = Store(spark, None)
    declared_schema = store.read("genres").schema
    store.commit({"genres": Append(genres(spark, 1))})
    assert store.read("genres").schema == declared_schema


def test_csv_round_trips_arbitrary_text(spark, store_dir):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a\",\\\n\r\t #'é🎸\xa0\u2028\ufeff", k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (row_no, text, text[::-1])
        for row_no, text in enumerate([*texts, "x" * 100_000, "NULL", '""'])
    ]
    store = Store(spark, None, store_dir)
    store.commit(
        {
            "texts": Csv(
                create_local_df(spark, rows, "no bigint, middle string, last string")
            )
        }
    )
    assert tuples(store.read("texts")) == rows


def make_fake_cluster_session(settings):
    """Return a mock cluster session whose configuration is fixed at startup."""
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(conf=settings, sparkContext=spark_context)


def test_scratch_tables_and_checkpoints_use_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_dir(session, "store").startswith("hdfs:///shared/store-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_fake_cluster_session({}), "store")


def test_lookup_is_broadcast_only_below_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.tracklake.maxBroadcastBytes", 10_000)
    for width, expect_broadcast in [(10, True), (2000, False)]:
        lookup_df = prepare_lookup(
            session.range(10).withColumn("notes", F.array(F.repeat(F.lit("x"), width)))
        )
        session.range(100).join(lookup_df, "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
