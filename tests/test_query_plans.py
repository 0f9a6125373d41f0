"""Tests on physical plans, to catch performance problems that result checks would miss."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.snapshots import tuples
from tracklake import Store, jobs
from tracklake.operators.keyed import salted_join
from tracklake.plans.ingest.loading import current_tables, reject_unknown_tracks
from tracklake.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tracklake.sources.extracts import Extracts


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "related_albums",
        "nearest_listener_tracks",
        "search_albums",
        "genre_share_by_decade",
    ],
)
def test_final_stage_has_no_nested_loop_join_or_row_udf(spark, odd_dir, plan_of, name):
    plan = plan_of(getattr(jobs, name)(spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_top_titles_prunes_columns_and_applies_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(jobs.top_titles_by_main_genre(spark, odd_dir))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 4
    assert "row_number(), 5, Partial" in plan


def test_file_filter_is_pushed_down_and_records_are_parsed_once(
    spark, odd_dir, plan_of
):
    extracts = Extracts(Store(spark, odd_dir).read("extract_records"), "genres.csv")
    plan = plan_of(extracts.rows("genres.csv").filter("title = 'Polka'"))
    assert "EqualTo(file_name,genres.csv)" in plan
    assert plan.count("regexp_extract_all") == 1


def test_salted_join_splits_hot_playlist_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS.setting, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    entries_df = session.range(6000).selectExpr(
        "if(id < 4000, 0, id) AS playlist_id", "id AS track_id"
    )
    joined_df = salted_join(
        entries_df, session.range(5000).toDF("playlist_id"), ["playlist_id"], "track_id"
    )
    rows = tuples(joined_df.select("track_id", F.spark_partition_id()))
    assert [track_id for track_id, _ in rows] == list(range(5000))
    assert max(Counter(partition_id for _, partition_id in rows[:4000]).values()) < 2000


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "SortMergeJoin"), (10_000_000, "BroadcastHashJoin")]
)
def test_loaders_broadcast_table_keys_only_below_size_limit(
    spark, sample_dir, plan_of, limit, join
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.setting, limit)
    validated_df = reject_unknown_tracks(
        session.range(9).toDF("track_id"), current_tables(Store(session, sample_dir))
    )
    assert join in plan_of(validated_df)
