"""Tests for operators that depend on row order within groups, using data skewed toward one hot key."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.snapshots import tuples
from tracklake.operators import ordering
from tracklake.operators.chains import find_ancestors, disjoint_spans
from tracklake.operators.counters import apply_effect, combine_effects, step_effects
from tracklake.operators.distributions import histogram, quartiles, value_counts
from tracklake.operators.keyed import allow_skew_join
from tracklake.session import create_local_df


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (
            rng.choice(["hot"] * 6 + [None, "a", "b", str(row_no)]),
            row_no,
            rng.choice([None, *range(-5, 6)]),
        )
        for row_no in range(1800)
    ]


def make_df(spark, rows):
    return create_local_df(
        spark, rows, "key string, no bigint, value bigint"
    ).repartition(3)


def test_running_aggregates_and_row_numbers_match_sequential_reference(any_spark, rows):
    values_by_key, expected = defaultdict(list), []
    for key, row_no, value in rows:
        prior_values = [prior for prior in values_by_key[key] if prior is not None]
        values_by_key[key].append(value)
        expected.append(
            (
                row_no,
                sum(prior_values),
                min(prior_values, default=None),
                max(prior_values, default=None),
                len(values_by_key[key]),
            )
        )
    aggregates = {
        "sum": ordering.sum_before("value"),
        "min": ordering.min_before("value"),
        "max": ordering.max_before("value"),
    }
    result_df = ordering.number_rows(
        ordering.with_running_aggregates(
            make_df(any_spark, rows), ["key"], ["no"], aggregates
        ),
        ["key"],
        ["no"],
        total="all",
    )
    assert tuples(result_df, "no", "sum", "min", "max", "place") == expected
    assert dict(tuples(result_df, "key", "all")) == {
        key: len(values) for key, values in values_by_key.items()
    }


def test_row_numbering_splits_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.tracklake.maxGroupRows", 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    numbered_df = ordering.number_rows(
        session.range(8000).withColumn("key", F.col("id") * 0), ["key"], ["id"]
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("place")
    )
    assert max(size for _, size, _ in partition_stats_df.collect()) < 8000 / 8


@pytest.mark.parametrize("prepared", [False, True])
def test_join_to_aggregate_splits_hot_key_only_with_allow_skew_join(spark, prepared):
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(40_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, 1)")
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = skewed_df.join(
        allow_skew_join(counts_df, ["key"]) if prepared else counts_df, "key"
    )
    rows_per_task = Counter(
        joined_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert (max(rows_per_task.values()) < 10_000) == prepared


@pytest.mark.parametrize("limit", [2, 1001])
def test_top_rows_per_group(strained_spark, rows, limit):
    groups = defaultdict(list)
    for key, row_no, _ in reversed(rows):
        groups[key].append(row_no)
    expected = sorted(
        (row_no, rank)
        for group in groups.values()
        for rank, row_no in enumerate(group[:limit], 1)
    )
    assert (
        tuples(
            ordering.top_per_group(
                make_df(strained_spark, rows), ["key"], [F.desc("no")], limit
            ),
            "no",
            "place",
        )
        == expected
    )


def test_sequential_ids_are_contiguous_across_partitions(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = ordering.serial_numbers(
        make_df(session, rows), ["no"], "serial", start=7
    )
    assert tuples(numbered_df, "no", "serial") == [
        (row_no, row_no + 7) for _, row_no, _ in rows
    ]


@pytest.mark.parametrize("start", [-3, 0, 50])
def test_combined_effects_match_sequential_counter_updates(strained_spark, rows, start):
    counters = defaultdict(lambda: start)
    for key, _, value in rows:
        counters[key] = (
            counters[key] + 1 if value and value > 0 else max(counters[key] - 1, 0)
        )
    steps_df = step_effects(
        make_df(strained_spark, rows).withColumn(
            "up", F.expr("coalesce(value, 0) > 0")
        ),
        "up",
    )
    effects_df = combine_effects(steps_df, ["key"], ["no"]).withColumn(
        "start", F.lit(start)
    )
    assert dict(effects_df.select("key", apply_effect("start")).collect()) == counters


def test_quartiles_interpolate_like_numpy(any_spark, rows):
    quartile_rows = quartiles(
        value_counts(make_df(any_spark, rows).dropna(subset="key"), ["key"], "value"),
        ["key"],
    ).collect()
    assert {row["key"] for row in quartile_rows} == {
        key for key, _, value in rows if None not in (key, value)
    }
    for key, count, *estimates in quartile_rows:
        values = [
            value for group, _, value in rows if group == key and value is not None
        ]
        assert (count, estimates) == (
            len(values),
            np.quantile(values, [0.25, 0.5, 0.75]).tolist(),
        )


def test_histogram_of_constant_column_is_centered_on_its_value(spark):
    bins_df = histogram(spark.range(3), F.lit(10), bins=2, margin=0.5)
    assert tuples(bins_df) == [(1, 0, 9.5, 10.0, 10.0), (2, 3, 10.0, 10.5, 10.0)]


def test_find_ancestors_handles_long_chain_ending_in_cycle(spark):
    parents = {node: node + 1 for node in range(69)} | {
        69: 60,
        100: 100,
        101: 999,
        102: None,
    }
    expected = []
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(chain)
        ]
    assert tuples(
        find_ancestors(
            create_local_df(spark, parents.items(), "node bigint, parent bigint")
        )
    ) == sorted(expected)


@pytest.mark.parametrize("hot", [False, True])
def test_disjoint_spans_are_selected_greedily(spark, hot):
    rng = random.Random(0)
    spans = [
        (rng.choice("aab"), start, start + rng.randint(0, 6)) for start in range(300)
    ]
    last_end_by_key = defaultdict(lambda: -1)
    expected = []
    for key, start, end in spans:
        if start > last_end_by_key[key]:
            last_end_by_key[key] = end
            expected.append((key, start, end))
    selected_df = disjoint_spans(
        create_local_df(spark, spans, "key string, start bigint, end bigint"),
        ["key"],
        hot,
    )
    assert tuples(selected_df, "key", "start", "end") == sorted(expected)
