"""Pointer jumping over chains in which each node has at most one successor. Each pass doubles the distance covered."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.keyed import flag_existing_keys
from tracklake.operators.ordering import (
    has_skewed_group,
    min_before,
    with_running_aggregates,
)
from tracklake.session import materialize, materialize_with_metrics

_PASSES_PER_TABLE = 5


def _should_reset_size_estimate(iteration: int) -> bool:
    return iteration % _PASSES_PER_TABLE == _PASSES_PER_TABLE - 1


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links to return each ``node`` with every ``ancestor`` and its ``distance``.

    Each node is its own ancestor at distance 0. Traversal stops before a null, unknown or already visited parent.
    """
    known_nodes = nodes.select(F.col("node").alias("ancestor"))
    parents = nodes.selectExpr("node", "parent AS ancestor", "1L AS distance").join(
        known_nodes, "ancestor", "left_semi"
    )
    paths = nodes.selectExpr("node", "node AS ancestor", "0L AS distance").unionByName(
        parents
    )
    for iteration in count():
        shortest_paths = paths.groupBy("node", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        paths, metrics = materialize_with_metrics(
            shortest_paths,
            _should_reset_size_estimate(iteration),
            longest=F.max("distance"),
        )
        jump_distance = 2**iteration
        if (metrics["longest"] or 0) < jump_distance:
            return paths
        frontier = paths.filter(F.col("distance") == jump_distance).selectExpr(
            "node", "ancestor AS via"
        )
        extensions = paths.select(
            F.col("node").alias("via"),
            "ancestor",
            (F.col("distance") + jump_distance).alias("distance"),
        )
        paths = paths.unionByName(frontier.join(extensions, "via").drop("via"))


def disjoint_spans(
    spans: DataFrame, keys: Sequence[str], hot: bool | None = None
) -> DataFrame:
    """Greedily select non-overlapping spans per group: the first, then the next to start after its ``end``, and so on.

    ``start`` must be unique within a group. Unless a group is skewed (``hot``), each is small enough to scan in order.
    """
    if hot is not False:
        spans = materialize(spans)
        if hot or has_skewed_group(spans, keys):
            return _find_reachable_nodes(
                _link_spans(spans, keys), keys
            ).withColumnRenamed("node", "start")

    # Track the selection as one character per span; a growing array would be copied element by element.
    def scan_span(acc: Column, span: Column) -> Column:
        is_disjoint = F.coalesce(span["start"] > acc["until"], F.lit(True))
        return F.struct(
            F.when(is_disjoint, span["end"]).otherwise(acc["until"]).alias("until"),
            F.concat(acc["taken"], F.when(is_disjoint, "y").otherwise("n")).alias(
                "taken"
            ),
        )

    initial_state = F.struct(
        F.lit(None).cast("bigint").alias("until"), F.lit("").alias("taken")
    )
    selection_flags = F.split(
        F.aggregate("span", initial_state, scan_span)["taken"], ""
    ).alias("taken")
    sorted_spans = spans.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("span")
    )
    flagged = sorted_spans.select(
        *keys, F.inline(F.arrays_zip("span", selection_flags))
    )
    return flagged.filter(F.col("taken") == "y").select(*keys, "span.*")


def _link_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each span (``node``) to the ``next`` one starting after its end; mark each group's first as ``reached``."""
    with_prior_start = with_running_aggregates(
        spans, keys, ["start"], {"earlier": min_before("start")}, hot=True
    )
    endpoints = with_prior_start.withColumn("is_end", F.explode(F.lit([False, True])))
    reverse_order = [
        F.when(F.col("is_end"), F.col("end")).otherwise(F.col("start")).desc(),
        F.desc("is_end"),
    ]
    linked = with_running_aggregates(
        endpoints,
        keys,
        reverse_order,
        {"next": min_before(F.when(~F.col("is_end"), F.col("start")))},
        hot=True,
    )
    return linked.filter("is_end").selectExpr(
        *keys, "start AS node", "end", "next", "earlier IS NULL AS reached"
    )


def _find_reachable_nodes(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nodes reachable from the node marked ``reached`` in each group."""
    is_active = F.col("reached") & F.col("next").isNotNull()
    for iteration in count():
        nodes, metrics = materialize_with_metrics(
            nodes,
            _should_reset_size_estimate(iteration),
            going_on=F.count_if(is_active),
        )
        if not metrics["going_on"]:
            return nodes.filter("reached").drop("reached", "next")
        frontier = nodes.filter(is_active).select(*keys, F.col("next").alias("node"))
        jump_pointers = nodes.select(
            *keys, F.col("node").alias("next"), F.col("next").alias("_after_next")
        )
        nodes = (
            flag_existing_keys(nodes, frontier, [*keys, "node"], "_landed")
            .join(jump_pointers, [*keys, "next"], "left")
            .withColumns(
                {
                    "reached": F.col("reached") | F.col("_landed"),
                    "next": F.col("_after_next"),
                }
            )
            .drop("_landed", "_after_next")
        )
