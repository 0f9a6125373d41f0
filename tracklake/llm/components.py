"""Connected components for graphs of any size, computed with iterative joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import Batches, rebatch, map_batches
from tracklake.operators.keyed import allow_skew_join
from tracklake.session import materialize_with_metrics

_EDGES_PER_BATCH = 1 << 19


def spanning_links(edges: DataFrame) -> DataFrame:
    """Reduce each batch of edges (``node`` to a smaller ``parent``) to a spanning forest, without a shuffle."""

    def reduce_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _EDGES_PER_BATCH):
            nodes, endpoints = np.unique(
                np.array([column.to_numpy() for column in batch.columns]),
                return_inverse=True,
            )
            parents = nodes[_min_reachable_nodes(len(nodes), endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
            )

    return map_batches(
        edges.select("node", "parent"), reduce_edges, "node long, parent long"
    )


def _min_reachable_nodes(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    parents = np.arange(num_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``parent``. Root nodes get no row.

    ``edges`` must be materialized and point from a ``node`` to a smaller ``parent``. In each iteration, a node keeps
    its smallest parent, links its other parents to that one, and jumps to its grandparent, which halves every path.
    A node's edges are never collected into one list, and the joins can split a skewed, high-degree node.
    """
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        needs_relink = F.col("parent") != F.col("lowest")
        updated_edges = (
            edges.join(allow_skew_join(min_parents, ["node"]), "node")
            .join(
                allow_skew_join(min_parents.toDF("parent", "grandparent"), ["parent"]),
                "parent",
                "left",
            )
            .select(
                F.when(needs_relink, F.col("parent"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.when(needs_relink, F.col("lowest"))
                .otherwise(F.coalesce("grandparent", "parent"))
                .alias("parent"),
                (needs_relink | F.col("grandparent").isNotNull()).alias("moved"),
            )
            .groupBy("node", "parent")
            .agg(F.bool_or("moved").alias("moved"))
        )
        materialized_df, metrics = materialize_with_metrics(
            updated_edges, as_table=True, moved=F.count_if("moved")
        )
        edges = materialized_df.drop("moved")
        if not metrics["moved"]:
            return edges
