"""Bucket the track tables so that joins between them avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.keyed import row_counts
from tracklake.plans.catalog.relations import (
    NAMED_LINKS_TABLE,
    link_sources,
    named_links,
)
from tracklake.session import get_parallelism
from tracklake.sources.layouts import Bucketed, estimate_partition_count
from tracklake.sources.store import Store

BUCKETED_TABLES = ["tracks", "track_audio", "artist_album_track"]


def bucket_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Bucket and sort the track, audio and link tables by ``track_id`` with one bucket count, and return row counts.

    Also writes ``named_links``, the links enriched with artist names and album titles. Later jobs on the store, in any
    session, read these tables through the Spark catalog, so ``track_features`` runs without a shuffle. A table that
    is modified afterwards falls back to unbucketed reads, so run this after the load jobs.
    """
    store = Store(spark, data_dir, store_dir)
    num_buckets = max(
        get_parallelism(spark),
        *[
            estimate_partition_count(spark, store.size_in_bytes(name))
            for name in BUCKETED_TABLES
        ],
    )
    store.commit(
        {
            name: Bucketed(store.read(name), "track_id", num_buckets)
            for name in BUCKETED_TABLES
        }
    )
    store.commit(
        {NAMED_LINKS_TABLE: Bucketed(named_links(store), "track_id", num_buckets)},
        {NAMED_LINKS_TABLE: link_sources(store)},
    )
    return row_counts(
        {name: store.read(name) for name in [*BUCKETED_TABLES, NAMED_LINKS_TABLE]},
        "table_name",
        "row_count",
    )
