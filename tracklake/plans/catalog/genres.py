"""Genre usage and track counts rolled up the genre hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.chains import find_ancestors
from tracklake.operators.keyed import stack
from tracklake.plans.catalog.relations import listed_genres
from tracklake.sources.store import Store


def _genre_lists(store: Store) -> DataFrame:
    """Count ``tracks`` per distinct genre list, since many tracks share one, then explode to one row per genre."""
    return listed_genres(
        store.read("tracks").groupBy("track_genre").agg(F.count("*").alias("tracks"))
    )


def genres_in_use(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count tracks per genre title, separately for its use as the ``main`` genre and as a ``listed`` genre."""
    store = Store(spark, data_dir, store_dir)
    genres = store.read("genres").select("genre_id", "genre_title").dropna()
    main_counts = (
        store.read("tracks")
        .groupBy(F.col("track_genre_top").alias("genre_title"))
        .agg(F.count("*").alias("tracks"))
    )
    listed_genres = (
        _genre_lists(store).join(genres, "genre_id").drop("genre_id").distinct()
    )
    counts_by_usage = {
        "main": main_counts.join(genres, "genre_title", "left_semi"),
        "listed": listed_genres.groupBy("genre_title").agg(
            F.sum("tracks").alias("tracks")
        ),
    }
    return stack(
        counts.select(
            F.lit(usage).alias("used_as"),
            "genre_title",
            F.col("tracks").alias("track_count"),
        )
        for usage, counts in counts_by_usage.items()
    )


def genre_tree_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each genre's root, depth, direct track count and distinct track count across its subtree.

    Ancestor traversal stops at unknown parents and cycles instead of failing the job.
    """
    store = Store(spark, data_dir, store_dir)
    nodes = store.read("genres").selectExpr(
        "genre_id AS node", "genre_parent_id AS parent"
    )
    ancestors = find_ancestors(nodes).withColumnRenamed("node", "genre_id")
    counts = (
        _genre_lists(store)
        .join(ancestors, "genre_id")
        .groupBy(F.col("ancestor").alias("genre_id"), "track_genre", "tracks")
        .agg((F.min("distance") == 0).alias("own"))
        .groupBy("genre_id")
        .agg(
            F.sum(F.when(F.col("own"), F.col("tracks"))).alias("own_tracks"),
            F.sum("tracks").alias("tree_tracks"),
        )
    )
    roots = ancestors.groupBy("genre_id").agg(
        F.max_by("ancestor", "distance").alias("root_id"),
        F.max("distance").alias("depth"),
    )
    return roots.join(counts, "genre_id", "left").fillna(
        0, ["own_tracks", "tree_tracks"]
    )
