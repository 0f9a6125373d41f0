"""Denormalized views with one row per track, album, artist or user.

Link tables are aggregated by join key before joining, so the joins never fan out. The four feature views
are registered under their names as temporary views, and also persisted as tables when a store directory is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import (
    collect_in_order,
    empty_if_null,
    id_list,
    list_items,
    semicolon_list,
)
from tracklake.functions.values import convert_columns, nan_to_null, number
from tracklake.operators.keyed import stack, with_counts
from tracklake.plans.catalog.relations import (
    get_artist_names_by,
    has_favorites,
    listed_genres,
    named_links,
    track_credits,
)
from tracklake.sources.schemas import (
    ARTIST_RANKS,
    ARTIST_SCORES,
    AUDIO_FEATURES,
    SONG_RANKS,
    SONG_SCORES,
)
from tracklake.sources.store import Store

ARTIST_PAGE_COLUMNS = ["artist_bio", "artist_website", "artist_image_file"]
COUNTED_ROLES = ["admin", "super_admin", "banned"]
# Display name column for each type of favorite.
FAVORITE_LABEL_COLUMNS = {
    "track": "track_title",
    "artist": "artist_name",
    "genre": "genre_title",
}


def _build_track_view(store: Store) -> DataFrame:
    return (
        store.read("tracks")
        .join(track_credits(store), "track_id", "left")
        .join(store.read("track_audio").drop("audio_vector"), "track_id", "left")
        .withColumns(
            convert_columns(number, *AUDIO_FEATURES)
            | convert_columns(nan_to_null, "track_interest", *SONG_SCORES, *SONG_RANKS)
        )
    )


def _build_album_view(store: Store) -> DataFrame:
    return (
        store.read("albums")
        .join(get_artist_names_by(store, "album_id"), "album_id", "left")
        .select(
            "album_id",
            "album_tracks",
            "album_listens",
            "album_favorites",
            "album_title",
            "album_type",
            "album_image_file",
            "album_tags",
            "artist_names",
            "album_date_released",
        )
    )


def _build_artist_view(store: Store) -> DataFrame:
    artist_tracks = (
        store.read("artist_album_track").select("artist_id", "track_id").distinct()
    )
    return with_counts(
        store.read("artists"), artist_tracks, ["artist_id"], "track_count"
    ).select(
        "artist_id",
        "artist_favorites",
        "track_count",
        "artist_name",
        "artist_tags",
        "artist_location",
        "artist_associated_label",
        "artist_active_year_begin",
        "artist_active_year_end",
        *[nan_to_null(name).alias(name) for name in ARTIST_SCORES + ARTIST_RANKS],
        *ARTIST_PAGE_COLUMNS,
    )


def _build_user_view(store: Store) -> DataFrame:
    return store.read("accounts").select(
        "user_id",
        "user_age",
        "user_location",
        has_favorites().alias("has_favorites"),
        *[
            id_list(f"favorite_{kind}s").alias(f"{kind}_ids")
            for kind in FAVORITE_LABEL_COLUMNS
        ],
        semicolon_list("user_favorite_genre").alias("genre_titles"),
        list_items("user_favorite_language").alias("languages"),
        list_items("user_favorite_hour").alias("hours"),
    )


FEATURE_VIEWS = {
    "track_features": _build_track_view,
    "album_features": _build_album_view,
    "artist_features": _build_artist_view,
    "user_features": _build_user_view,
}


def _publish_view(
    view_name: str, spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    store = Store(spark, data_dir, store_dir)
    view = FEATURE_VIEWS[view_name](store)
    if store_dir is not None:
        store.commit({view_name: view})
        view = store.read(view_name)
    view.createOrReplaceTempView(view_name)
    return view


def track_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each track with its albums, artists, audio features and scores. The view also has all track columns."""
    return _publish_view("track_features", spark, data_dir, store_dir).select(
        "track_id",
        "track_duration",
        "track_listens",
        "track_favorite",
        "track_title",
        "track_genre_top",
        "album_ids",
        "album_titles",
        "artist_ids",
        "artist_names",
        "track_interest",
        *AUDIO_FEATURES,
        *SONG_SCORES,
        *SONG_RANKS,
    )


def album_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each album with the names of its credited artists."""
    return _publish_view("album_features", spark, data_dir, store_dir)


def artist_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each artist with scores, ranks and the number of distinct credited tracks.

    The published view also includes the profile page columns: biography, website and image.
    """
    return _publish_view("artist_features", spark, data_dir, store_dir).drop(
        *ARTIST_PAGE_COLUMNS
    )


def user_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's profile and favorites, with string-encoded lists parsed into arrays."""
    return _publish_view("user_features", spark, data_dir, store_dir)


def account_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the admin view of each account: contact details, status, playlist count and whether it has favorites."""
    store = Store(spark, data_dir, store_dir)
    return with_counts(
        store.read("accounts"), store.read("playlists"), ["user_id"], "playlist_count"
    ).select(
        "user_id",
        "user_firstname",
        "user_lastname",
        "user_mail",
        "user_phonenumber",
        "user_age",
        "user_gender",
        "user_location",
        "user_status",
        "user_year_created",
        "playlist_count",
        has_favorites().alias("has_favorites"),
    )


def track_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each track's detail page data: genre titles, plus the linked album and artist with the lowest IDs."""
    store = Store(spark, data_dir, store_dir)
    tracks = store.read("tracks")
    genre_titles = (
        listed_genres(tracks)
        .join(store.read("genres").dropna(subset="genre_title"), "genre_id")
        .groupBy("track_id")
        .agg(collect_in_order("genre_title", "genre_id").alias("genre_titles"))
    )
    min_link_ids = (
        named_links(store)
        .groupBy("track_id")
        .agg(*[F.min(key).alias(key) for key in ("album_id", "artist_id")])
    )
    track_credits = min_link_ids.join(store.read("albums"), "album_id", "left").join(
        store.read("artists"), "artist_id", "left"
    )
    return (
        tracks.join(track_credits, "track_id", "left")
        .join(genre_titles, "track_id", "left")
        .select(
            "track_id",
            "album_id",
            "artist_id",
            "artist_favorites",
            "track_title",
            "album_title",
            "album_type",
            "artist_name",
            "artist_location",
            "album_date_released",
            empty_if_null("genre_titles").alias("genre_titles"),
        )
    )


def resolve_favorites(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's favorites as IDs and as titles or names, in the order they were saved.

    Duplicates, unknown IDs and IDs without a name are dropped, so IDs and names align by position.
    """
    store = Store(spark, data_dir, store_dir)
    users_with_favorites = store.read("accounts").filter(has_favorites())
    labeled_favorites = stack(
        users_with_favorites.select(
            "user_id",
            F.posexplode(F.array_distinct(id_list(f"favorite_{kind}s"))).alias(
                "position", "id"
            ),
        )
        .join(
            store.read(f"{kind}s")
            .selectExpr(f"{kind}_id AS id", f"{label} AS label")
            .dropna(),
            "id",
        )
        .withColumn("kind", F.lit(kind))
        for kind, label in FAVORITE_LABEL_COLUMNS.items()
    )
    id_aggs, label_aggs = [], []
    for kind, label in FAVORITE_LABEL_COLUMNS.items():
        entries = collect_in_order(
            F.struct("id", "label"), "position", where=F.col("kind") == kind
        )
        id_aggs.append(entries["id"].alias(f"{kind}_ids"))
        label_aggs.append(
            F.when(F.size(entries) > 0, F.array_join(entries["label"], ", ")).alias(
                f"{label}s"
            )
        )
    return (
        stack([labeled_favorites, users_with_favorites.select("user_id")])
        .groupBy("user_id")
        .agg(*id_aggs, *label_aggs)
    )


def platform_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one row of totals: users by role, catalog entries, playlists, and tracks with an audio vector."""
    store = Store(spark, data_dir, store_dir)
    tables = {
        kind: store.read(f"{kind}s")
        for kind in ("track", "album", "artist", "playlist", "genre")
    }
    tables["vector"] = (
        store.read("track_audio")
        .dropna(subset="audio_vector")
        .join(tables["track"], "track_id")
    )
    users = store.read("accounts").select(F.lit("user").alias("kind"), "user_status")
    entities = stack(
        [
            users,
            *[
                table.select(F.lit(kind).alias("kind"))
                for kind, table in tables.items()
            ],
        ]
    )
    totals = entities.agg(
        F.count_if(F.col("kind") == "user").alias("user_count"),
        *[
            F.count_if(F.col("user_status") == role).alias(f"{role}_count")
            for role in COUNTED_ROLES
        ],
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in tables],
    )
    vector_percent = F.try_divide(F.col("vector_count") * 100.0, "track_count")
    return totals.withColumn("vector_percent", F.coalesce(vector_percent, F.lit(0.0)))
