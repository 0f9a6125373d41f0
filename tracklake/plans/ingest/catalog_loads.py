"""Load artists, albums, tracks, genres, links, licences and publishers from the delivered files.

These loaders are insert-only and idempotent: existing catalogue rows are never updated, and a rerun inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import flatten_list_text
from tracklake.functions.text import (
    blank_to_null,
    empty_to_null,
    null_word_to_null,
    strip_layout,
    strip_tags,
    trimmed,
    trimmed_or_null,
)
from tracklake.functions.values import (
    convert_columns,
    integer,
    iso_date,
    number,
    us_date,
)
from tracklake.operators.keyed import (
    flag_existing_keys,
    next_free_id,
    allow_skew_join,
    anti_join,
)
from tracklake.operators.ordering import first_per_group, last_per_group, serial_numbers
from tracklake.plans.ingest.loading import (
    DUPLICATE_OUTCOMES,
    LoadResult,
    Tables,
    get_applied_rows,
    decide_inserts,
    reject_unknown_tracks,
    reject_without_id,
    run_loader,
    with_load_date,
)
from tracklake.session import prepare_lookup, run_in_parallel
from tracklake.sources import extract_layout as layout
from tracklake.sources.extracts import FILE_ORDER, Extracts, map_cells
from tracklake.sources.schemas import LINK_KEY, TRACK_KEY
from tracklake.sources.store import Store

# Source-to-target column name mappings.
ARTIST_RENAMES = {
    "tags": "artist_tags",
    "artist_related_projects": "artist_related_project",
    "artist_associated_labels": "artist_associated_label",
}
TRACK_RENAMES = {
    "track_genres": "track_genre",
    "track_favorites": "track_favorite",
    "artist_id": "track_artist_id",
    "track_number": "track_disk_number",
}


def new_albums(extracts: Extracts, tables: Tables) -> LoadResult:
    rows = extracts.rows(layout.RAW_ALBUMS).withColumnRenamed("tags", "album_tags")
    typed = rows.withColumns(
        convert_columns(
            integer,
            "album_id",
            "album_comments",
            "album_tracks",
            "album_favorites",
            "album_listens",
        )
        | convert_columns(us_date, "album_date_released", "album_date_created")
        | convert_columns(
            null_word_to_null,
            "album_handle",
            "album_title",
            "album_type",
            "album_image_file",
            "album_tags",
        )
        | convert_columns(null_word_to_null, "album_engineer", "album_producer")
        | {"album_information": strip_layout(null_word_to_null("album_information"))}
    )
    rejection_reason = F.when(
        F.coalesce("album_comments", "album_listens").isNull(), "misaligned"
    )
    incoming = reject_without_id(typed, "album_id", rejection_reason).drop(
        "album_comments"
    )
    decisions = decide_inserts(incoming, ["album_id"], tables("albums"))
    return LoadResult(
        decisions, {"albums": with_load_date(get_applied_rows(decisions))}
    )


def new_artists(extracts: Extracts, tables: Tables) -> LoadResult:
    rows = extracts.rows(layout.RAW_ARTISTS).withColumnsRenamed(ARTIST_RENAMES)
    cleaned = map_cells(
        map_cells(rows, lambda cell: strip_tags(blank_to_null(cell))), null_word_to_null
    )
    typed = cleaned.withColumns(
        convert_columns(integer, "artist_id", "artist_favorites")
        | convert_columns(number, "artist_latitude", "artist_longitude")
        | convert_columns(us_date, "artist_active_year_begin", "artist_active_year_end")
    )
    decisions = decide_inserts(
        reject_without_id(typed, "artist_id"), ["artist_id"], tables("artists")
    )
    return LoadResult(decisions, {"artists": get_applied_rows(decisions)})


def new_tracks(extracts: Extracts, tables: Tables) -> LoadResult:
    rows = (
        extracts.rows(layout.TRACK_SHEET)
        .drop("album_id")
        .withColumnsRenamed(TRACK_RENAMES)
    )
    cleaned = map_cells(
        rows, lambda cell: empty_to_null(flatten_list_text(cell)), skip=["track_id"]
    )
    typed = cleaned.withColumns(
        convert_columns(
            integer,
            "track_id",
            "track_duration",
            "track_listens",
            "track_favorite",
            "track_artist_id",
        )
        | convert_columns(integer, "track_disk_number", "track_bit_rate")
        | convert_columns(number, "track_interest")
        | convert_columns(iso_date, "track_date_recorded", "track_date_created")
    )
    paths = extracts.rows(
        layout.RAW_TRACKS, ["track_id", "track_file", "track_image_file"]
    )
    new_track_paths = anti_join(
        paths.withColumns(convert_columns(integer, "track_id")),
        tables("tracks"),
        TRACK_KEY,
    )
    decisions, latest_paths = run_in_parallel(
        typed.sparkSession,
        [
            lambda: decide_inserts(
                reject_without_id(typed, "track_id"), TRACK_KEY, tables("tracks")
            ),
            lambda: prepare_lookup(
                last_per_group(new_track_paths, TRACK_KEY, FILE_ORDER).drop(*FILE_ORDER)
            ),
        ],
    )
    return LoadResult(
        decisions,
        {
            "tracks": with_load_date(
                get_applied_rows(decisions).join(latest_paths, TRACK_KEY, "left")
            )
        },
    )


def new_genres(extracts: Extracts, tables: Tables) -> LoadResult:
    genres = extracts.rows(layout.GENRE_LIST).select(
        *FILE_ORDER,
        integer("genre_id").alias("genre_id"),
        F.col("title").alias("genre_title"),
        integer("#tracks").alias("genre_tracks"),
        (~trimmed("top_level").eqNullSafe("0")).alias("top_level"),
    )
    join_keys = ["delivery_id", "genre_id"]
    details = extracts.rows(layout.GENRE_DETAILS).withColumns(
        convert_columns(integer, "genre_id", "genre_parent_id")
    )
    first_details = allow_skew_join(
        first_per_group(details, join_keys, ["record_no"]).drop("record_no"), join_keys
    )
    incoming = reject_without_id(
        genres.join(first_details, join_keys, "left"), "genre_id"
    )
    decisions = decide_inserts(incoming, ["genre_id"], tables("genres"))
    return LoadResult(decisions, {"genres": get_applied_rows(decisions)})


def new_links(extracts: Extracts, tables: Tables) -> LoadResult:
    rows = extracts.rows(layout.TRACK_SHEET, LINK_KEY).withColumns(
        convert_columns(integer, *LINK_KEY)
    )
    parents = ["album", "artist", "track"]
    for parent in parents:
        rows = flag_existing_keys(
            rows, tables(f"{parent}s"), [f"{parent}_id"], f"has_{parent}"
        )
    rejection_reason = F.coalesce(
        *[F.when(~F.col(f"has_{parent}"), f"unknown_{parent}") for parent in parents]
    )
    incoming = rows.select(*FILE_ORDER, *LINK_KEY, rejection_reason.alias("rejection"))
    stored = tables("artist_album_track")
    decisions = decide_inserts(
        incoming, LINK_KEY, None if stored is None else stored.distinct()
    )
    return LoadResult(decisions, {"artist_album_track": get_applied_rows(decisions)})


def new_licenses(extracts: Extracts, tables: Tables) -> LoadResult:
    rows = extracts.rows(
        layout.RAW_TRACKS,
        ["track_id", "license_parent_id", "license_title", "license_url"],
    )
    incoming = reject_unknown_tracks(
        rows.withColumns(convert_columns(integer, "track_id", "license_parent_id")),
        tables,
    )
    stored = tables("licenses")
    decisions = decide_inserts(incoming, FILE_ORDER, stored)
    first_id = next_free_id("license_id", stored)
    licenses = serial_numbers(
        get_applied_rows(decisions, keep_origin=True),
        FILE_ORDER,
        "license_id",
        first_id,
    )
    return LoadResult(decisions, {"licenses": licenses})


def new_publishers(extracts: Extracts, tables: Tables) -> LoadResult:
    rows = extracts.rows(
        layout.RAW_TRACKS,
        {"publisher_id": "track_id", "publisher_name": "track_publisher"},
    )
    typed = rows.withColumns(
        convert_columns(integer, "publisher_id")
        | convert_columns(trimmed_or_null, "publisher_name")
    )
    incoming = reject_without_id(
        typed, "publisher_id", F.when(F.col("publisher_name").isNull(), "no_publisher")
    )
    decisions = decide_inserts(incoming, ["publisher_id"], tables("publishers"))
    return LoadResult(decisions, {"publishers": get_applied_rows(decisions)})


def load_albums(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert and return new albums, using the first correctly aligned row for each album.

    A row is considered aligned if its comment or listen count is an integer. Layout markup is stripped from descriptions.
    """
    result = run_loader(
        Store(spark, data_dir, store_dir),
        "load_albums",
        [layout.RAW_ALBUMS],
        new_albums,
    )
    return result.tables["albums"].select(
        "album_id",
        "album_handle",
        "album_title",
        "album_type",
        "album_image_file",
        "album_tags",
        "album_engineer",
        "album_producer",
        "album_tracks",
        "album_favorites",
        "album_listens",
        "album_date_released",
        "album_date_created",
    )


def load_artists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert and return new artists, using the first row for each artist with markup tags stripped."""
    result = run_loader(
        Store(spark, data_dir, store_dir),
        "load_artists",
        [layout.RAW_ARTISTS],
        new_artists,
    )
    return result.tables["artists"].select(
        "artist_id",
        "artist_name",
        "artist_bio",
        "artist_related_project",
        "artist_image_file",
        "artist_tags",
        "artist_location",
        "artist_website",
        "artist_associated_label",
        "artist_favorites",
        "artist_active_year_begin",
        "artist_active_year_end",
        "artist_latitude",
        "artist_longitude",
    )


def load_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert and return new tracks, using the first row for each track in the track sheet.

    The sheet has no audio or image paths; those come from the track's last row in the raw track file.
    """
    files = [layout.TRACK_SHEET, layout.RAW_TRACKS]
    result = run_loader(
        Store(spark, data_dir, store_dir), "load_tracks", files, new_tracks
    )
    return result.tables["tracks"].select(
        "track_id",
        "track_title",
        "track_genre_top",
        "track_genre",
        "track_composer",
        "track_lyricist",
        "track_tags",
        "track_language_code",
        "track_file",
        "track_image_file",
        "track_duration",
        "track_listens",
        "track_favorite",
        "track_artist_id",
        "track_disk_number",
        "track_bit_rate",
        "track_interest",
        "track_date_recorded",
        "track_date_created",
    )


def load_genres(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert and return new genres, each enriched with its first details row from the same delivery."""
    files = [layout.GENRE_LIST, layout.GENRE_DETAILS]
    result = run_loader(
        Store(spark, data_dir, store_dir), "load_genres", files, new_genres
    )
    return result.tables["genres"].select(
        "genre_id",
        "genre_parent_id",
        "genre_tracks",
        "genre_title",
        "genre_handle",
        "genre_color",
        "top_level",
    )


def load_track_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new artist-album-track links from the track sheet, and return every row with its outcome.

    A row with several unknown ids reports only the first, checked in the order album, artist, track.
    """
    result = run_loader(
        Store(spark, data_dir, store_dir),
        "load_track_links",
        [layout.TRACK_SHEET],
        new_links,
    )
    return result.decided.replace(DUPLICATE_OUTCOMES, "present", "outcome")


def load_licenses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert a licence for each raw track row of a known track, assigning ids in file order, and return the new rows."""
    result = run_loader(
        Store(spark, data_dir, store_dir),
        "load_licenses",
        [layout.RAW_TRACKS],
        new_licenses,
    )
    return result.tables["licenses"].select(
        *FILE_ORDER,
        "license_id",
        "track_id",
        "license_parent_id",
        "license_title",
        "license_url",
    )


def load_publishers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the first publisher listed for each track, keyed by the track id, and return the new rows."""
    result = run_loader(
        Store(spark, data_dir, store_dir),
        "load_publishers",
        [layout.RAW_TRACKS],
        new_publishers,
    )
    return result.tables["publishers"]
