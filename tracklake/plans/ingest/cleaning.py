"""Cleaners that each read one type of extract file and write it as clean CSV with a single header row.

Rows keep their ``delivery_id`` and ``record_no``. Duplicates are preserved because the loaders handle
deduplication. Alongside its output ``<name>``, a job writes ``<name>_rejects`` (unparseable records) and
``<name>_files`` (record counts and header problems per file). A rerun overwrites all three.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import flatten_list_text
from tracklake.functions.text import (
    ascii_folded,
    blank_to_null,
    null_to_empty,
    strip_innermost_tags,
    strip_layout,
    strip_tags,
    trimmed,
)
from tracklake.functions.values import integer, number, whole_part
from tracklake.operators.keyed import row_counts
from tracklake.session import run_in_parallel, create_local_df
from tracklake.sources import extract_layout as layout
from tracklake.sources.extracts import (
    FILE_ORDER,
    Extracts,
    TooManyColumns,
    cell_column,
    map_cells,
)
from tracklake.sources.schemas import AUDIO_FEATURES
from tracklake.sources.store import Changes, Csv, Store

NO_ANSWER = "no_answer"
DROPPED_ANSWER_COLUMNS = ["received", "consent", "location", "remark"]


def cleaned_albums(extracts: Extracts) -> DataFrame:
    has_integer_count = (
        integer("album_comments").isNotNull() | integer("album_listens").isNotNull()
    )
    has_non_numeric_id = F.col("album_id").isNotNull() & number("album_id").isNull()
    aligned_df = extracts.whole_rows(layout.RAW_ALBUMS).filter(
        has_integer_count | has_non_numeric_id
    )
    return aligned_df.withColumn("album_information", strip_layout("album_information"))


def cleaned_artists(extracts: Extracts) -> DataFrame:
    return map_cells(
        extracts.whole_rows(layout.RAW_ARTISTS),
        lambda cell: strip_tags(blank_to_null(cell)),
    )


def cleaned_raw_tracks(extracts: Extracts) -> DataFrame:
    return map_cells(
        extracts.whole_rows(layout.RAW_TRACKS),
        lambda cell: strip_innermost_tags(blank_to_null(cell)),
    )


def strict_raw_tracks(extracts: Extracts) -> DataFrame:
    df = map_cells(
        extracts.whole_rows(layout.RAW_TRACKS),
        lambda cell: F.nullif(cell, F.lit("nan")),
    )
    return df.withColumn("album_id", F.coalesce(whole_part("album_id"), F.lit(0)))


def cleaned_track_sheet(extracts: Extracts) -> DataFrame:
    df = extracts.whole_rows(layout.TRACK_SHEET).withColumn(
        "track_id", integer("track_id")
    )
    return map_cells(df.dropna(subset="track_id"), flatten_list_text, skip=["track_id"])


def cleaned_genres(extracts: Extracts) -> DataFrame:
    genres_df = extracts.rows(layout.GENRE_LIST).withColumn(
        "genre_id", integer("genre_id")
    )
    details_df = extracts.rows(layout.GENRE_DETAILS).withColumn(
        "genre_id", integer("genre_id")
    )
    details_df = details_df.withColumnRenamed("record_no", "detail_record_no")
    joined_df = genres_df.join(details_df, ["delivery_id", "genre_id"], "left")
    return joined_df.withColumnRenamed("#tracks", "declared_tracks").select(
        *FILE_ORDER,
        "detail_record_no",
        "genre_id",
        "title",
        "top_level",
        "declared_tracks",
        "genre_parent_id",
        "genre_handle",
        "genre_color",
    )


def cleaned_questionnaire(extracts: Extracts) -> DataFrame:
    answers_df = extracts.rows_by_position(
        layout.QUESTIONNAIRE, layout.QUESTIONNAIRE_COLUMNS
    ).drop(*DROPPED_ANSWER_COLUMNS)
    return map_cells(
        answers_df,
        lambda cell: ascii_folded(F.coalesce(F.lower(trimmed(cell)), F.lit(NO_ANSWER))),
    )


def cleaned_audio_analysis(extracts: Extracts) -> DataFrame:
    metadata_columns = [
        F.col("header_records").alias("_header_records"),
        F.size(F.array_compact("cells")).cast("bigint").alias("_filled_cells"),
    ]
    return extracts.whole_rows(layout.AUDIO_ANALYSIS, extra=metadata_columns)


def cleaned_audio_vectors(extracts: Extracts) -> DataFrame:
    df = analysis_values(extracts, AUDIO_FEATURES, temporal="audio_vector")
    return df.dropna(subset=["track_id", *AUDIO_FEATURES])


def analysis_values(
    extracts: Extracts, names: list[str], temporal: str | None = None
) -> DataFrame:
    """Return typed audio analysis rows: track_id, the ``names`` columns and an optional ``temporal`` array column."""
    columns = {
        "track_id": "track_id",
        **{name: layout.ANALYSIS_COLUMNS[name] for name in names},
    }
    array_columns = {temporal: layout.ANALYSIS_TEMPORAL_COLUMNS} if temporal else {}
    casts = {"track_id": integer("track_id"), **{name: number(name) for name in names}}
    df = extracts.rows(layout.AUDIO_ANALYSIS, columns, array_columns)
    return df.withColumns(
        casts | {name: F.transform(name, number) for name in array_columns}
    )


def _as_is(name: str, rows: DataFrame, **options) -> Changes:
    return {name: Csv(rows, options)}


def _with_track_columns(name: str, rows: DataFrame) -> Changes:
    track_columns = [
        cell_column(column) for column in rows.columns if column.startswith("track_")
    ]
    return {name: Csv(rows), f"{name}_only": Csv(rows.select(*track_columns))}


def _to_questionnaire_csv(name: str, rows: DataFrame) -> Changes:
    return {name: Csv(rows.drop(*FILE_ORDER))}


def _to_audio_analysis_csv(name: str, rows: DataFrame) -> Changes:
    return {name: Csv(rows.drop("_header_records", "_filled_cells"))}


def _to_audio_vector_csv(name: str, rows: DataFrame) -> Changes:
    return {name: Csv(rows.withColumn("audio_vector", F.to_json("audio_vector")))}


@dataclass(frozen=True)
class Cleaner:
    """Defines how one output is cleaned and exported. The first entry in ``files`` is its primary source."""

    output: str
    files: list[str]
    clean: Callable[[Extracts], DataFrame]
    export: Callable[[str, DataFrame], Changes] = _as_is

    @property
    def table(self) -> str:
        return f"clean_{self.output}"

    def run(self, store: Store) -> DataFrame:
        extracts = Extracts(store.read("extract_records"), *self.files, reused=True)
        cleaned_df = self.clean(extracts)
        store.commit(
            self.export(self.table, cleaned_df)
            | build_read_report(self.table, extracts)
        )
        return cleaned_df


ALBUMS_CLEANER = Cleaner("albums", [layout.RAW_ALBUMS], cleaned_albums)
ARTISTS_CLEANER = Cleaner(
    "artists", [layout.RAW_ARTISTS], cleaned_artists, partial(_as_is, null_text="NULL")
)
RAW_TRACKS_CLEANER = Cleaner(
    "raw_tracks",
    [layout.RAW_TRACKS],
    cleaned_raw_tracks,
    partial(_as_is, null_text="NULL"),
)
STRICT_RAW_TRACKS_CLEANER = Cleaner(
    "strict_raw_tracks", [layout.RAW_TRACKS], strict_raw_tracks
)
TRACKS_CLEANER = Cleaner(
    "tracks", [layout.TRACK_SHEET], cleaned_track_sheet, _with_track_columns
)
GENRES_CLEANER = Cleaner(
    "genres", [layout.GENRE_LIST, layout.GENRE_DETAILS], cleaned_genres
)
QUESTIONNAIRE_CLEANER = Cleaner(
    "questionnaire",
    [layout.QUESTIONNAIRE],
    cleaned_questionnaire,
    _to_questionnaire_csv,
)
AUDIO_ANALYSIS_CLEANER = Cleaner(
    "audio_analysis",
    [layout.AUDIO_ANALYSIS],
    cleaned_audio_analysis,
    _to_audio_analysis_csv,
)
AUDIO_VECTORS_CLEANER = Cleaner(
    "audio_vectors",
    [layout.AUDIO_ANALYSIS],
    cleaned_audio_vectors,
    _to_audio_vector_csv,
)

ROUTINE_CLEANERS = [
    ALBUMS_CLEANER,
    ARTISTS_CLEANER,
    RAW_TRACKS_CLEANER,
    TRACKS_CLEANER,
    GENRES_CLEANER,
    QUESTIONNAIRE_CLEANER,
    AUDIO_ANALYSIS_CLEANER,
    AUDIO_VECTORS_CLEANER,
]


def build_read_report(name: str, extracts: Extracts) -> Changes:
    return {
        f"{name}_rejects": extracts.rejects(),
        f"{name}_files": extracts.file_report(),
    }


def clean_all_extracts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run every routine cleaner over all deliveries, parsing each record only once.

    Returns the source and written row counts for each output. A file with too many columns fails only its own
    output: all others are written before the error is raised.
    """
    store = Store(spark, data_dir, store_dir)
    files = sorted({name for cleaner in ROUTINE_CLEANERS for name in cleaner.files})
    extracts = Extracts(store.read("extract_records"), *files, reused=True)
    changes = build_read_report("clean_all", extracts)
    errors = []

    def clean_and_export(cleaner: Cleaner) -> Changes:
        try:
            return cleaner.export(cleaner.table, cleaner.clean(extracts))
        except TooManyColumns as error:
            errors.append(str(error))
            return {}

    for cleaner_changes in run_in_parallel(
        spark, [partial(clean_and_export, cleaner) for cleaner in ROUTINE_CLEANERS]
    ):
        changes |= cleaner_changes
    store.commit(changes)
    if errors:
        raise TooManyColumns(
            " ".join([*sorted(errors), "All other outputs were written."])
        )

    sources = [(cleaner.output, cleaner.files[0]) for cleaner in ROUTINE_CLEANERS]
    read_counts_df = (
        store.read("clean_all_files")
        .groupBy("file_name")
        .agg(F.sum("data_rows").alias("rows_read"))
    )
    outputs = {
        cleaner.output: store.read(cleaner.table) for cleaner in ROUTINE_CLEANERS
    }
    return (
        row_counts(outputs, "output_name", "rows_written")
        .join(
            create_local_df(spark, sources, "output_name string, file_name string"),
            "output_name",
        )
        .join(read_counts_df, "file_name", "left")
        .select(
            "output_name",
            F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
            "rows_written",
        )
    )


def clean_albums(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Strip layout markup from album descriptions and drop rows with misaligned columns.

    A row is considered aligned if its comment or listen count is an integer, or if its id is non-numeric text.
    """
    cleaned_df = ALBUMS_CLEANER.run(Store(spark, data_dir, store_dir))
    return cleaned_df.select(
        *FILE_ORDER, "album_id", "album_title", "album_information"
    )


def clean_artists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert blank cells in the artist file to null, then strip all tags; tag-only cells become empty strings."""
    return ARTISTS_CLEANER.run(Store(spark, data_dir, store_dir)).select(
        *FILE_ORDER,
        "artist_id",
        "artist_name",
        "artist_bio",
        "artist_location",
        "artist_related_projects",
        "artist_associated_labels",
        "artist_favorites",
        "tags",
    )


def clean_raw_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert blank cells in the raw track file to null, then strip tags, preserving any unmatched ``<``."""
    return RAW_TRACKS_CLEANER.run(Store(spark, data_dir, store_dir)).select(
        *FILE_ORDER,
        "track_id",
        "track_title",
        "track_duration",
        "track_listens",
        "track_information",
        "track_publisher",
        "license_title",
    )


def reexport_raw_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Re-export the raw track file for strict CSV readers and return the rows read back from the output.

    Album ids such as ``763.0`` become integers (0 if unparseable), and the string ``nan`` becomes an empty cell.
    """
    store = Store(spark, data_dir, store_dir)
    STRICT_RAW_TRACKS_CLEANER.run(store)
    string_columns = [
        "track_id",
        "track_title",
        "track_information",
        "track_publisher",
        "license_title",
    ]
    written_df = store.read(STRICT_RAW_TRACKS_CLEANER.table)
    return written_df.select(
        *FILE_ORDER,
        "album_id",
        *[null_to_empty(name).alias(name) for name in string_columns],
    )


def clean_track_sheet(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the track sheet's three-row header and convert bracketed lists to comma-separated strings.

    Rows without an integer track id are dropped. A second output contains only the ``track_`` columns.
    """
    return TRACKS_CLEANER.run(Store(spark, data_dir, store_dir)).select(
        *FILE_ORDER,
        "track_id",
        "album_id",
        "artist_id",
        "track_title",
        "track_genre_top",
        "track_genres",
        "track_tags",
        "track_duration",
        "track_listens",
        "track_date_recorded",
    )


def clean_genres(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Left join the genre list to the genre details on delivery id and genre id."""
    return GENRES_CLEANER.run(Store(spark, data_dir, store_dir))


def clean_questionnaire(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Select 18 named answers, normalize them to trimmed lowercase ASCII and fill nulls with ``no_answer``."""
    return QUESTIONNAIRE_CLEANER.run(Store(spark, data_dir, store_dir))


def clean_audio_analysis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rewrite the audio analysis files, whose header row counts vary, with a single flattened header.

    Returns each row's header row count, non-null cell count and a sample value from each column group.
    """
    cleaned_df = AUDIO_ANALYSIS_CLEANER.run(Store(spark, data_dir, store_dir))
    sample_columns = [
        layout.ANALYSIS_COLUMNS[name]
        for name in ("danceability", "tempo", "song_hotness_rank", "song_hotness")
    ]
    return cleaned_df.select(
        *FILE_ORDER,
        F.col("_header_records").alias("header_records"),
        F.col("_filled_cells").alias("filled_cells"),
        "track_id",
        *sample_columns,
        layout.ANALYSIS_TEMPORAL_COLUMNS[0],
        layout.ANALYSIS_TEMPORAL_COLUMNS[-1],
    )


def clean_audio_vectors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Keep analysis rows that have all eight features and assemble their temporal values into one vector."""
    return AUDIO_VECTORS_CLEANER.run(Store(spark, data_dir, store_dir))
