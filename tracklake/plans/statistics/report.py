"""Compute all descriptive statistics in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.keyed import row_counts, stack
from tracklake.plans.statistics import audio_charts, catalog_charts, delivery_charts
from tracklake.session import run_in_parallel, materialize, create_local_df
from tracklake.sources.extract_layout import RAW_TRACKS
from tracklake.sources.extracts import Extracts
from tracklake.sources.store import Store

# Chart name -> (source, output table, count column). Summing the count column gives the number of source rows used.
CHARTS = {
    "duration_boxplot": ("tracks", "duration_boxplot", "track_count"),
    "genre_decades": ("tracks", "genre_decades", "track_count"),
    "tracks_per_year": ("albums", "tracks_per_year", "album_count"),
    "audio_components": ("track_audio", "audio_cluster_profiles", "cluster_size"),
    "duration_histogram": (RAW_TRACKS, "duration_histogram", "track_count"),
    "title_lengths": (RAW_TRACKS, "title_lengths", "track_count"),
    "correspondence": (RAW_TRACKS, "duration_listens_crosstab", "track_count"),
}


def _chart_tables(store: Store, raw_tracks: DataFrame) -> dict[str, DataFrame]:
    spark = store.spark
    tracks = store.read("tracks")
    audio_features = audio_charts.analysed_tracks(store)

    def build_correspondence_tables() -> dict[str, DataFrame]:
        table = delivery_charts.class_counts(raw_tracks)
        return {
            "duration_listens_crosstab": delivery_charts.crosstab_rows(spark, table),
            "correspondence": delivery_charts.class_coordinates(spark, table),
        }

    builders = [
        build_correspondence_tables,
        lambda: catalog_charts.duration_boxplots(tracks),
        lambda: {"genre_decades": catalog_charts.decade_shares(tracks)},
        lambda: {
            "tracks_per_year": catalog_charts.tracks_per_year(store.read("albums"))
        },
        lambda: audio_charts.audio_components(audio_features),
        lambda: {
            "audio_cluster_profiles": audio_charts.clustered_tracks(audio_features)[1]
        },
        lambda: {"duration_histogram": delivery_charts.duration_bins(raw_tracks)},
        lambda: {"title_lengths": delivery_charts.title_length_bins(raw_tracks)},
        lambda: {
            "popularity_components": delivery_charts.popularity_loadings(raw_tracks)
        },
    ]
    return {
        name: table
        for tables in run_in_parallel(spark, builders)
        for name, table in tables.items()
    }


def statistics_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each chart's table under the chart's name and return the number of rows read and used per chart."""
    store = Store(spark, data_dir, store_dir)
    chart_cols = ["track_duration", "track_title", *delivery_charts.POPULARITY_FEATURES]
    raw_tracks = materialize(
        Extracts(store.read("extract_records"), RAW_TRACKS).rows(RAW_TRACKS, chart_cols)
    )
    store.commit(_chart_tables(store, raw_tracks))

    sources = {
        name: store.read(name) for name in ("tracks", "albums", "track_audio")
    } | {RAW_TRACKS: raw_tracks}
    chart_sources = [(chart, source) for chart, (source, _, _) in CHARTS.items()]
    charts = create_local_df(spark, chart_sources, "chart string, source string")
    used_row_counts = stack(
        store.read(table).select(
            F.lit(chart).alias("chart"), F.col(count_col).alias("rows")
        )
        for chart, (_, table, count_col) in CHARTS.items()
    )
    return (
        charts.join(row_counts(sources, "source", "rows_read"), "source")
        .join(
            used_row_counts.groupBy("chart").agg(F.sum("rows").alias("rows")),
            "chart",
            "left",
        )
        .select("chart", "rows_read", F.coalesce("rows", F.lit(0)).alias("rows_used"))
    )
