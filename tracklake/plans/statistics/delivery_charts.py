"""Descriptive statistics for the raw track file as delivered, without deduplication."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.text import blank_to_null, strip_innermost_tags
from tracklake.functions.values import clock_seconds, convert_columns, number
from tracklake.operators.components import (
    correspondence_analysis,
    loadings_table,
    principal_components,
)
from tracklake.operators.distributions import (
    QUARTILES,
    histogram,
    overall_quartiles,
    value_counts,
)
from tracklake.session import materialize, create_local_df
from tracklake.sources.extract_layout import RAW_TRACKS
from tracklake.sources.extracts import Extracts
from tracklake.sources.store import Store

MAX_CHARTED_SECONDS = 480
DURATION_BINS = 15
TITLE_LENGTH_BINS = 30
# Inclusive upper bound, in seconds, of each duration class: short, medium, long and very long.
DURATION_CLASS_UPPER_BOUNDS = [150, 210, 270, 600]
POPULARITY_FEATURES = ["track_listens", "track_favorites", "track_interest"]


def _delivered_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return Extracts(
        Store(spark, data_dir, store_dir).read("extract_records"), RAW_TRACKS
    ).rows(RAW_TRACKS)


def duration_bins(raw_tracks: DataFrame) -> DataFrame:
    seconds = clock_seconds("track_duration", strict=False)
    bins = histogram(
        raw_tracks,
        F.when(seconds <= MAX_CHARTED_SECONDS, seconds),
        DURATION_BINS,
        margin=30,
    )
    minute_cols = [
        (F.col(name) / 60).alias(f"{name}_minutes") for name in ("low", "high", "mean")
    ]
    return bins.select("bin", F.col("weight").alias("track_count"), *minute_cols)


def title_length_bins(raw_tracks: DataFrame) -> DataFrame:
    length = F.length(strip_innermost_tags(blank_to_null("track_title")))
    bins = histogram(raw_tracks, length, TITLE_LENGTH_BINS, margin=0.5)
    return bins.toDF("bin", "track_count", "low_length", "high_length", "mean_length")


def _bucketize(value: Column, upper_bounds: list[float]) -> Column:
    return 1 + sum((value > bound).cast("int") for bound in upper_bounds)


def class_counts(raw_tracks: DataFrame) -> np.ndarray:
    """Count tracks by duration class (rows) and listen count quartile (columns)."""
    seconds = F.col("seconds")
    duration_class = F.when(
        seconds.between(1, DURATION_CLASS_UPPER_BOUNDS[-1]),
        _bucketize(seconds, DURATION_CLASS_UPPER_BOUNDS),
    )
    parsed_tracks = raw_tracks.withColumn(
        "seconds", clock_seconds("track_duration", strict=True)
    )
    counts = value_counts(
        parsed_tracks.withColumn("duration", duration_class),
        ["duration"],
        number("track_listens"),
    )
    table = np.zeros(
        (len(DURATION_CLASS_UPPER_BOUNDS), len(QUARTILES) + 1), dtype=np.int64
    )
    edges = overall_quartiles(counts, "value", "weight")
    if edges is not None:
        listens_class = _bucketize(F.col("value"), [edges[name] for name in QUARTILES])
        for duration, listens, track_count in (
            counts.dropna().groupBy("duration", listens_class).sum("weight").collect()
        ):
            table[duration - 1, listens - 1] = track_count
    return table


def crosstab_rows(spark: SparkSession, table: np.ndarray) -> DataFrame:
    cells = [
        (duration + 1, listens + 1, track_count)
        for (duration, listens), track_count in np.ndenumerate(table)
    ]
    return create_local_df(
        spark, cells, "duration_class bigint, listens_class bigint, track_count bigint"
    )


def class_coordinates(spark: SparkSession, table: np.ndarray) -> DataFrame:
    totals = {"duration": table.sum(axis=1), "listens": table.sum(axis=0)}
    nonzero_indices = [np.flatnonzero(total) for total in totals.values()]
    coordinates = (
        correspondence_analysis(table[np.ix_(*nonzero_indices)], axes=2)
        if table.any()
        else ([], [])
    )
    rows = [
        (variable, index + 1, totals[variable][index], *point)
        for variable, indices, points in zip(totals, nonzero_indices, coordinates)
        for index, point in zip(indices, points)
    ]
    return create_local_df(
        spark,
        rows,
        "variable string, class_no bigint, track_count bigint, axis1 double, axis2 double",
    )


def popularity_loadings(raw_tracks: DataFrame) -> DataFrame:
    features = raw_tracks.select(*POPULARITY_FEATURES).withColumns(
        convert_columns(number, *POPULARITY_FEATURES)
    )
    pca = principal_components(materialize(features).dropna(), POPULARITY_FEATURES)
    return loadings_table(raw_tracks.sparkSession, pca).filter(F.col("component") <= 2)


def duration_histogram(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count tracks of up to eight minutes in 15 equal-width duration bins, parsing the raw ``minutes:seconds`` values."""
    return duration_bins(_delivered_tracks(spark, data_dir, store_dir))


def title_length_histogram(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count tracks in 30 equal-width bins of title length, measured after stripping tags."""
    return title_length_bins(_delivered_tracks(spark, data_dir, store_dir))


def duration_listens_crosstab(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count tracks by fixed duration class and listen count quartile; equal listen counts always share a quartile."""
    return crosstab_rows(
        spark, class_counts(_delivered_tracks(spark, data_dir, store_dir))
    )


def duration_listens_correspondence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run a two-axis correspondence analysis of duration and listen count classes; associated classes plot nearby."""
    return class_coordinates(
        spark, class_counts(_delivered_tracks(spark, data_dir, store_dir))
    )


def popularity_pca(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the loadings of the first two principal components of listens, favourites and interest."""
    return popularity_loadings(_delivered_tracks(spark, data_dir, store_dir))
