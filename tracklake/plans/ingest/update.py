"""Merge all deliveries into the existing catalogue, loading parent tables before child tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.keyed import stack
from tracklake.plans.catalog.views import FEATURE_VIEWS
from tracklake.plans.ingest import audio_loads, catalog_loads, user_loads
from tracklake.plans.ingest.cleaning import build_read_report
from tracklake.plans.ingest.loading import (
    APPLIED_OUTCOMES,
    Writer,
    appended,
    current_tables,
)
from tracklake.plans.ingest.staged import StagedRun, LoadStep
from tracklake.session import create_local_df
from tracklake.sources.extracts import Extracts
from tracklake.sources.store import Changes, Store


@dataclass(frozen=True)
class MergeStep(LoadStep):
    """A load step that runs against the existing tables and merges its rows into ``table`` using ``writer``."""

    writer: Writer = appended


_TRACK_PARENT_TABLES = ("tracks",)
# Steps within a stage write to different tables and run in parallel.
STAGES = [
    [
        MergeStep("load_albums", "albums", catalog_loads.new_albums),
        MergeStep("load_artists", "artists", catalog_loads.new_artists),
        MergeStep("load_tracks", "tracks", catalog_loads.new_tracks),
        MergeStep("load_genres", "genres", catalog_loads.new_genres),
        MergeStep("load_publishers", "publishers", catalog_loads.new_publishers),
        MergeStep("load_survey_users", "accounts", user_loads.new_users),
    ],
    [
        MergeStep(
            "load_audio_features",
            "track_audio",
            audio_loads.new_audio_features,
            _TRACK_PARENT_TABLES,
            audio_loads.with_features,
        ),
        MergeStep(
            "load_licenses",
            "licenses",
            catalog_loads.new_licenses,
            _TRACK_PARENT_TABLES,
        ),
        MergeStep(
            "load_temporal_features",
            "temporal_features",
            audio_loads.new_temporal_features,
            _TRACK_PARENT_TABLES,
        ),
        MergeStep(
            "load_track_links",
            "artist_album_track",
            catalog_loads.new_links,
            ("artists", "albums", "tracks"),
        ),
        MergeStep(
            "upsert_artist_scores",
            "artists",
            audio_loads.latest_artist_scores,
            _TRACK_PARENT_TABLES,
            audio_loads.into_artists,
        ),
    ],
    [
        MergeStep(
            "upsert_song_ranks",
            "track_audio",
            audio_loads.latest_song_ranks,
            _TRACK_PARENT_TABLES,
            audio_loads.into_audio,
        )
    ],
    [
        MergeStep(
            "load_song_scores",
            "track_audio",
            audio_loads.new_song_scores,
            _TRACK_PARENT_TABLES,
            audio_loads.into_audio,
        )
    ],
    [
        MergeStep(
            "upsert_audio_vectors",
            "track_audio",
            audio_loads.latest_audio_vectors,
            _TRACK_PARENT_TABLES,
            audio_loads.into_audio,
        )
    ],
]


class CatalogUpdate(StagedRun):
    NAME = "update"

    def step_changes(self, step: MergeStep, extracts: Extracts) -> Changes:
        result = step.loader(extracts, current_tables(self.store))
        return step.writer(self.store, result) | result.report(f"update_{step.name}")

    def final_changes(self, extracts: Extracts) -> Changes:
        return {
            name: build_view(self.store) for name, build_view in FEATURE_VIEWS.items()
        } | build_read_report("update", extracts)


def update_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run all fourteen loads against the existing tables and return how many rows each inserted or updated.

    Links, audio and scores for new tracks are loaded in the same run, then the four feature views are refreshed.
    ``update_<job>_outcomes`` counts loaded and skipped rows, and ``update_rejects`` stores unparseable records.
    A rerun with the same store and records executes only incomplete steps and returns the same report.
    """
    store = Store(spark, data_dir, store_dir)
    CatalogUpdate(store, STAGES).run()
    for name in FEATURE_VIEWS:
        store.read(name).createOrReplaceTempView(name)
    step_names = [step.name for stage in STAGES for step in stage]
    outcome_counts_df = stack(
        store.read(f"update_{name}_outcomes").withColumn("job", F.lit(name))
        for name in step_names
    )
    applied_counts_df = stack(
        [
            outcome_counts_df.filter(F.col("outcome").isin(APPLIED_OUTCOMES)),
            create_local_df(spark, zip(step_names), "job string"),
        ]
    )
    return applied_counts_df.groupBy("job").agg(
        F.zeroifnull(F.sum("row_count")).alias("rows_loaded")
    )
