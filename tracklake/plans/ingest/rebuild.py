"""Rebuild the full catalogue using only the extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.keyed import row_counts, stack, update_columns
from tracklake.plans.ingest import audio_loads, catalog_loads, user_loads
from tracklake.plans.ingest.cleaning import build_read_report
from tracklake.plans.ingest.staged import StagedRun, LoadStep
from tracklake.session import create_local_df
from tracklake.sources.extracts import Extracts
from tracklake.sources.schemas import SCHEMAS
from tracklake.sources.store import Changes, Store

# Steps within a stage depend only on earlier stages and run in parallel.
STAGES = [
    [
        LoadStep("artists", "artists", catalog_loads.new_artists),
        LoadStep("albums", "albums", catalog_loads.new_albums),
        LoadStep("tracks", "tracks", catalog_loads.new_tracks),
        LoadStep("genres", "genres", catalog_loads.new_genres),
        LoadStep("publishers", "publishers", catalog_loads.new_publishers),
        LoadStep("users", "accounts", user_loads.new_users),
    ],
    [
        LoadStep(
            "links",
            "artist_album_track",
            catalog_loads.new_links,
            ("artists", "albums", "tracks"),
        ),
        LoadStep("licenses", "licenses", catalog_loads.new_licenses, ("tracks",)),
        LoadStep(
            "audio", "audio_features", audio_loads.new_audio_features, ("tracks",)
        ),
        LoadStep(
            "song_scores", "song_scores", audio_loads.new_song_scores, ("tracks",)
        ),
        LoadStep(
            "song_ranks", "song_ranks", audio_loads.latest_song_ranks, ("tracks",)
        ),
        LoadStep(
            "temporal_features",
            "temporal_features",
            audio_loads.new_temporal_features,
            ("tracks",),
        ),
        LoadStep(
            "vectors", "audio_vectors", audio_loads.latest_audio_vectors, ("tracks",)
        ),
        LoadStep(
            "artist_scores",
            "artist_scores",
            audio_loads.latest_artist_scores,
            ("artists", "tracks"),
        ),
    ],
]


class CatalogRebuild(StagedRun):
    NAME = "rebuild"

    def step_changes(self, step: LoadStep, extracts: Extracts) -> Changes:
        """Run the loader with access to its parent tables only, so its target table starts empty."""
        result = step.loader(
            extracts,
            lambda name: self.store.read(name) if name in step.parents else None,
        )
        tables = {name: self._declared(name, df) for name, df in result.tables.items()}
        return tables | result.report(f"rebuild_{step.name}")

    def final_changes(self, extracts: Extracts) -> Changes:
        """Merge the analysis tables into ``track_audio`` and ``artists``, where downstream jobs read them."""
        audio_df = self.store.read("audio_features")
        for name in ("song_scores", "song_ranks", "audio_vectors"):
            audio_df = audio_df.join(self.store.read(name), "track_id", "left")
        artists_df = update_columns(
            self.store.read("artists"), self.store.read("artist_scores"), ["artist_id"]
        )
        merged_tables = {
            "track_audio": self._declared("track_audio", audio_df),
            "artists": artists_df,
        }
        return merged_tables | build_read_report("rebuild", extracts)

    def _declared(self, name: str, df: DataFrame) -> DataFrame:
        return (
            stack([create_local_df(self.store.spark, [], SCHEMAS[name]), df])
            if name in SCHEMAS
            else df
        )


def rebuild_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build all fourteen catalogue tables from scratch using the extract files and return their row counts.

    A rerun on the same store resumes, skipping tables already built from the same records. If the records have
    changed, all tables are rebuilt. ``rebuild_<table>_outcomes`` counts inserted and skipped rows.
    """
    store = Store(spark, data_dir, store_dir)
    CatalogRebuild(store, STAGES).run()
    output_tables = {
        step.name: store.read(step.table) for stage in STAGES for step in stage
    }
    return row_counts(output_tables, "table_name", "row_count")
