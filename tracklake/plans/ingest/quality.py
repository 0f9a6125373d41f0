"""Data quality checks for extract files and referential integrity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import id_list
from tracklake.operators.keyed import stack
from tracklake.session import create_local_df
from tracklake.sources.extracts import Extracts
from tracklake.sources.store import Store

CHILD_KEY = ["child_table", "child_column"]


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_key: str
    is_id_list: bool = False

    def uses(self, store: Store) -> DataFrame:
        """Return one row per child row and distinct parent id it references."""
        column = F.col(self.child_column)
        parent_ids = (
            F.explode(F.array_distinct(id_list(column))) if self.is_id_list else column
        )
        child_df = store.read(self.child_table)
        return child_df.filter(column.isNotNull()).select(
            F.lit(self.child_table).alias("child_table"),
            F.lit(self.child_column).alias("child_column"),
            F.lit(self.parent_table).alias("parent_table"),
            F.struct(*child_df.columns).alias("child_row"),
            parent_ids.alias("parent_id"),
        )

    def orphans(self, store: Store) -> DataFrame:
        """Return references to ids missing from the parent table, with the child row as JSON."""
        parent_ids_df = store.read(self.parent_table).select(
            F.col(self.parent_key).alias("parent_id")
        )
        return (
            self.uses(store)
            .join(parent_ids_df, "parent_id", "left_anti")
            .withColumn("child_row", F.to_json("child_row"))
        )


FOREIGN_KEYS = [
    ForeignKey("artist_album_track", "artist_id", "artists", "artist_id"),
    ForeignKey("artist_album_track", "album_id", "albums", "album_id"),
    ForeignKey("artist_album_track", "track_id", "tracks", "track_id"),
    ForeignKey("tracks", "track_artist_id", "artists", "artist_id"),
    ForeignKey("tracks", "track_genre", "genres", "genre_id", is_id_list=True),
    ForeignKey("track_audio", "track_id", "tracks", "track_id"),
    ForeignKey("playlists", "user_id", "accounts", "user_id"),
    ForeignKey("playlist_tracks", "playlist_id", "playlists", "playlist_id"),
    ForeignKey("playlist_tracks", "track_id", "tracks", "track_id"),
    ForeignKey("genres", "genre_parent_id", "genres", "genre_id"),
]


def validate_extract_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count valid and invalid records per extract file and write unparseable records to ``extract_rejects``."""
    store = Store(spark, data_dir, store_dir)
    extracts = Extracts(store.read("extract_records"))
    store.commit(
        {"extract_rejects": extracts.rejects(), "extract_files": extracts.file_report()}
    )
    return store.read("extract_files").drop("header_problem", "missing_columns")


def audit_references(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count orphaned references for each foreign key and write the affected rows to ``orphan_rows``.

    Parquet does not enforce foreign keys, so this check substitutes for database constraints.
    """
    store = Store(spark, data_dir, store_dir)
    store.commit({"orphan_rows": stack(fk.orphans(store) for fk in FOREIGN_KEYS)})

    child_keys = [(fk.child_table, fk.child_column) for fk in FOREIGN_KEYS]
    references_df = stack(
        fk.uses(store).select(*CHILD_KEY, F.lit(1).alias("checked"))
        for fk in FOREIGN_KEYS
    )
    orphan_counts_df = (
        store.read("orphan_rows")
        .groupBy(*CHILD_KEY, "parent_id")
        .agg(F.count("*").alias("orphans"))
    )
    combined_df = stack(
        [
            create_local_df(
                spark, child_keys, "child_table string, child_column string"
            ),
            references_df,
            orphan_counts_df,
        ]
    )
    return combined_df.groupBy(*CHILD_KEY).agg(
        F.count("checked").alias("checked"),
        F.coalesce(F.sum("orphans"), F.lit(0)).alias("orphans"),
        F.count("parent_id").alias("missing_ids"),
    )
