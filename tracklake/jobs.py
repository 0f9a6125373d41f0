"""Registry of all jobs. Each is called as ``job(spark, data_dir, store_dir=None)`` and returns a DataFrame."""

from tracklake.plans.catalog.buckets import bucket_catalog
from tracklake.plans.catalog.genres import genre_tree_rollup, genres_in_use
from tracklake.plans.catalog.libraries import (
    disliked_tracks,
    playlist_contents,
    playlist_reaction_flags,
    playlists_by_name,
    user_playlist_overview,
)
from tracklake.plans.catalog.search import (
    admin_user_search,
    search_albums,
    search_tracks,
    search_tracks_with_vectors,
)
from tracklake.plans.catalog.views import (
    account_details,
    album_features,
    artist_features,
    platform_stats,
    resolve_favorites,
    track_details,
    track_features,
    user_features,
)
from tracklake.plans.changes.accounts import (
    merge_profile_patches,
    moderate_accounts,
    upsert_favorites,
)
from tracklake.plans.changes.erasure import erase_playlists, erase_tracks, erase_users
from tracklake.plans.changes.history import replay_platform_history
from tracklake.plans.changes.partitioning import partition_tables
from tracklake.plans.changes.quizzes import quiz_history, quiz_track_sheets
from tracklake.plans.changes.reaction_batch import apply_reactions
from tracklake.plans.changes.reactions import favorite_counters, reaction_state
from tracklake.plans.changes.repairs import (
    backfill_playlist_positions,
    recount_album_tracks,
)
from tracklake.plans.changes.request_batch import apply_requests
from tracklake.plans.changes.track_lists import favorite_track_lists, liked_playlists
from tracklake.plans.ingest.catalog_loads import (
    load_albums,
    load_artists,
    load_genres,
    load_licenses,
    load_publishers,
    load_track_links,
    load_tracks,
)
from tracklake.plans.ingest.cleaning import (
    clean_albums,
    clean_all_extracts,
    clean_artists,
    clean_audio_analysis,
    clean_audio_vectors,
    clean_genres,
    clean_questionnaire,
    clean_raw_tracks,
    clean_track_sheet,
    reexport_raw_tracks,
)
from tracklake.plans.ingest.quality import audit_references, validate_extract_files
from tracklake.plans.ingest.rebuild import rebuild_catalog
from tracklake.plans.ingest.receiving import receive_delivery
from tracklake.plans.ingest.update import update_catalog
from tracklake.plans.ingest.user_loads import (
    load_listener_panel,
    load_survey_preferences,
    load_survey_users,
)
from tracklake.plans.recommend.albums import related_albums
from tracklake.plans.recommend.listeners import nearest_listener_tracks
from tracklake.plans.recommend.popular import (
    top_titles_by_listed_genre,
    top_titles_by_main_genre,
)
from tracklake.plans.recommend.quizzes import personal_quizzes, quiz_filter_matches
from tracklake.plans.statistics.audio_charts import audio_clusters, audio_pca
from tracklake.plans.statistics.catalog_charts import (
    album_tracks_per_year,
    approx_quartiles_by_genre,
    duration_boxplot_by_genre,
    genre_share_by_decade,
)
from tracklake.plans.statistics.delivery_charts import (
    duration_histogram,
    duration_listens_correspondence,
    duration_listens_crosstab,
    popularity_pca,
    title_length_histogram,
)
from tracklake.plans.statistics.report import statistics_report
from tracklake.streaming.reactions import (
    stream_favorite_counters,
    stream_reaction_state,
)
from tracklake.streaming.track_counts import (
    stream_album_track_counts,
    stream_playlist_track_counts,
)

__all__ = [
    "account_details",
    "admin_user_search",
    "album_features",
    "album_tracks_per_year",
    "apply_reactions",
    "apply_requests",
    "approx_quartiles_by_genre",
    "artist_features",
    "audio_clusters",
    "audio_pca",
    "audit_references",
    "backfill_playlist_positions",
    "bucket_catalog",
    "clean_albums",
    "clean_all_extracts",
    "clean_artists",
    "clean_audio_analysis",
    "clean_audio_vectors",
    "clean_genres",
    "clean_questionnaire",
    "clean_raw_tracks",
    "clean_track_sheet",
    "disliked_tracks",
    "duration_boxplot_by_genre",
    "duration_histogram",
    "duration_listens_correspondence",
    "duration_listens_crosstab",
    "erase_playlists",
    "erase_tracks",
    "erase_users",
    "favorite_counters",
    "favorite_track_lists",
    "genre_share_by_decade",
    "genre_tree_rollup",
    "genres_in_use",
    "liked_playlists",
    "load_albums",
    "load_artists",
    "load_genres",
    "load_licenses",
    "load_listener_panel",
    "load_publishers",
    "load_survey_preferences",
    "load_survey_users",
    "load_track_links",
    "load_tracks",
    "merge_profile_patches",
    "moderate_accounts",
    "nearest_listener_tracks",
    "partition_tables",
    "personal_quizzes",
    "platform_stats",
    "playlist_contents",
    "playlist_reaction_flags",
    "playlists_by_name",
    "popularity_pca",
    "quiz_filter_matches",
    "quiz_history",
    "quiz_track_sheets",
    "reaction_state",
    "rebuild_catalog",
    "receive_delivery",
    "recount_album_tracks",
    "reexport_raw_tracks",
    "related_albums",
    "replay_platform_history",
    "resolve_favorites",
    "search_albums",
    "search_tracks",
    "search_tracks_with_vectors",
    "statistics_report",
    "stream_album_track_counts",
    "stream_favorite_counters",
    "stream_playlist_track_counts",
    "stream_reaction_state",
    "title_length_histogram",
    "top_titles_by_listed_genre",
    "top_titles_by_main_genre",
    "track_details",
    "track_features",
    "update_catalog",
    "upsert_favorites",
    "user_features",
    "user_playlist_overview",
    "validate_extract_files",
]
