"""File names and expected columns for each file in a delivery."""

from __future__ import annotations

from tracklake.sources.schemas import (
    ARTIST_RANKS,
    ARTIST_SCORES,
    AUDIO_FEATURES,
    SONG_RANKS,
    SONG_SCORES,
    TEMPORAL_FEATURES,
)

RAW_ALBUMS = "raw_albums.csv"
RAW_ARTISTS = "raw_artists.csv"
RAW_TRACKS = "raw_tracks.csv"
TRACK_SHEET = "tracks.csv"
GENRE_LIST = "genres.csv"
GENRE_DETAILS = "raw_genres.csv"
AUDIO_ANALYSIS = "audio_analysis.csv"
QUESTIONNAIRE = "questionnaire.csv"
LISTENERS = "listeners.csv"

# Maps each field to its flattened header name in the audio analysis file.
ANALYSIS_COLUMNS = {
    **{name: f"analysis_audio_features_{name}" for name in AUDIO_FEATURES},
    **{name: f"analysis_ranks_{name}" for name in ARTIST_RANKS + SONG_RANKS},
    **{
        name: f"analysis_social_features_{name}" for name in ARTIST_SCORES + SONG_SCORES
    },
}
ANALYSIS_TEMPORAL_COLUMNS = [f"analysis_{name}" for name in TEMPORAL_FEATURES]

# The questionnaire's headers are free text, so its columns are mapped by position.
QUESTIONNAIRE_COLUMNS = """
    received consent use_platforms platforms daily_time styles devices listening_moments listening_frequency
    listening_slots preferred_languages follows_latest_releases discovers_artists_regularly
    discovers_styles_regularly preferred_duration preferred_lyrics location age_group gender professional_status
    professional_sector remark""".split()

EXPECTED_COLUMNS = {
    RAW_ALBUMS: """
        album_id album_comments album_handle album_title album_type album_favorites album_image_file album_listens
        album_date_released album_date_created album_engineer album_producer album_tracks tags
        album_information""".split(),
    RAW_ARTISTS: """
        artist_id artist_name artist_favorites artist_image_file artist_active_year_begin artist_active_year_end
        artist_location artist_website artist_latitude artist_longitude tags artist_bio artist_related_projects
        artist_associated_labels""".split(),
    RAW_TRACKS: """
        track_id album_id track_title track_duration track_listens track_favorites track_interest track_file
        track_image_file track_information track_publisher license_parent_id license_title license_url""".split(),
    TRACK_SHEET: """
        track_id album_id artist_id track_bit_rate track_composer track_date_created track_date_recorded
        track_duration track_favorites track_genre_top track_genres track_interest track_language_code
        track_listens track_lyricist track_number track_tags track_title""".split(),
    GENRE_LIST: ["genre_id", "#tracks", "title", "top_level"],
    GENRE_DETAILS: ["genre_id", "genre_color", "genre_handle", "genre_parent_id"],
    AUDIO_ANALYSIS: [
        "track_id",
        *ANALYSIS_COLUMNS.values(),
        *ANALYSIS_TEMPORAL_COLUMNS,
    ],
    LISTENERS: """
        user_id user_age user_listening_duration user_average_duration user_status user_favorite_hour
        user_favorite_genre user_favorite_languages user_favorite_platforms user_gender user_job user_tags
        listened_tracks""".split(),
}
