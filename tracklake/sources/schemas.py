"""Explicit schemas for the platform's tables. Schemas are never inferred from files."""

from __future__ import annotations

AUDIO_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "speechiness",
    "tempo",
    "valence",
]
SONG_SCORES = ["song_currency", "song_hotness"]
SONG_RANKS = [f"{score}_rank" for score in SONG_SCORES]
ARTIST_SCORES = ["artist_discovery", "artist_familiarity", "artist_hotness"]
ARTIST_RANKS = [f"{score}_rank" for score in ARTIST_SCORES]

# Join and grouping keys, as lists of column names.
USER_KEY = ["user_id"]
TRACK_KEY = ["track_id"]
ALBUM_KEY = ["album_id"]
PLAYLIST_KEY = ["playlist_id"]
LINK_KEY = ["artist_id", "album_id", "track_id"]

AUDIO_VECTOR_SIZE = 224
EMBEDDING_SIZE = 384
TEMPORAL_FEATURES = [
    f"temporal_features_{index:03d}" for index in range(AUDIO_VECTOR_SIZE)
]

SCHEMAS = {
    "tracks": """
        track_id bigint, track_title string, track_duration bigint, track_genre_top string, track_genre string,
        track_listens bigint, track_favorite bigint, track_interest double, track_date_recorded date,
        track_date_created date, track_composer string, track_lyricist string, track_tags string,
        track_artist_id bigint, track_file string, track_image_file string, track_disk_number bigint,
        track_bit_rate bigint, track_language_code string""",
    "albums": """
        album_id bigint, album_handle string, album_title string, album_type string, album_tracks bigint,
        album_information string, album_favorites bigint, album_image_file string, album_listens bigint,
        album_tags string, album_date_released date, album_date_created date, album_engineer string,
        album_producer string""",
    "artists": """
        artist_id bigint, artist_name string, artist_bio string, artist_related_project string,
        artist_favorites bigint, artist_image_file string, artist_active_year_begin date,
        artist_active_year_end date, artist_tags string, artist_location string, artist_website string,
        artist_latitude double, artist_longitude double, artist_associated_label string, artist_discovery double,
        artist_familiarity double, artist_hotness double, artist_discovery_rank double,
        artist_familiarity_rank double, artist_hotness_rank double, artist_embedding array<double>""",
    "genres": """
        genre_id bigint, genre_parent_id bigint, genre_title string, genre_handle string, genre_color string,
        top_level boolean, genre_tracks bigint""",
    "artist_album_track": "artist_id bigint, album_id bigint, track_id bigint",
    "track_audio": """
        track_id bigint, acousticness string, danceability string, energy string, instrumentalness string,
        liveness string, speechiness string, tempo string, valence string, song_currency double,
        song_hotness double, song_currency_rank double, song_hotness_rank double, audio_vector array<double>""",
    "accounts": """
        user_id bigint, user_firstname string, user_lastname string, user_mail string, user_phonenumber string,
        user_age bigint, user_gender string, user_location string, user_status string, user_year_created date,
        user_favorite_genre string, user_favorite_language string, user_favorite_hour string,
        favorite_tracks string, favorite_artists string, favorite_genres string""",
    "playlists": """
        playlist_id bigint, user_id bigint, playlist_name string, playlist_description string,
        created_at timestamp_ntz""",
    "playlist_tracks": "playlist_id bigint, track_id bigint, track_position bigint",
    "reaction_log": """
        reaction_id bigint, reacted_at timestamp_ntz, user_id bigint, target_type string, target_id bigint,
        reaction_action string, reaction_value boolean""",
    "request_log": """
        request_id bigint, requested_at timestamp_ntz, request_kind string, user_id bigint, requester_id bigint,
        playlist_id bigint, quiz_id bigint, track_id bigint, album_id bigint, artist_id bigint, list_name string,
        track_ids array<bigint>, artist_ids array<bigint>, genre_ids array<bigint>, user_role string,
        difficulty bigint, score bigint, search_term string,
        patch struct<user_firstname: string, user_lastname: string, user_mail: string, user_phonenumber: string,
                     user_age: bigint, user_gender: string, user_location: string>,
        quiz_filter struct<genre: string, artist: string, popularity: string, track_type: string, lang: string,
                           min_year: bigint>""",
    "extract_records": "delivery_id bigint, file_name string, record_no bigint, csv_record string",
    "incoming_files": "folder_id bigint, file_name string, content binary",
}
