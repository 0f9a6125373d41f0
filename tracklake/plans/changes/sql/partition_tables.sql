-- What partition_tables returns, in DuckDB's SQL.
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'albums', count(*) FROM albums
UNION ALL SELECT 'artist_album_track', count(*) FROM artist_album_track
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'playlist_tracks', count(*) FROM playlist_tracks
UNION ALL SELECT 'playlists', count(*) FROM playlists
UNION ALL SELECT 'reaction_log', count(*) FROM reaction_log
UNION ALL SELECT 'track_audio', count(*) FROM track_audio
UNION ALL SELECT 'tracks', count(*) FROM tracks
