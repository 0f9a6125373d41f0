-- What bucket_catalog returns, in DuckDB's SQL.
SELECT 'tracks' AS table_name, count(*) AS row_count FROM tracks
UNION ALL SELECT 'track_audio', count(*) FROM track_audio
UNION ALL SELECT 'artist_album_track', count(*) FROM artist_album_track
UNION ALL SELECT 'named_links', count(*) FROM artist_album_track
