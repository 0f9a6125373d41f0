-- What recount_album_tracks returns, in DuckDB's SQL.
SELECT album_id, album_tracks AS stored_count, count(track_id) AS link_count,
       count(DISTINCT track_id) AS distinct_tracks, album_tracks IS DISTINCT FROM count(track_id) AS needs_update
FROM albums LEFT JOIN artist_album_track USING (album_id)
GROUP BY album_id, album_tracks
