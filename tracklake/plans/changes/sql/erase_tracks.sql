-- What erase_tracks returns, in DuckDB's SQL.
SELECT track_id,
       (SELECT count(*) FROM artist_album_track l WHERE l.track_id = t.track_id) AS links_removed,
       (SELECT count(*) FROM playlist_tracks e WHERE e.track_id = t.track_id) AS entries_removed,
       (SELECT count(*) FROM track_audio a WHERE a.track_id = t.track_id) AS audio_removed
FROM tracks t
WHERE track_id IN (SELECT track_id FROM request_log WHERE request_kind = 'track_delete')
