-- What backfill_playlist_positions returns, in DuckDB's SQL.
SELECT playlist_id, track_id, track_position AS old_position,
       CASE
           WHEN track_position <> 0 THEN track_position
           ELSE row_number() OVER (PARTITION BY playlist_id, track_position ORDER BY track_id) - 1
       END AS new_position
FROM playlist_tracks
