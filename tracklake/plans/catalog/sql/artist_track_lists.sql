-- What artist_track_lists returns, in DuckDB's SQL.
SELECT artist_id, album_id, track_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY track_listens DESC NULLS FIRST, track_id, album_id) AS place,
       count(DISTINCT track_id) OVER (PARTITION BY artist_id) AS total_tracks,
       track_listens, artist_name, track_title, album_title
FROM (SELECT DISTINCT * FROM artist_album_track)
JOIN artists USING (artist_id)
JOIN tracks USING (track_id)
LEFT JOIN albums USING (album_id)
