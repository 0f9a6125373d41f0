-- What playlist_contents returns, in DuckDB's SQL.
WITH names AS (
    SELECT track_id, string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist_names
    FROM artist_album_track JOIN artists USING (artist_id)
    GROUP BY track_id
), titles AS (
    SELECT track_id, string_agg(DISTINCT album_title, ', ' ORDER BY album_title) AS album_titles
    FROM artist_album_track JOIN albums USING (album_id)
    GROUP BY track_id
)
SELECT playlist_id, track_id,
       row_number() OVER (PARTITION BY playlist_id ORDER BY track_position, track_id) AS place,
       count(*) OVER (PARTITION BY playlist_id) AS track_count,
       track_duration, track_title, artist_names, album_titles
FROM playlist_tracks
JOIN playlists USING (playlist_id)
JOIN tracks USING (track_id)
LEFT JOIN names USING (track_id)
LEFT JOIN titles USING (track_id)
WHERE user_id IS NOT NULL
