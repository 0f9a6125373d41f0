-- What search_tracks returns, in DuckDB's SQL.
WITH matching AS (
    SELECT search_term, track_id, track_title, artist_name, album_title
    FROM tracks
    LEFT JOIN artist_album_track USING (track_id)
    LEFT JOIN artists USING (artist_id)
    LEFT JOIN albums USING (album_id)
    JOIN (SELECT DISTINCT search_term FROM request_log WHERE request_kind = 'search')
      ON lower(track_title) LIKE '%' || lower(search_term) || '%'
      OR lower(artist_name) LIKE '%' || lower(search_term) || '%'
      OR lower(album_title) LIKE '%' || lower(search_term) || '%'
    QUALIFY dense_rank() OVER (PARTITION BY search_term ORDER BY track_id) <= 10
)
SELECT search_term, track_id, track_title,
       string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist_names,
       string_agg(DISTINCT album_title, ', ' ORDER BY album_title) AS album_titles
FROM matching
GROUP BY ALL
