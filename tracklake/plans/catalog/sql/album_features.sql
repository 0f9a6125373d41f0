-- What album_features returns, in DuckDB's SQL.
SELECT album_id, album_tracks, album_listens, album_favorites, album_title, album_type, album_image_file, album_tags,
       string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist_names, album_date_released
FROM albums
LEFT JOIN artist_album_track USING (album_id)
LEFT JOIN artists USING (artist_id)
GROUP BY ALL
