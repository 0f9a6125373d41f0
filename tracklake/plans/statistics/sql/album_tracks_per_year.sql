-- What album_tracks_per_year returns, in DuckDB's SQL.
SELECT year(album_date_released) AS release_year, count(*) AS album_count, avg(album_tracks) AS mean_tracks
FROM albums
WHERE album_date_released IS NOT NULL AND album_tracks IS NOT NULL
GROUP BY release_year
