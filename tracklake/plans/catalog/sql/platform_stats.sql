-- What platform_stats returns, in DuckDB's SQL.
SELECT *, CASE WHEN track_count = 0 THEN 0 ELSE 100 * vector_count / track_count END AS vector_percent
FROM (
    SELECT (SELECT count(*) FROM accounts) AS user_count,
           (SELECT count(*) FROM accounts WHERE user_status = 'admin') AS admin_count,
           (SELECT count(*) FROM accounts WHERE user_status = 'super_admin') AS super_admin_count,
           (SELECT count(*) FROM accounts WHERE user_status = 'banned') AS banned_count,
           (SELECT count(*) FROM tracks) AS track_count,
           (SELECT count(*) FROM albums) AS album_count,
           (SELECT count(*) FROM artists) AS artist_count,
           (SELECT count(*) FROM playlists) AS playlist_count,
           (SELECT count(*) FROM genres) AS genre_count,
           (SELECT count(audio_vector) FROM tracks JOIN track_audio USING (track_id)) AS vector_count
)
