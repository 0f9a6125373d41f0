-- What stream_favorite_counters returns, in DuckDB's SQL. The stop at zero makes up for the deepest dip below it.
WITH targets AS (
    SELECT 'track' AS target_type, track_id AS target_id, coalesce(track_favorite, 0) AS start_count FROM tracks
    UNION ALL SELECT 'album', album_id, coalesce(album_favorites, 0) FROM albums
    UNION ALL SELECT 'artist', artist_id, coalesce(artist_favorites, 0) FROM artists
), steps AS (
    SELECT *, if(reaction_value, 1, -1) AS step,
           start_count + sum(step) OVER (PARTITION BY target_type, target_id ORDER BY reacted_at, reaction_id) AS level
    FROM (SELECT DISTINCT * FROM reaction_log) JOIN targets USING (target_type, target_id)
    WHERE reaction_action = 'favorite' AND reaction_value IS NOT NULL AND user_id IN (SELECT user_id FROM accounts)
)
SELECT target_type, target_id, start_count, count(*) AS actions,
       (start_count + sum(step) - least(min(level) FILTER (step < 0), 0))::BIGINT AS final_count
FROM steps
GROUP BY target_type, target_id, start_count
