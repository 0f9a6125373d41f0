-- What genre_share_by_decade returns, in DuckDB's SQL.
WITH dated AS (
    SELECT year(track_date_recorded) // 10 * 10 AS decade, track_genre_top, track_id
    FROM tracks
    WHERE track_genre_top IS NOT NULL AND year(track_date_recorded) > 1900
)
SELECT decade, track_genre_top, count(track_id) AS track_count, 100 * count(track_id) / total AS share_percent
FROM (SELECT decade, count(*) AS total FROM dated GROUP BY decade)
CROSS JOIN (SELECT DISTINCT track_genre_top FROM dated)
LEFT JOIN dated USING (decade, track_genre_top)
GROUP BY decade, track_genre_top, total
