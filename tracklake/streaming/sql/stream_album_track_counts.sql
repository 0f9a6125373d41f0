-- What stream_album_track_counts returns, in DuckDB's SQL.
WITH stored AS (
    SELECT DISTINCT *, true AS was_present FROM artist_album_track
), asked AS (
    SELECT artist_id, album_id, track_id,
           last(request_kind = 'link_insert' ORDER BY requested_at, request_id) AS present
    FROM request_log
    WHERE request_kind = 'link_delete' OR (
        request_kind = 'link_insert'
        AND artist_id IN (SELECT artist_id FROM artists)
        AND track_id IN (SELECT track_id FROM tracks)
    )
    GROUP BY ALL
), links AS (
    SELECT * FROM stored FULL JOIN asked USING (artist_id, album_id, track_id)
)
SELECT album_id, count(was_present) AS start_count, count(*) FILTER (coalesce(present, was_present)) AS final_count
FROM albums LEFT JOIN links USING (album_id)
GROUP BY album_id
