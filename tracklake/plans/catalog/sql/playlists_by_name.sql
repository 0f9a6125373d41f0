-- What playlists_by_name returns, in DuckDB's SQL.
SELECT *,
       (SELECT coalesce(max(track_position) + 1, 0) FROM playlist_tracks WHERE playlist_id = named.playlist_id)
           AS next_position
FROM (
    SELECT user_id, lower(playlist_name) AS name, min(playlist_id) AS playlist_id, count(*) AS namesakes
    FROM playlists
    WHERE user_id IS NOT NULL
    GROUP BY ALL
) named
