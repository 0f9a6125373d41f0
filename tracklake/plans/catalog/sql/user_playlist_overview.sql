-- What user_playlist_overview returns, in DuckDB's SQL.
WITH contents AS (
    SELECT playlist_id, count(*) AS entries,
           list(e.track_id ORDER BY track_position, e.track_id) FILTER (t.track_id IS NOT NULL) AS playable
    FROM playlist_tracks e LEFT JOIN tracks t ON t.track_id = e.track_id
    GROUP BY playlist_id
), owned AS (
    SELECT *, regexp_full_match(lower(playlist_name), '[\s\pZ\x0b\x85]*titres liké[\s\pZ\x0b\x85]*') AS is_liked_list
    FROM playlists
    WHERE user_id IS NOT NULL
)
SELECT playlist_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY is_liked_list DESC, created_at DESC, playlist_id) AS place,
       coalesce(entries, 0) AS track_count, playlist_name, is_liked_list,
       coalesce(playable[1:4], []) AS preview_track_ids
FROM owned LEFT JOIN contents USING (playlist_id)
