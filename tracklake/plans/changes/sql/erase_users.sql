-- What erase_users returns, in DuckDB's SQL.
SELECT user_id,
       (SELECT count(*) FROM playlists p WHERE p.user_id = a.user_id) AS playlists_released,
       (SELECT count(DISTINCT reaction_id) FROM reaction_log r WHERE r.user_id = a.user_id) AS reactions_removed,
       coalesce(favorite_tracks, favorite_artists, favorite_genres) IS NOT NULL AS had_favorites
FROM accounts a
WHERE user_id IN (SELECT user_id FROM request_log WHERE request_kind = 'account_close')
