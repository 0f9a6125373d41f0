-- What admin_user_search returns, in DuckDB's SQL.
SELECT request_id, user_id,
       count(*) OVER (PARTITION BY request_id) AS total,
       coalesce(owned, 0) AS playlist_count,
       user_mail, user_status,
       coalesce(favorite_tracks, favorite_artists, favorite_genres) IS NOT NULL AS has_favorites
FROM accounts
LEFT JOIN (SELECT user_id, count(*) AS owned FROM playlists GROUP BY user_id) USING (user_id)
JOIN (SELECT DISTINCT request_id, search_term, user_role FROM request_log WHERE request_kind = 'user_search')
  ON (coalesce(user_role, '') = '' OR lower(user_role) = lower(user_status))
 AND (coalesce(search_term, '') = ''
      OR lower(user_firstname) LIKE '%' || lower(search_term) || '%'
      OR lower(user_lastname) LIKE '%' || lower(search_term) || '%'
      OR lower(user_mail) LIKE '%' || lower(search_term) || '%')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY user_id) <= 50
