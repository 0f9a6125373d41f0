-- What search_tracks_with_vectors returns, in DuckDB's SQL.
SELECT search_term,
       row_number() OVER (PARTITION BY search_term ORDER BY has_vector DESC, length(track_title), track_id) AS place,
       track_id, track_title, has_vector
FROM (SELECT track_id, track_title, audio_vector IS NOT NULL AS has_vector FROM tracks LEFT JOIN track_audio USING (track_id))
JOIN (SELECT DISTINCT search_term FROM request_log WHERE request_kind = 'search')
  ON lower(track_title) LIKE '%' || lower(search_term) || '%'
QUALIFY place <= 10
