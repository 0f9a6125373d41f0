-- What search_albums returns, in DuckDB's SQL.
SELECT search_term,
       row_number() OVER (PARTITION BY search_term ORDER BY album_date_released DESC NULLS FIRST, album_id) AS place,
       album_id,
       count(*) OVER (PARTITION BY search_term) AS total,
       min(if(album_title = search_term, album_id, NULL)) OVER (PARTITION BY search_term) AS exact_album_id,
       album_title, album_date_released
FROM albums
JOIN (SELECT DISTINCT search_term FROM request_log WHERE request_kind = 'search')
  ON lower(album_title) LIKE '%' || lower(search_term) || '%'
QUALIFY place <= 50
