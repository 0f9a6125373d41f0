-- What related_albums returns, in DuckDB's SQL.
WITH keywords AS (
    SELECT DISTINCT album_id, lower(word) AS keyword
    FROM (SELECT album_id, unnest(regexp_extract_all(album_information, '\p{L}{4,}')) AS word FROM albums)
    WHERE lower(word) NOT IN ('this', 'that', 'with', 'without', 'upon', 'from', 'they')
), pairs AS (
    SELECT own.album_id, other.album_id AS related_album_id, count(*) AS shared_keywords
    FROM keywords AS own JOIN keywords AS other ON own.keyword = other.keyword AND own.album_id <> other.album_id
    GROUP BY ALL
)
SELECT pairs.album_id,
       row_number() OVER (PARTITION BY pairs.album_id ORDER BY shared_keywords DESC, related_album_id) AS place,
       related_album_id, shared_keywords, album_title AS related_title
FROM pairs JOIN albums ON albums.album_id = related_album_id
QUALIFY place <= 10
