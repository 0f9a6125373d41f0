-- What genres_in_use returns, in DuckDB's SQL.
WITH listed AS (
    SELECT DISTINCT track_id, regexp_extract(piece, '-?[0-9]+')::BIGINT AS genre_id
    FROM (SELECT track_id, unnest(string_split(track_genre, ',')) AS piece FROM tracks)
    WHERE regexp_full_match(piece, '[\s\pZ\x0b\x85]*-?[0-9]{1,18}[\s\pZ\x0b\x85]*')
)
SELECT 'main' AS used_as, genre_title, count(DISTINCT track_id) AS track_count
FROM tracks JOIN genres ON track_genre_top = genre_title
GROUP BY genre_title
UNION ALL
SELECT 'listed', genre_title, count(DISTINCT track_id)
FROM listed JOIN genres USING (genre_id)
WHERE genre_title IS NOT NULL
GROUP BY genre_title
