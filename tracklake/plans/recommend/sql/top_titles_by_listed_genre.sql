-- What top_titles_by_listed_genre returns, in DuckDB's SQL.
WITH listed AS (
    SELECT DISTINCT track_id, regexp_extract(piece, '-?[0-9]+')::BIGINT AS genre_id
    FROM (SELECT track_id, unnest(string_split(track_genre, ',')) AS piece FROM tracks)
    WHERE regexp_full_match(piece, '[\s\pZ\x0b\x85]*-?[0-9]{1,18}[\s\pZ\x0b\x85]*')
)
SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id ORDER BY score DESC NULLS FIRST, track_title NULLS LAST) AS place,
       genre_title, track_title, listens, favorites, score
FROM (
    SELECT genre_id, genre_title, track_title, sum(track_listens)::BIGINT AS listens,
           sum(track_favorite)::BIGINT AS favorites, listens + favorites AS score
    FROM listed JOIN genres USING (genre_id) JOIN tracks USING (track_id)
    GROUP BY genre_id, genre_title, track_title
)
QUALIFY place <= 5
