-- What top_titles_by_main_genre returns, in DuckDB's SQL.
SELECT track_genre_top,
       row_number() OVER (PARTITION BY track_genre_top ORDER BY score DESC NULLS FIRST, track_title NULLS LAST) AS place,
       track_title, listens, favorites, score
FROM (
    SELECT track_genre_top, track_title, sum(track_listens)::BIGINT AS listens,
           sum(track_favorite)::BIGINT AS favorites, listens + favorites AS score
    FROM tracks
    WHERE track_genre_top IS NOT NULL
    GROUP BY track_genre_top, track_title
)
QUALIFY place <= 5
