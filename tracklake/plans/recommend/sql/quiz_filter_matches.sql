-- What quiz_filter_matches returns, in DuckDB's SQL.
WITH requests AS (
    SELECT DISTINCT request_id, quiz_filter.* FROM request_log WHERE request_kind = 'quiz_draw'
), numbers AS (
    SELECT track_id, [
        try_cast(regexp_extract(cell, '^[\s\p{Z}\x0B\x85]*(-?\d+(\.\d+)?([eE][-+]?\d+)?)[\s\p{Z}\x0B\x85]*$', 1) AS DOUBLE)
        FOR cell IN [instrumentalness, speechiness]
    ] AS shares
    FROM track_audio
), credits AS (
    SELECT track_id, list(lower(artist_name)) AS names FROM artist_album_track JOIN artists USING (artist_id) GROUP BY ALL
), playable AS (
    SELECT *, if(isfinite(shares[1]), shares[1] >= 0.5, NULL) AS instrumental,
           if(isfinite(shares[2]), shares[2] >= 0.5, NULL) AS spoken
    FROM tracks LEFT JOIN numbers USING (track_id) LEFT JOIN credits USING (track_id)
    WHERE track_file <> ''
)
SELECT request_id, count(track_id) FILTER (
    (coalesce(genre, '') = '' OR lower(track_genre_top) LIKE '%' || lower(genre) || '%')
    AND (coalesce(lang, '') = '' OR lower(track_language_code) LIKE lower(lang) || '%')
    AND (coalesce(artist, '') = '' OR len([name FOR name IN names IF name LIKE '%' || lower(artist) || '%']) > 0)
    AND CASE popularity
        WHEN 'high' THEN track_listens >= 5000
        WHEN 'medium' THEN track_listens BETWEEN 1000 AND 4999
        WHEN 'low' THEN track_listens < 1000
        ELSE true
    END
    AND CASE track_type
        WHEN 'instrumental' THEN instrumental
        WHEN 'spoken' THEN spoken
        WHEN 'vocal' THEN NOT instrumental AND NOT spoken
        ELSE true
    END
    AND (coalesce(min_year, 0) = 0 OR year(track_date_recorded) >= min_year)
) AS matches
FROM requests LEFT JOIN playable ON true
GROUP BY request_id
