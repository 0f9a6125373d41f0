-- What genre_track_lists returns, in DuckDB's SQL.
WITH listed AS (
    SELECT DISTINCT track_id, regexp_extract(piece, '-?[0-9]+')::BIGINT AS genre_id
    FROM (SELECT track_id, unnest(string_split(track_genre, ',')) AS piece FROM tracks)
    WHERE regexp_full_match(piece, '[\s\pZ\x0b\x85]*-?[0-9]{1,18}[\s\pZ\x0b\x85]*')
)
SELECT genre_id, track_id, artist_id, album_id,
       row_number() OVER (
           PARTITION BY genre_id ORDER BY track_listens DESC NULLS FIRST, track_id, artist_id, album_id
       ) AS place,
       total_tracks, track_listens, track_title, artist_name, album_title
FROM (SELECT *, count(*) OVER (PARTITION BY genre_id) AS total_tracks FROM listed)
JOIN genres USING (genre_id)
JOIN tracks USING (track_id)
JOIN artist_album_track USING (track_id)
JOIN artists USING (artist_id)
LEFT JOIN albums USING (album_id)
