-- What track_details returns, in DuckDB's SQL.
WITH listed AS (
    SELECT DISTINCT track_id, regexp_extract(piece, '-?[0-9]+')::BIGINT AS genre_id
    FROM (SELECT track_id, unnest(string_split(track_genre, ',')) AS piece FROM tracks)
    WHERE regexp_full_match(piece, '[\s\pZ\x0b\x85]*-?[0-9]{1,18}[\s\pZ\x0b\x85]*')
), titles AS (
    SELECT track_id, list(genre_title ORDER BY genre_id) AS genre_titles
    FROM listed JOIN genres USING (genre_id)
    WHERE genre_title IS NOT NULL
    GROUP BY track_id
), first_albums AS (
    SELECT track_id, min(album_id) AS album_id FROM artist_album_track JOIN albums USING (album_id) GROUP BY ALL
), first_artists AS (
    SELECT track_id, min(artist_id) AS artist_id FROM artist_album_track JOIN artists USING (artist_id) GROUP BY ALL
)
SELECT track_id, album_id, artist_id, artist_favorites, track_title, album_title, album_type, artist_name,
       artist_location, album_date_released, coalesce(genre_titles, []) AS genre_titles
FROM tracks
LEFT JOIN titles USING (track_id)
LEFT JOIN first_albums USING (track_id)
LEFT JOIN first_artists USING (track_id)
LEFT JOIN albums USING (album_id)
LEFT JOIN artists USING (artist_id)
