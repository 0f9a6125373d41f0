-- What track_features returns, in DuckDB's SQL.
-- NaN is found by its text: Parquet statistics leave it out, and DuckDB then folds a numeric test to false.
WITH of_albums AS (
    SELECT track_id,
           array_to_string(list_sort(list(DISTINCT album_id)), ',') AS album_ids,
           string_agg(DISTINCT album_title, ', ' ORDER BY album_title) AS album_titles
    FROM artist_album_track JOIN albums USING (album_id)
    GROUP BY track_id
), of_artists AS (
    SELECT track_id,
           array_to_string(list_sort(list(DISTINCT artist_id)), ',') AS artist_ids,
           string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist_names
    FROM artist_album_track JOIN artists USING (artist_id)
    GROUP BY track_id
), analysed AS (
    SELECT *, [CASE WHEN isfinite(value) THEN value END FOR value IN [
        try_cast(regexp_extract(cell, '^[\s\pZ\x0b\x85]*(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)[\s\pZ\x0b\x85]*$', 1) AS DOUBLE)
        FOR cell IN [acousticness, danceability, energy, instrumentalness, liveness, speechiness, tempo, valence]
    ]] AS features
    FROM track_audio
)
SELECT track_id, track_duration, track_listens, track_favorite, track_title, track_genre_top,
       album_ids, album_titles, artist_ids, artist_names,
       if(track_interest::VARCHAR LIKE '%nan', NULL, track_interest) AS track_interest,
       features[1] AS acousticness,
       features[2] AS danceability,
       features[3] AS energy,
       features[4] AS instrumentalness,
       features[5] AS liveness,
       features[6] AS speechiness,
       features[7] AS tempo,
       features[8] AS valence,
       if(song_currency::VARCHAR LIKE '%nan', NULL, song_currency) AS song_currency,
       if(song_hotness::VARCHAR LIKE '%nan', NULL, song_hotness) AS song_hotness,
       if(song_currency_rank::VARCHAR LIKE '%nan', NULL, song_currency_rank) AS song_currency_rank,
       if(song_hotness_rank::VARCHAR LIKE '%nan', NULL, song_hotness_rank) AS song_hotness_rank
FROM tracks
LEFT JOIN of_albums USING (track_id)
LEFT JOIN of_artists USING (track_id)
LEFT JOIN analysed USING (track_id)
