-- What account_details returns, in DuckDB's SQL.
SELECT user_id, user_firstname, user_lastname, user_mail, user_phonenumber, user_age, user_gender, user_location,
       user_status, user_year_created,
       (SELECT count(*) FROM playlists p WHERE p.user_id = a.user_id) AS playlist_count,
       coalesce(favorite_tracks, favorite_artists, favorite_genres) IS NOT NULL AS has_favorites
FROM accounts a
