-- What paged_listings returns, in DuckDB's SQL.
WITH placed (listing, entry_id, label, place) AS (
    SELECT 'tracks', track_id, track_title, row_number() OVER (ORDER BY track_listens DESC NULLS FIRST, track_id)
    FROM tracks
    UNION ALL
    SELECT 'artists', artist_id, artist_name, row_number() OVER (ORDER BY artist_favorites DESC NULLS FIRST, artist_id)
    FROM artists
    UNION ALL
    SELECT 'albums', album_id, album_title, row_number() OVER (ORDER BY album_date_released DESC NULLS FIRST, album_id)
    FROM albums
    UNION ALL
    SELECT 'genres', genre_id, genre_title, row_number() OVER (ORDER BY genre_tracks DESC NULLS FIRST, genre_id)
    FROM genres
    UNION ALL
    SELECT 'users', user_id, user_mail, row_number() OVER (ORDER BY user_id)
    FROM accounts
)
SELECT listing, entry_id, place, (place - 1) // if(listing = 'genres', 500, 50) + 1 AS page,
       count(*) OVER (PARTITION BY listing) AS total, label
FROM placed
