-- What erase_playlists returns, in DuckDB's SQL.
WITH erased AS (
    SELECT *, regexp_full_match(lower(playlist_name), '[\s\pZ\x0b\x85]*titres liké[\s\pZ\x0b\x85]*') AS is_liked_list
    FROM playlists
    WHERE playlist_id IN (SELECT playlist_id FROM request_log WHERE request_kind = 'playlist_delete')
), cleared AS (
    SELECT playlist_id, user_id, track_id
    FROM erased JOIN accounts USING (user_id) JOIN playlist_tracks USING (playlist_id)
    WHERE is_liked_list
), reactions AS (
    SELECT DISTINCT reaction_id, user_id, target_id AS track_id FROM reaction_log WHERE target_type = 'track'
), saved AS (
    SELECT DISTINCT user_id, regexp_extract(piece, '-?[0-9]+')::BIGINT AS track_id
    FROM (SELECT user_id, unnest(string_split(favorite_tracks, ',')) AS piece FROM accounts)
    WHERE regexp_full_match(piece, '[\s\pZ\x0b\x85]*-?[0-9]{1,18}[\s\pZ\x0b\x85]*')
)
SELECT playlist_id,
       (SELECT count(*) FROM playlist_tracks WHERE playlist_id = e.playlist_id) AS entries_removed,
       (SELECT count(*) FROM cleared NATURAL JOIN reactions WHERE playlist_id = e.playlist_id) AS reactions_removed,
       (SELECT count(*) FROM cleared NATURAL JOIN saved WHERE playlist_id = e.playlist_id) AS favorites_removed,
       is_liked_list
FROM erased e
