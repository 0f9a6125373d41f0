-- What disliked_tracks returns, in DuckDB's SQL.
WITH last_reactions AS (
    SELECT user_id, target_id AS track_id, reacted_at, reaction_action, reaction_value
    FROM reaction_log
    WHERE target_type = 'track'
      AND target_id IN (SELECT track_id FROM tracks)
      AND user_id IN (SELECT user_id FROM accounts)
      AND reaction_action IN ('like', 'dislike', 'favorite')
      AND reaction_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, target_id ORDER BY reacted_at DESC, reaction_id DESC) = 1
), names AS (
    SELECT track_id, string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist_names
    FROM artist_album_track JOIN artists USING (artist_id)
    GROUP BY track_id
)
SELECT user_id, track_id, row_number() OVER (PARTITION BY user_id ORDER BY reacted_at DESC, track_id) AS place,
       reacted_at AS disliked_at, track_title, artist_names
FROM last_reactions
JOIN tracks USING (track_id)
LEFT JOIN names USING (track_id)
WHERE reaction_action = 'dislike' AND reaction_value
