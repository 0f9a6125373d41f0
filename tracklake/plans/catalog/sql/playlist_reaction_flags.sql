-- What playlist_reaction_flags returns, in DuckDB's SQL.
WITH last_reactions AS (
    SELECT user_id, target_id AS track_id, reacted_at, reaction_action, reaction_value
    FROM reaction_log
    WHERE target_type = 'track'
      AND target_id IN (SELECT track_id FROM tracks)
      AND user_id IN (SELECT user_id FROM accounts)
      AND reaction_action IN ('like', 'dislike', 'favorite')
      AND reaction_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, target_id ORDER BY reacted_at DESC, reaction_id DESC) = 1
)
SELECT playlist_id, track_id, user_id,
       coalesce(reaction_value AND reaction_action = 'like', false) AS liked,
       coalesce(reaction_value AND reaction_action = 'dislike', false) AS disliked,
       coalesce(reaction_value AND reaction_action <> 'dislike', false) AS favorite
FROM playlist_tracks
JOIN playlists USING (playlist_id)
LEFT JOIN last_reactions USING (user_id, track_id)
WHERE user_id IS NOT NULL
