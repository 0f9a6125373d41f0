-- What apply_reactions returns, in DuckDB's SQL.
SELECT CASE
           WHEN target_type NOT IN ('track', 'album', 'artist') THEN 'bad_type'
           WHEN user_id IS NULL OR reaction_value IS NULL
                OR coalesce(reaction_action, '') NOT IN ('like', 'dislike', 'favorite') THEN 'bad_payload'
           WHEN user_id NOT IN (SELECT user_id FROM accounts) THEN 'unknown_user'
           WHEN target_type = 'track' AND target_id IN (SELECT track_id FROM tracks) THEN 'accepted'
           WHEN target_type = 'album' AND target_id IN (SELECT album_id FROM albums) THEN 'accepted'
           WHEN target_type = 'artist' AND target_id IN (SELECT artist_id FROM artists) THEN 'accepted'
           ELSE 'unknown_target'
       END AS outcome,
       target_type,
       count(DISTINCT reaction_id) AS reactions,
       count(*) - count(DISTINCT reaction_id) AS copies,
       count(DISTINCT user_id) AS users
FROM reaction_log
GROUP BY ALL
