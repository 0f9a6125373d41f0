-- What genre_tree_rollup returns, in DuckDB's SQL.
WITH RECURSIVE listed AS (
    SELECT DISTINCT track_id, regexp_extract(piece, '-?[0-9]+')::BIGINT AS genre_id
    FROM (SELECT track_id, unnest(string_split(track_genre, ',')) AS piece FROM tracks)
    WHERE regexp_full_match(piece, '[\s\pZ\x0b\x85]*-?[0-9]{1,18}[\s\pZ\x0b\x85]*')
), chains (genre_id, ancestor, seen) AS (
    SELECT genre_id, genre_id, [genre_id] FROM genres
    UNION ALL
    SELECT chains.genre_id, parent.genre_id, list_append(seen, parent.genre_id)
    FROM chains
    JOIN genres child ON child.genre_id = ancestor
    JOIN genres parent ON parent.genre_id = child.genre_parent_id
    WHERE NOT list_contains(seen, parent.genre_id)
), counts AS (
    SELECT ancestor AS genre_id,
           count(*) FILTER (ancestor = chains.genre_id) AS own_tracks,
           count(DISTINCT track_id) AS tree_tracks
    FROM chains JOIN listed USING (genre_id)
    GROUP BY ancestor
)
SELECT genre_id, arg_max(ancestor, len(seen)) AS root_id, max(len(seen)) - 1 AS depth,
       coalesce(own_tracks, 0) AS own_tracks, coalesce(tree_tracks, 0) AS tree_tracks
FROM chains LEFT JOIN counts USING (genre_id)
GROUP BY ALL
