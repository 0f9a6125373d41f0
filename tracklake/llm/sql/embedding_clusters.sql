WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), states(moves, centroids) AS (
    SELECT 0, list(vector ORDER BY sha256('1:' || vec_id) NULLS LAST, vector)[:16] FROM vectors
    UNION ALL (
        WITH assigned AS (
            SELECT moves, centroids, vector,
                   [list_sum([(vector[d] - c[d]) * (vector[d] - c[d]) FOR d IN range(1, 65)]) FOR c IN centroids] AS distances
            FROM states, vectors
            WHERE moves < 3
        ), members AS (
            SELECT moves, any_value(centroids) AS centroids, list_position(distances, list_min(distances)) AS place,
                   list(vector) AS own
            FROM assigned
            GROUP BY moves, place
        ), means AS (
            SELECT moves, any_value(centroids) AS centroids, list(place ORDER BY place) AS places,
                   list([floor(list_sum([v[d] FOR v IN own]) / len(own))::BIGINT FOR d IN range(1, 65)] ORDER BY place) AS moved
            FROM members
            GROUP BY moves
        )
        SELECT moves + 1, [coalesce(moved[list_position(places, p)], centroids[p]) FOR p IN range(1, len(centroids) + 1)]
        FROM means
    )
), measured AS (
    SELECT vec_id, centroids,
           [list_sum([(vector[d] - c[d]) * (vector[d] - c[d]) FOR d IN range(1, 65)]) FOR c IN centroids] AS distances
    FROM states, vectors
    WHERE moves = 3
), nearest AS (
    SELECT *, list_position(distances, list_min(distances)) AS place, list_min(distances)::BIGINT AS distance FROM measured
)
SELECT vec_id, (place - 1)::INTEGER AS cluster, distance,
       (sum(distance) OVER (PARTITION BY place))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroids[place], ',')) AS centroid_sha256
FROM nearest
