-- What artist_features returns, in DuckDB's SQL.
-- NaN is found by its text: Parquet statistics leave it out, and DuckDB then folds a numeric test to false.
SELECT artist_id, artist_favorites,
       (SELECT count(DISTINCT track_id) FROM artist_album_track l WHERE l.artist_id = a.artist_id) AS track_count,
       artist_name, artist_tags, artist_location, artist_associated_label,
       artist_active_year_begin, artist_active_year_end,
       if(artist_discovery::VARCHAR LIKE '%nan', NULL, artist_discovery) AS artist_discovery,
       if(artist_familiarity::VARCHAR LIKE '%nan', NULL, artist_familiarity) AS artist_familiarity,
       if(artist_hotness::VARCHAR LIKE '%nan', NULL, artist_hotness) AS artist_hotness,
       if(artist_discovery_rank::VARCHAR LIKE '%nan', NULL, artist_discovery_rank) AS artist_discovery_rank,
       if(artist_familiarity_rank::VARCHAR LIKE '%nan', NULL, artist_familiarity_rank) AS artist_familiarity_rank,
       if(artist_hotness_rank::VARCHAR LIKE '%nan', NULL, artist_hotness_rank) AS artist_hotness_rank
FROM artists a
