-- What album_track_lists returns, in DuckDB's SQL.
SELECT album_id, track_id, artist_id,
       row_number() OVER (
           PARTITION BY album_id ORDER BY track_disk_number NULLS LAST, track_title NULLS LAST, track_id, artist_id
       ) AS place,
       total_links, album_title, track_title, artist_name,
       if(track_duration >= 0, printf('%d:%02d', track_duration // 60, track_duration % 60), NULL) AS duration_text
FROM (SELECT *, count(*) OVER (PARTITION BY album_id) AS total_links FROM (SELECT DISTINCT * FROM artist_album_track))
JOIN albums USING (album_id)
JOIN tracks USING (track_id)
JOIN artists USING (artist_id)
