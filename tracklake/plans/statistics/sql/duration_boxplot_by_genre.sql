-- What duration_boxplot_by_genre returns, in DuckDB's SQL.
WITH overall AS (
    SELECT quantile_cont(track_duration, 0.25) AS low, quantile_cont(track_duration, 0.75) AS high FROM tracks
), kept AS (
    SELECT track_genre_top, track_duration
    FROM tracks, overall
    WHERE track_duration BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
), boxes AS (
    SELECT track_genre_top, quantile_cont(track_duration, 0.25) AS q1, quantile_cont(track_duration, 0.5) AS median,
           quantile_cont(track_duration, 0.75) AS q3
    FROM kept
    GROUP BY track_genre_top
), placed AS (
    SELECT *, track_duration BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM kept JOIN boxes USING (track_genre_top)
)
SELECT track_genre_top, count(*) AS track_count,
       min(track_duration) FILTER (inside) AS whisker_low, max(track_duration) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers, q1, median, q3
FROM placed
GROUP BY ALL
