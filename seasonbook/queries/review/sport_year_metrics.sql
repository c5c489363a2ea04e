-- uses: clean_log
SELECT athlete_id, log_year, sport,
    count(*) AS activities,
    sum(seconds) / 3600 AS hours,
    sum(seconds) / 3600 / count(*) AS mean_hours,
    sum(distance) / 1000 AS distance_km,
    sum(elevation_gain) AS elevation_m,
    sum(calories) AS calories,
    CASE WHEN year_seconds > 0 THEN sum(seconds) / year_seconds END AS time_share
FROM (
    SELECT *, sum(seconds) OVER (PARTITION BY athlete_id, log_year) AS year_seconds FROM clean_log
)
GROUP BY athlete_id, log_year, sport, year_seconds
