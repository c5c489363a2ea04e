-- uses: clean_log
SELECT athlete_id, log_year,
    count(*) AS activities,
    sum(seconds) / 3600 AS hours,
    sum(distance) / 1000 AS distance_km,
    sum(elevation_gain) AS elevation_m,
    sum(calories) AS calories
FROM clean_log
GROUP BY athlete_id, log_year
