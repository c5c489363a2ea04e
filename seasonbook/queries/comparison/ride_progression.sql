-- uses: compared_log
SELECT seq, athlete_id, log_year, distance / 1000 AS distance_km, elevation_gain AS elevation_m
FROM compared_log
WHERE sport = 'Cycling'
