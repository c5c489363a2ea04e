-- uses: clean_log
SELECT athlete_id, log_year, seq, activity_date,
    distance / 1000 AS distance_km,
    average_speed * 3.6 AS speed_kmh,
    count(*) OVER (PARTITION BY athlete_id, log_year) AS qualifying_rides
FROM clean_log
WHERE sport = 'Cycling' AND distance / 1000 >= 50
QUALIFY row_number() OVER (PARTITION BY athlete_id, log_year ORDER BY average_speed DESC, seq) = 1
