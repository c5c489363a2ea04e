-- uses: clean_log
SELECT seq, athlete_id, log_year, sport, start_time, activity_date,
    month(start_time)::INT AS month_no,
    strftime(start_time, '%b') AS month_name,
    dayofyear(start_time)::INT AS day_of_year,
    (isodow(start_time) - 1)::INT AS weekday_no,
    hour(start_time)::INT AS hour_of_day,
    duration / 3600 AS duration_hours,
    distance / 1000 AS distance_km,
    average_speed * 3.6 AS average_speed_kmh,
    calories, elevation_gain
FROM clean_log
