-- uses: parsed_log
-- The logged rows with a readable start, labelled, with missing measures as 0.
SELECT
    seq, athlete_id, log_year, activity_id, received_at, type_key, start_time, duration,
    start_time::DATE AS activity_date,
    coalesce(sport, 'Other') AS sport,
    coalesce(duration, 0) AS seconds,
    coalesce(distance, 0) AS distance,
    coalesce(calories, 0) AS calories,
    coalesce(elevation_gain, 0) AS elevation_gain,
    coalesce(average_speed, 0) AS average_speed
FROM parsed_log LEFT JOIN sport_labels USING (type_key)
WHERE start_time IS NOT NULL
