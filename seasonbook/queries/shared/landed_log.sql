-- uses: clean_log, earliest_exports, exported_activities
-- The clean log, and the first export of each athlete-year that the log lacks.
SELECT athlete_id, log_year, sport, activity_date,
    duration, distance, calories, elevation_gain, average_speed
FROM clean_log
UNION ALL
SELECT athlete_id, log_year, coalesce(sport, 'Other'), start_time::DATE,
    duration, coalesce(distance, 0), coalesce(calories, 0), coalesce(elevation_gain, 0),
    coalesce(average_speed, 0)
FROM exported_activities
LEFT JOIN sport_labels USING (type_key)
SEMI JOIN earliest_exports USING (export_id)
ANTI JOIN activity_log USING (athlete_id, log_year)
WHERE start_time IS NOT NULL
