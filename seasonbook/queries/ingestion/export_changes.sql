-- uses: parsed_log, latest_exports, exported_activities
WITH stored AS (
    SELECT * FROM parsed_log SEMI JOIN latest_exports USING (athlete_id, log_year)
    QUALIFY seq = max(seq) OVER (PARTITION BY athlete_id, log_year, activity_id)
), exported AS (
    SELECT * FROM exported_activities
    SEMI JOIN latest_exports USING (export_id)
    SEMI JOIN activity_log USING (athlete_id, log_year)
    WHERE activity_id IS NOT NULL
    QUALIFY element_no = max(element_no) OVER (PARTITION BY export_id, activity_id)
)
SELECT athlete_id, log_year, activity_id,
    CASE WHEN seq IS NULL THEN 'added' WHEN element_no IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    s.calories AS calories_before,
    e.calories AS calories_after
FROM stored s FULL JOIN exported e USING (athlete_id, log_year, activity_id)
WHERE seq IS NULL OR element_no IS NULL
    OR [s.type_key, s.start_time_local] IS DISTINCT FROM [e.type_key, e.start_time_local]
    OR [s.duration, s.distance, s.calories, s.elevation_gain, s.average_speed]
        IS DISTINCT FROM [e.duration, e.distance, e.calories, e.elevation_gain, e.average_speed]
