-- uses: checked_exports, exported_activities
SELECT export_id, athlete_id, log_year, verdict,
    len(elements) AS activities,
    CASE WHEN elements IS NOT NULL THEN coalesce(unreadable, 0) END AS unreadable_starts,
    absent_measures
FROM checked_exports LEFT JOIN (
    SELECT export_id,
        count(*) - count(start_time) AS unreadable,
        concat_ws(',',
            if(count(average_speed) = 0, 'averageSpeed', NULL),
            if(count(calories) = 0, 'calories', NULL),
            if(count(distance) = 0, 'distance', NULL),
            if(count(duration) = 0, 'duration', NULL),
            if(count(elevation_gain) = 0, 'elevationGain', NULL)) AS absent_measures
    FROM exported_activities GROUP BY export_id
) USING (export_id)
