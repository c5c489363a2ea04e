-- uses: landed_years
WITH metrics AS (
    SELECT athlete_id, log_year,
        unnest(['hours', 'activities', 'distance_km', 'elevation_m', 'calories',
            'rest_days', 'longest_active_streak', 'longest_off_streak']) AS metric,
        unnest([hours, activities, distance_km, elevation_m, calories,
            rest_days, longest_active_streak, longest_off_streak]) AS metric_value
    FROM landed_years
)
SELECT athlete_id, metric, a.metric_value AS value_1, b.metric_value AS value_2,
    (value_2 - value_1) / nullif(value_1, 0) * 100 AS delta_pct,
    coalesce(if(delta_pct > 0, '+', '') || printf('%.1f%%', delta_pct), '+∞%') AS delta_label
FROM metrics a JOIN metrics b USING (athlete_id, metric)
WHERE a.log_year = 2024 AND b.log_year = 2025
