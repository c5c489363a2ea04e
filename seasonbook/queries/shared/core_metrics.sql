-- uses: annual_totals
-- One row per athlete-year and core metric.
SELECT
    athlete_id, log_year,
    unnest(['hours', 'activities', 'distance_km', 'elevation_m', 'calories']) AS metric,
    unnest([hours, activities, distance_km, elevation_m, calories]) AS metric_value
FROM annual_totals
