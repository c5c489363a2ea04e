-- uses: compared_log, sport_year_metrics
WITH top AS (
    SELECT athlete_id, sport,
        row_number() OVER (PARTITION BY athlete_id ORDER BY sum(seconds) DESC, sport)::INT
            AS sport_rank
    FROM compared_log GROUP BY athlete_id, sport
), metrics AS (
    SELECT athlete_id, log_year, sport,
        unnest(['hours', 'activities', 'mean_hours', 'distance_km', 'elevation_m', 'calories'])
            AS metric,
        unnest([hours, activities, mean_hours, distance_km, elevation_m, calories]) AS metric_value
    FROM sport_year_metrics
)
SELECT athlete_id, sport, metric, sport_rank,
    sum(if(log_year = 2024, metric_value, 0)) AS value_1,
    sum(if(log_year = 2025, metric_value, 0)) AS value_2,
    (value_2 - value_1) / nullif(value_1, 0) * 100 AS delta_pct
FROM top JOIN metrics USING (athlete_id, sport)
WHERE sport_rank <= 5
GROUP BY athlete_id, sport, metric, sport_rank
HAVING value_1 + value_2 > 0
