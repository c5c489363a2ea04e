-- uses: compared_log, sport_year_metrics
-- Each compared activity once for every sport that its athlete's mix shows.
WITH kept AS (
    SELECT athlete_id, list(sport) AS sports
    FROM sport_year_metrics WHERE log_year IN (2024, 2025) AND time_share >= 0.05 GROUP BY ALL
)
SELECT athlete_id, log_year, sport, seconds,
    list_contains(coalesce(sports, []), sport) AS is_kept,
    unnest(list_distinct(list_append(coalesce(sports, []), 'Other'))) AS shown
FROM compared_log LEFT JOIN kept USING (athlete_id)
