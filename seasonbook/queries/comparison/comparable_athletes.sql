-- uses: clean_log
SELECT athlete_id,
    count(*) FILTER (log_year = 2024) AS activities_1,
    count(*) FILTER (log_year = 2025) AS activities_2,
    activities_1 > 0 AND activities_2 > 0 AS comparable,
    CASE WHEN activities_1 = 0 THEN 2024 WHEN activities_2 = 0 THEN 2025 END AS missing_year
FROM clean_log
WHERE log_year IN (2024, 2025)
GROUP BY athlete_id
