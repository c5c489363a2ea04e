-- uses: clean_log
WITH dated AS (
    SELECT *,
        max(activity_date) OVER (PARTITION BY athlete_id) AS cutoff_date,
        strftime(activity_date, '%m%d') <= strftime(cutoff_date, '%m%d') AS in_stretch,
        in_stretch AND log_year = 2024 AS in_1,
        in_stretch AND log_year = 2025 AS in_2
    FROM clean_log
    WHERE year(start_time) = log_year AND log_year IN (2024, 2025)
    QUALIFY count(DISTINCT log_year) OVER (PARTITION BY athlete_id) = 2
)
SELECT athlete_id, cutoff_date,
    count(*) FILTER (in_1) AS activities_1,
    count(*) FILTER (in_2) AS activities_2,
    sum(if(in_1, seconds, 0)) / 3600 AS hours_1,
    sum(if(in_2, seconds, 0)) / 3600 AS hours_2,
    (dayofyear(make_date(2024, month(cutoff_date), day(cutoff_date)))
        - count(DISTINCT activity_date) FILTER (in_1))::INT AS rest_days_1,
    (dayofyear(cutoff_date) - count(DISTINCT activity_date) FILTER (in_2))::INT AS rest_days_2,
    (hours_2 - hours_1) / nullif(hours_1, 0) * 100 AS hours_delta_pct
FROM dated
GROUP BY athlete_id, cutoff_date
