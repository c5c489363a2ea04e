-- uses: year_days
SELECT athlete_id, log_year, calendar_date, active_calories,
    active_calories + 2450 AS total_calories,
    avg(active_calories + 2450) OVER (
        PARTITION BY athlete_id, log_year ORDER BY calendar_date ROWS 13 PRECEDING) AS trend_14d
FROM year_days
