-- uses: active_day_calendar
SELECT athlete_id, log_year,
    count(*) FILTER (is_active)::INT AS active_days,
    count(*) FILTER (NOT is_active)::INT AS rest_days,
    max(if(is_active, run_length, 0)) AS longest_active_streak,
    max(if(is_active, 0, run_length)) AS longest_off_streak
FROM active_day_calendar
GROUP BY athlete_id, log_year
