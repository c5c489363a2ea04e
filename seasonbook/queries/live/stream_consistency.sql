-- uses: active_day_calendar
SELECT athlete_id, log_year,
    count(*) FILTER (NOT is_active)::INT AS rest_days,
    max(run_length) FILTER (is_active) AS longest_active_streak,
    max(calendar_date) FILTER (is_active) AS last_active_date,
    arg_max(run_length, calendar_date) FILTER (is_active) AS current_streak
FROM active_day_calendar
GROUP BY athlete_id, log_year
HAVING bool_or(is_active)
