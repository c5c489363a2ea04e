-- uses: clean_log, estimate_session_calories
SELECT athlete_id, log_year,
    count(*) FILTER (added) AS sessions_added,
    sum(if(added, calories, 0))::BIGINT AS calories_added,
    count(*) AS activities,
    sum(seconds) / 3600 AS hours,
    sum(calories) AS calories,
    (dayofyear(make_date(log_year, 12, 31)) - count(DISTINCT activity_date)
        FILTER (year(activity_date) = log_year AND NOT added))::INT AS rest_days_before,
    (dayofyear(make_date(log_year, 12, 31)) - count(DISTINCT activity_date)
        FILTER (year(activity_date) = log_year))::INT AS rest_days
FROM (
    SELECT athlete_id, log_year, activity_date, seconds, calories, false AS added FROM clean_log
    UNION ALL
    SELECT athlete_id, year(start_local)::INT, start_local::DATE, duration_s, calories, true
    FROM estimate_session_calories
)
GROUP BY athlete_id, log_year
