-- uses: clean_log
-- Every date of each athlete-year, with the activities that start on it.
SELECT athlete_id, log_year, activity_date AS calendar_date,
    count(seq) AS activities,
    coalesce(sum(calories), 0) AS active_calories
FROM (
    SELECT athlete_id, log_year, unnest(generate_series(
        make_date(log_year, 1, 1), make_date(log_year, 12, 31), INTERVAL 1 DAY
    ))::DATE AS activity_date
    FROM (SELECT DISTINCT athlete_id, log_year FROM clean_log)
) LEFT JOIN clean_log USING (athlete_id, log_year, activity_date)
GROUP BY ALL
