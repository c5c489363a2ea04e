-- uses: clean_log
WITH days AS (
    SELECT athlete_id, log_year, sum(calories) AS burned
    FROM clean_log GROUP BY athlete_id, log_year, activity_date HAVING burned > 0
), boxes AS (
    SELECT athlete_id, log_year, count(*)::INT AS workout_days,
        quantile_cont(burned, 0.25) AS q1,
        quantile_cont(burned, 0.5) AS q2,
        quantile_cont(burned, 0.75) AS q3
    FROM days GROUP BY ALL
)
SELECT athlete_id, log_year, workout_days, q1, q2, q3,
    least(q1, min(burned) FILTER (burned >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(burned) FILTER (burned <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    coalesce(list(burned ORDER BY burned)
        FILTER (burned < q1 - 1.5 * (q3 - q1) OR burned > q3 + 1.5 * (q3 - q1)), []) AS outliers
FROM days JOIN boxes USING (athlete_id, log_year)
GROUP BY athlete_id, log_year, workout_days, q1, q2, q3
