-- uses: clean_log, read_daily_weights
SELECT sport,
    count(*) AS activities,
    count(DISTINCT athlete_id) AS athletes,
    quantile_cont(met, 0.25) AS met_q1,
    quantile_cont(met, 0.5) AS met_median,
    quantile_cont(met, 0.75) AS met_q3
FROM (
    SELECT sport, a.athlete_id, calories / (duration / 3600 * weight_kg) AS met
    FROM clean_log a
    JOIN read_daily_weights w ON w.athlete_id = a.athlete_id AND weigh_date = activity_date
    WHERE duration > 0 AND calories > 0 AND weight_kg > 0
)
GROUP BY sport
