-- uses: stress_points, clean_log
WITH active AS (SELECT DISTINCT athlete_id, activity_date FROM clean_log)
SELECT p.athlete_id,
    CASE WHEN same_day.athlete_id IS NOT NULL THEN 'active'
        WHEN day_before.athlete_id IS NOT NULL THEN 'day_after' ELSE 'rest' END AS day_type,
    count(DISTINCT sample_date) AS measured_days,
    count(*) AS samples,
    avg(score) AS mean_stress,
    avg((score > 70)::INT) AS high_share
FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM stress_points) p
LEFT JOIN active same_day
    ON same_day.athlete_id = p.athlete_id AND same_day.activity_date = sample_date
LEFT JOIN active day_before
    ON day_before.athlete_id = p.athlete_id AND day_before.activity_date = sample_date - 1
GROUP BY ALL
