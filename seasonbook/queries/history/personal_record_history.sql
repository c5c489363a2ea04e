-- uses: clean_log
SELECT seq, metric, athlete_id, sport, start_time, record_value,
    max(record_value) OVER (
        PARTITION BY athlete_id, sport, metric ORDER BY start_time, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_value
FROM (
    SELECT *,
        unnest(['duration', 'distance', 'calories']) AS metric,
        unnest([seconds, distance, calories]) AS record_value
    FROM clean_log
)
WHERE record_value > 0
QUALIFY previous_value IS NULL OR record_value > previous_value
