-- uses: clean_log
WITH measured AS (
    SELECT seq, athlete_id, sport,
        unnest(['duration', 'distance', 'elevation_gain', 'calories']) AS metric,
        unnest([seconds, distance, elevation_gain, calories]) AS metric_value
    FROM clean_log
), quartiles AS (
    SELECT sport, metric,
        quantile_cont(metric_value, 0.25) AS q1, quantile_cont(metric_value, 0.75) AS q3
    FROM measured WHERE metric_value > 0 GROUP BY ALL
)
SELECT seq, metric, athlete_id, sport, metric_value, q3 + 3 * (q3 - q1) AS upper_fence
FROM measured JOIN quartiles USING (sport, metric)
WHERE metric_value > upper_fence
