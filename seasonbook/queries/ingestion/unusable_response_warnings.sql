-- uses: read_daily_weights, stress_points
SELECT DISTINCT * FROM (
    SELECT 'weight' AS source, response_id, athlete_id, weigh_date AS requested_date, fetched_at,
        CASE
            WHEN total_average.weight IS NULL THEN 'no_weight'
            WHEN NOT regexp_full_match(total_average.weight, '[+-]?\d+(\.\d+)?')
                THEN 'unreadable_weight'
        END AS reason,
        NULL::BIGINT AS broken_count,
        (athlete_id, weigh_date) IN (SELECT athlete_id, weigh_date FROM read_daily_weights)
            AS day_covered
    FROM weight_days
    UNION ALL
    SELECT 'stress', response_id, athlete_id, sample_date, fetched_at,
        CASE
            WHEN coalesce(len(stress_values), 0) = 0 THEN 'no_series'
            WHEN valid = 0 THEN 'no_valid_point'
            WHEN broken > 0 THEN 'broken_points'
        END,
        coalesce(broken, 0),
        (athlete_id, sample_date) IN (SELECT athlete_id, sample_date FROM stress_points)
    FROM (
        SELECT *,
            len([p FOR p IN stress_values IF p[1] IS NOT NULL AND p[2] > 0]) AS valid,
            len([p FOR p IN stress_values IF p[1] IS NULL OR p[2] IS NULL]) AS broken
        FROM stress_days
    )
)
WHERE reason IS NOT NULL
