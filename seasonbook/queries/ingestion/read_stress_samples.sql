-- uses: stress_points
SELECT athlete_id, epoch_ms, score,
    make_timestamptz(epoch_ms * 1000) AS sample_ts,
    min(sample_date) AS sample_date,
    min(fetched_at) AS first_fetched_at
FROM stress_points
GROUP BY athlete_id, epoch_ms, score
