-- Every measured point of every stress response.
SELECT athlete_id, sample_date, fetched_at, point[1] AS epoch_ms, point[2] AS score
FROM (SELECT athlete_id, sample_date, fetched_at, unnest(stress_values) AS point FROM stress_days)
WHERE point[1] IS NOT NULL AND point[2] > 0
