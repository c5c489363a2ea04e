-- uses: session_entries, read_stress_samples
-- The stress in the two hours after each distinct end of an athlete's sessions.
SELECT w.athlete_id, end_ms,
    count(score) AS samples,
    avg(score) AS mean_stress,
    CASE WHEN samples < 10 THEN 1.0 WHEN mean_stress > 70 THEN 1.2 WHEN mean_stress > 55 THEN 1.1
        WHEN mean_stress > 40 THEN 1.0 WHEN mean_stress > 25 THEN 0.9 ELSE 0.8
    END::DOUBLE AS multiplier
FROM (SELECT DISTINCT athlete_id, end_ms FROM session_entries) w
LEFT JOIN read_stress_samples p
    ON p.athlete_id = w.athlete_id AND p.epoch_ms BETWEEN end_ms AND end_ms + 7200000
GROUP BY w.athlete_id, end_ms
