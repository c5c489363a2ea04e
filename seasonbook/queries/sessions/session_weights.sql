-- uses: all_sessions, read_daily_weights
SELECT s.athlete_id, event_id,
    start_local::DATE AS local_date,
    coalesce(w.weight_kg, 100) AS weight_kg,
    w.weight_kg IS NULL AS used_fallback
FROM all_sessions s
LEFT JOIN read_daily_weights w ON w.athlete_id = s.athlete_id AND weigh_date = start_local::DATE
