-- uses: all_sessions, read_daily_weights
SELECT s.athlete_id, event_id,
    start_local::DATE AS local_date,
    weigh_date,
    (start_local::DATE - weigh_date)::INT AS age_days,
    coalesce(w.weight_kg, 100) AS weight_kg
FROM all_sessions s
ASOF LEFT JOIN read_daily_weights w
    ON w.athlete_id = s.athlete_id AND start_local::DATE >= weigh_date
