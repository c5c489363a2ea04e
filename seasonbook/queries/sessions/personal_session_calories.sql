-- uses: estimate_session_calories, session_local_settings
SELECT athlete_id, event_id, summary, session_kind, time_zone, start_local, duration_s,
    kg AS weight_kg,
    CASE session_kind
        WHEN 'TRAINING' THEN m / 60 * 8 * kg
        ELSE m * 0.35 / 60 * 6 * kg + m * 0.20 / 60 * 10 * kg + m * 0.45 / 60 * 2.5 * kg
    END AS base_calories,
    multiplier,
    trunc(base_calories * multiplier)::BIGINT AS calories
FROM (
    SELECT own.*, summary, session_kind, duration_s, multiplier,
        duration_s / 60 AS m, own.weight_kg AS kg
    FROM estimate_session_calories JOIN session_local_settings own USING (athlete_id, event_id)
)
