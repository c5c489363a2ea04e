-- uses: session_entries, recovery_windows, read_daily_weights
-- The calories of every qualifying entry of an unsynced event.
SELECT *,
    CASE session_kind
        WHEN 'TRAINING' THEN m / 60 * 8 * kg
        ELSE m * 0.35 / 60 * 6 * kg + m * 0.20 / 60 * 10 * kg + m * 0.45 / 60 * 2.5 * kg
    END AS base_calories,
    trunc(base_calories * multiplier)::BIGINT AS calories
FROM (
    SELECT s.*, duration_s / 60 AS m, coalesce(weight_kg, 100) AS kg, multiplier
    FROM (SELECT * FROM session_entries ANTI JOIN sync_ledger USING (athlete_id, event_id)) s
    JOIN recovery_windows USING (athlete_id, end_ms)
    LEFT JOIN read_daily_weights w
        ON w.athlete_id = s.athlete_id AND weigh_date = start_local::DATE
)
