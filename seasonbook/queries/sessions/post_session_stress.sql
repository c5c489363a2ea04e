-- uses: all_sessions, recovery_windows
SELECT athlete_id, event_id, end_ms AS window_start_ms, end_ms + 7200000 AS window_end_ms,
    samples, mean_stress, multiplier
FROM all_sessions JOIN recovery_windows USING (athlete_id, end_ms)
