-- uses: session_entries, recovery_windows
SELECT DISTINCT athlete_id, event_id, end_ts, samples, mean_stress, multiplier
FROM session_entries JOIN recovery_windows USING (athlete_id, end_ms)
