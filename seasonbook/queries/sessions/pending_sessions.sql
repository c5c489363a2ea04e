-- uses: all_sessions
SELECT athlete_id, event_id, summary, session_kind, start_ts, end_ts, start_local, duration_s,
    row_number() OVER (PARTITION BY athlete_id ORDER BY start_ts, event_id)::INT AS queue_no
FROM all_sessions ANTI JOIN sync_ledger USING (athlete_id, event_id)
